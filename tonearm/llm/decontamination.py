"""Detect benchmark contamination in training documents using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.postings import PositionalIndex, broadcast_or_salted_join, words
from tonearm.llm.tasks import as_column
from tonearm.session import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
    item_id: str | Column = "item_id",
    item_text: str | Column = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Search an index of ``docs`` for each benchmark item's word n-grams of length ``window``.

    A shorter item yields a single n-gram, and an empty item yields none. ``slop`` is the maximum
    number of extra words allowed inside a match. Returns one row per document with:

    * ``doc_id`` and ``n_words``;
    * ``spans``, the merged word ranges covered by any match, zero-based and end-exclusive;
    * ``n_hit``, the number of covered words, and ``contaminated``, whether there are any;
    * ``item_ids``, the ids of the items with a matching n-gram, as sorted strings.

    Null text is treated as empty. Rows are deduplicated by id and text, and null is a valid id.
    Items with a null id count as contamination but aren't listed. Other columns are not read.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    ngrams = materialize(_build_ngram_windows(benchmark, item_id, item_text, window))
    index = PositionalIndex.build(docs, doc_id=doc_id, text=text, for_phrases=ngrams)
    matches = materialize(index.search(ngrams, slop))
    matched_items = (
        broadcast_or_salted_join(matches, ngrams, "phrase", "document")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    report = index.lengths().join(
        _merge_match_spans(matches).join(matched_items, "document"), "document", "left"
    )
    return report.select(
        "document.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _build_ngram_windows(
    benchmark: DataFrame, item_id: str | Column, text: str | Column, window_size: int
) -> DataFrame:
    items = benchmark.select(
        as_column(item_id).cast("string").alias("item_id"), words(text).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    exploded = items.select("item_id", "words", F.explode(starts).alias("start"))
    return exploded.select(
        "item_id", F.slice("words", "start", window_size).alias("phrase")
    ).distinct()


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into disjoint spans."""
    doc_window = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )
