"""A positional inverted index of a corpus, built and searched using only DataFrame operations."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.lookups import attach, semi_join_keys
from tonearm.llm.tasks import as_column, sanitize_text
from tonearm.session import fits_size_limit, materialize
from tonearm.settings import Setting

# Materialised tables up to this size are broadcast when that avoids shuffling the postings.
PROBE_BYTES = Setting("spark.tonearm.llm.probeBytes", 4 << 20)

# Lowercase ASCII letters, digits and all non-ASCII characters; Java tests the ranges in this order.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]++"
# Sentinel term appended after a document's last word, so its position equals the document length.
_END_TERM = ""


def words(text: str | Column) -> Column:
    """Split text into words, lowercasing A-Z. Null text gives an empty array."""
    lowercased = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Inner join a materialised table, using its known size to choose a broadcast or salted join."""
    return attach(
        df,
        lookup,
        key,
        salt_col,
        "inner",
        is_small=fits_size_limit(lookup, PROBE_BYTES),
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by a ``postings`` table, which can be saved and loaded like any other table.

    Each posting records a ``term`` and its zero-based ``position`` in a document. Documents are
    keyed by id and text hash, so null and duplicate ids are supported; rows that match on both are
    one document. Results hold this key in the ``document`` struct. The indexed ``texts`` are
    optional, but greatly reduce the shuffle size of searches with very many candidates.
    """

    postings: DataFrame
    texts: DataFrame | None = None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        doc_id: str | Column = "doc_id",
        text: str | Column = "text",
        for_phrases: DataFrame | None = None,
    ) -> PositionalIndex:
        """Materialise the postings for every word in ``docs``, in one pass without a shuffle.

        Pass ``for_phrases`` if only those phrases will be searched. Other terms are then omitted,
        unless the phrases have too many terms to broadcast.
        """
        texts = docs.select(
            as_column(doc_id).alias("doc_id"),
            F.xxhash64(as_column(text)).alias("text_hash"),
            as_column(text).alias("text"),
        )
        postings = _build_postings(texts)
        if for_phrases is not None:
            sentinel = docs.sparkSession.range(1).select(F.lit(_END_TERM).alias("term"))
            postings = _prefilter_postings(
                postings, sentinel.union(for_phrases.select(F.explode("phrase")))
            )
        return cls(materialize(postings), texts)

    def lengths(self) -> DataFrame:
        """Return one row per ``document`` with its word count, ``n_words``."""
        sentinels = _key_by_document(self.postings.filter(F.col("term") == _END_TERM))
        return sentinels.groupBy("document").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the word arrays in the ``phrase`` column.

        A phrase matches where its words appear in order with at most ``slop`` intervening words in
        total; 0 requires an exact match. Each matching position of its first word gives one row of
        ``document``, ``phrase``, ``start`` and the earliest exclusive ``end``. Null and empty
        phrases never match, and phrases are deduplicated.

        Subtracting a word's offset in the phrase from its positions gives candidate starts. The
        posting lists of the two rarest words are intersected first, so the long lists of common
        words are only probed for the few remaining candidates. The join key includes document and
        position, so neither common words nor long documents cause skew.
        """
        plans = materialize(self._plans(phrases))
        candidates = materialize(self._candidates(plans, slop))
        phrase_lookup = plans.select("number", "phrase")
        probes = broadcast_or_salted_join(
            candidates, phrase_lookup, "number", "document"
        ).select(
            "number",
            "document",
            "start",
            F.posexplode("phrase").alias("offset", "term"),
        )
        prefix_matches = (
            _match_probes(probes, self._postings_for(candidates), slop)
            .groupBy("number", "document", "start")
            .agg(_matched_prefix_length().alias("chain"))
        )
        return (
            broadcast_or_salted_join(
                prefix_matches, phrase_lookup, "number", "document"
            )
            .filter(F.col("chain.words") == F.size("phrase"))
            .withColumn(
                "end", F.col("start") + F.col("chain.words") + F.col("chain.shift")
            )
            .select("document", "phrase", "start", "end")
        )

    def _plans(self, phrases: DataFrame) -> DataFrame:
        """Assign an id to each phrase whose words are all indexed and find its two rarest words."""
        frequencies = materialize(self.postings.groupBy("term").count())
        unique_phrases = phrases.select("phrase").distinct()
        terms = unique_phrases.select(
            "phrase", F.posexplode("phrase").alias("offset", "term")
        )
        terms_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "offset", "term"))
        )
        return (
            broadcast_or_salted_join(terms, frequencies, "term", "phrase")
            .groupBy("phrase")
            .agg(terms_by_frequency.alias("slots"))
            .filter(F.size("slots") == F.size("phrase"))
            .select(
                F.monotonically_increasing_id().alias("number"),
                "phrase",
                F.get("slots", 0).alias("rarest"),
                F.coalesce(F.get("slots", 1), F.get("slots", 0)).alias("next_rarest"),
            )
        )

    def _candidates(self, plans: DataFrame, slop: int) -> DataFrame:
        """Return the start positions consistent with both of a phrase's two rarest words."""
        anchors = plans.select("number", "rarest.term", "rarest.offset", "next_rarest")
        rarest_postings = _key_by_document(
            _prefilter_postings(self.postings, anchors.select("term"))
        )
        probes = (
            broadcast_or_salted_join(rarest_postings, anchors, "term", "document")
            .withColumn("shift", _explode_shifts(slop))
            .withColumn("start", F.col("position") - F.col("offset") - F.col("shift"))
            .filter(F.col("start") >= 0)
            .select(
                "number", "document", "start", "next_rarest.term", "next_rarest.offset"
            )
        )
        next_postings = _prefilter_postings(
            self.postings, plans.select("next_rarest.term")
        )
        return (
            _match_probes(probes, next_postings, slop)
            .select("number", "document", "start")
            .distinct()
        )

    def _postings_for(self, candidates: DataFrame) -> DataFrame:
        """Return a superset of the postings for the documents in ``candidates``."""
        hashes = materialize(candidates.select("document.text_hash").distinct())
        if fits_size_limit(hashes, PROBE_BYTES):
            return self.postings.join(F.broadcast(hashes), "text_hash", "left_semi")
        if self.texts is None:
            return self.postings
        # Shuffling a text moves far less data than shuffling its postings.
        join_key = F.struct("doc_id", "text_hash")
        return _build_postings(
            semi_join_keys(self.texts, join_key, candidates.select("document"))
        )


def _build_postings(texts: DataFrame) -> DataFrame:
    terms = F.concat(words("text"), F.array(F.lit(_END_TERM)))
    # A non-outer explode would make Spark tokenise every text twice, once to check it has terms.
    exploded_terms = F.posexplode_outer("terms").alias("position", "term")
    return texts.withColumn("terms", terms).select(
        "doc_id", "text_hash", exploded_terms
    )


def _prefilter_postings(postings: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter the postings to ``filter_keys``, but only if the keys are small enough to broadcast."""
    filter_keys = materialize(filter_keys.distinct())
    if not fits_size_limit(filter_keys, PROBE_BYTES):
        return postings
    return postings.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")


def _key_by_document(postings: DataFrame) -> DataFrame:
    return postings.select(
        F.struct("doc_id", "text_hash").alias("document"), "position", "term"
    )


def _explode_shifts(slop: int) -> Column:
    """Generate one row per possible number of intervening words before a phrase word."""
    return F.explode(F.lit(list(range(slop + 1))))


def _match_probes(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Return each probe with every ``shift`` for which its term is at ``start + offset + shift``."""
    shifted = probes.withColumn("shift", _explode_shifts(slop))
    positions = shifted.withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
    return positions.join(
        _key_by_document(postings), ["position", "document", "term"], "left_semi"
    )


def _matched_prefix_length() -> Column:
    """Count the leading phrase words matched in order, using the smallest valid shift for each."""

    def extend_prefix(acc: Column, hit: Column) -> Column:
        is_next = (hit.offset == acc.words) & (hit.shift >= acc.shift)
        is_anchored = (hit.offset > 0) | (hit.shift == 0)
        extended = F.struct((acc.words + 1).alias("words"), hit.shift.alias("shift"))
        return F.when(is_next & is_anchored, extended).otherwise(acc)

    hits = F.sort_array(F.collect_list(F.struct("offset", "shift")))
    return F.aggregate(
        hits, F.struct(F.lit(0).alias("words"), F.lit(0).alias("shift")), extend_prefix
    )
