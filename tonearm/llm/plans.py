"""One function per corpus operator, each reading a folder of tables and returning auditable output.

The folder contains ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import web
from tonearm.llm.corpus import BYTE_BPE, PIECE_BPE, read_table, get_tokenizer_path
from tonearm.llm.decontamination import find_contamination
from tonearm.llm.encoder import Encoder
from tonearm.llm.language import identify_languages
from tonearm.llm.neighbours import VectorIndex
from tonearm.llm.pieces import PieceModel
from tonearm.llm.quality import QualityModel
from tonearm.llm.records import RecordSet
from tonearm.llm.simhash import near_duplicates
from tonearm.llm.token_counts import (
    SENTENCE_END,
    AttributionRule,
    count_tokens,
    split_after,
)
from tonearm.llm.toxicity import ToxicityModel
from tonearm.llm.training import draw_sample
from tonearm.llm.trigrams import TrigramModel
from tonearm.session import repartition_across_cores, new_temp_dir

END_OF_DOCUMENT = 2
SCORE_THRESHOLD = 0.3


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each web page's language using a trigram model trained on the labelled documents."""
    model = TrigramModel.fit(_read_documents(spark, folder))
    languages_df = identify_languages(
        repartition_across_cores(read_table(spark, folder, "pages")),
        model,
        doc_id="page_id",
        text=web.extract_visible_text("html"),
        declared=web.declared_language("html"),
        address="url",
    )
    return languages_df.withColumnRenamed("doc_id", "page_id")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary records, then read them back and summarise each record."""
    records = RecordSet(spark, new_temp_dir(spark, "records").path)
    docs_df = read_table(spark, folder, "documents")
    records.write(docs_df, Encoder(get_tokenizer_path(BYTE_BPE)), END_OF_DOCUMENT)
    records_df = records.read(packed=True)
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    df = read_table(spark, folder, "embeddings")
    return VectorIndex.build(df).search(df.filter(F.col("vec_id") % 100 == 0), k=10)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    report = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 25% of the labels."""
    return _train_and_score(
        spark, folder, ToxicityModel, "toxic", folds=4, held_out_fold=2
    )


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per sentence, assigning each token to the sentence it overlaps most."""
    sentences = split_after("text", SENTENCE_END, "sentence")
    encoder = Encoder(get_tokenizer_path(BYTE_BPE))
    return count_tokens(
        _read_documents(spark, folder),
        encoder,
        sentences,
        rule=AttributionRule.MAJORITY,
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Compute digests of each document's SentencePiece ids and of the decoded text."""
    pieces = PieceModel(get_tokenizer_path(PIECE_BPE)).encode("text", round_trip=True)
    encoded_df = _read_documents(spark, folder).select("doc_id", pieces.alias("pieces"))
    bytes_covered = F.element_at("offsets", -1) - F.element_at("offsets", 1)
    return encoded_df.select("doc_id", "pieces.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        bytes_covered.cast("long").alias("bytes_covered"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components_df = near_duplicates(_read_documents(spark, folder), shingle=3, radius=2)
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    return _train_and_score(
        spark, folder, QualityModel, "quality", folds=5, held_out_fold=0
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, folder, "documents"))


def _train_and_score(
    spark: SparkSession,
    folder: str,
    model_cls: type[QualityModel | ToxicityModel],
    label_col: str,
    folds: int,
    held_out_fold: int,
) -> DataFrame:
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    train_df = read_table(spark, folder, "labels").filter(~is_held_out)
    model = model_cls.fit(
        draw_sample(read_table(spark, folder, "documents"), train_df, label_col)
    )
    scored_df = _read_documents(spark, folder).select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
                FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
postings AS (
    SELECT id, unnest(range(len(words))) AS start, unnest(words) AS word
    FROM texts WHERE NOT is_item),
passages AS (
    SELECT id, start, list(word) OVER (
        PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM postings),
hits AS (
    SELECT p.id, CAST(w.id AS VARCHAR) AS item, unnest(range(start, start + w.size)) AS word
    FROM passages p CROSS JOIN (SELECT DISTINCT size FROM windows) s
    JOIN windows w ON w.phrase = array_to_string(p.words[1:s.size], ' ')),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""
