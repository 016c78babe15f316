"""Stages that prepare a corpus for training, and a runner that persists each stage's output.

A stage takes the session, the remaining documents, and the corpus folder, from which it reads its
training or reference data. It requires the columns ``doc_id`` and ``text``. Filter stages return
the retained rows unchanged, preserving all columns regardless of their names. They key documents
by id and text, so ids may be null or duplicated. Empty input produces empty output.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm.corpus import PIECE_BPE, read_table, get_tokenizer_path
from tonearm.llm.decontamination import find_contamination
from tonearm.llm.language import identify_languages
from tonearm.llm.lookups import document_key, semi_join_keys, anti_join_keys
from tonearm.llm.pieces import PieceModel
from tonearm.llm.quality import QualityModel
from tonearm.llm.simhash import near_duplicates
from tonearm.llm.training import draw_sample
from tonearm.llm.trigrams import UNKNOWN_LANGUAGE, TrigramModel
from tonearm.session import materialize, repartition_across_cores, new_temp_dir
from tonearm.sources.files import StagingPath, Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, folder: str, min_score: float = 0.3
) -> DataFrame:
    """Keep documents that score at least ``min_score`` on a model fit to the quality labels.

    Null or empty text is scored by the model's bias. Without labels, all documents are kept.
    """
    training_docs, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(draw_sample(training_docs, labels, "quality"))
    return repartition_across_cores(docs).filter(model.score("text") >= min_score)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` with at least ``min_confidence``.

    The text model is trained on the folder's documents, and ``languages`` defaults to all of their
    language labels. A ``source`` column, if present, is used as the host. Documents whose text is
    null or has no letters are dropped.
    """
    model = TrigramModel.fit(
        repartition_across_cores(read_table(spark, folder, "documents"))
    )
    source_col = "source" if "source" in docs.columns else None
    predictions = identify_languages(
        repartition_across_cores(docs), model, doc_id=document_key(), address=source_col
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNKNOWN_LANGUAGE
    }
    is_confident = (F.col("confidence") >= min_confidence) & (F.col("n_letters") > 0)
    rejected = predictions.filter(
        ~(F.col("language").isin(allowed_languages) & is_confident)
    )
    return anti_join_keys(docs, document_key(), rejected.select("doc_id"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash component.

    Null ids sort last. Ties are broken by text hash, then by the row's JSON representation. All
    texts without words form a single component.
    """
    key = document_key()
    components = near_duplicates(
        repartition_across_cores(docs), doc_id=key, shingle=shingle, radius=radius
    )
    duplicates = materialize(
        components.filter(F.col("component_rows") > 1).select("doc_id", "component_id")
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    key_counts = duplicates.filter(is_canonical).groupBy("doc_id").count()
    tied_keys = materialize(key_counts.filter(F.col("count") > 1).select("doc_id"))
    unique_docs = anti_join_keys(
        docs, key, duplicates.filter(~is_canonical).select("doc_id").union(tied_keys)
    )
    if tied_keys.isEmpty():
        return unique_docs
    min_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return unique_docs.union(
        semi_join_keys(docs, key, tied_keys).groupBy(key).agg(min_row).select("row.*")
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, folder: str, window: int = 10
) -> DataFrame:
    """Drop documents that share ``window`` consecutive words with the folder's benchmark.

    Null and empty texts never match and are kept.
    """
    benchmark = read_table(spark, folder, "benchmark")
    key = document_key()
    report = find_contamination(
        repartition_across_cores(docs), benchmark, doc_id=key, window=window
    )
    return anti_join_keys(docs, key, report.filter("contaminated").select("doc_id"))


def encode_pieces(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (ending in the EOS id), ``offsets`` and ``lossless``,
    which is true if the ids decode back to the text. Null or empty text yields only the EOS id.
    """
    pieces = PieceModel(get_tokenizer_path(PIECE_BPE, tokenizer_dir)).encode(
        "text", round_trip=True
    )
    encoded = repartition_across_cores(docs).select(
        "doc_id", "text", pieces.alias("pieces")
    )
    return encoded.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        "pieces.ids",
        "pieces.offsets",
        (F.col("pieces.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    folder: str,
    output: str | None = None,
) -> DataFrame:
    """Run ``stages`` on the folder's documents, checkpointing each result to Parquet for the next.

    Results are written to ``output`` under the stage name. Stages whose output already exists are
    skipped, so an interrupted run can be resumed. Without ``output``, results are stored in the
    session's shared temporary directory until the application ends.
    """
    output_dir = Location(spark, output) if output else new_temp_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        if not (output_dir / name).exists():
            staging = StagingPath(output_dir)
            stage(spark, docs, folder).write.parquet(staging.path)
            staging.publish(name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs
