"""Spark session setup, shared scratch storage and job execution helpers."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonearm.settings import Setting
from tonearm.sources.files import StagingPath, Location

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Ten streams repeatedly run the same few plans, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_JOBS = 8

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` adds to or overrides them."""
    builder = SparkSession.builder.appName("tonearm").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="tonearm-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"{prefix}_{uuid4().hex}"


def new_temp_dir(spark: SparkSession, prefix: str) -> StagingPath:
    """Create a checkpoint subdirectory that is deleted when the application exits."""
    temp_dir = StagingPath(get_checkpoint_dir(spark), prefix=f"{prefix}_")
    temp_dir.create_folder()
    temp_dir.discard_at_exit()
    return temp_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, truncating lineage and preserving partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files in the checkpoint directory and read them back.

    This truncates lineage like ``checkpoint``, but allows column pruning and gives the optimizer
    accurate size statistics for broadcast decisions. The files are deleted when the enclosing
    ``short_lived_scratch`` block exits, or at application exit if there is no such block.
    """
    spark = rows.sparkSession
    temp_dir = StagingPath(get_checkpoint_dir(spark), prefix="rows_")
    rows.write.parquet(temp_dir.path)
    if cleanup := _cleanup.get():
        cleanup.callback(temp_dir.discard)
    else:
        temp_dir.discard_at_exit()
    return spark.read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete data materialized in the block on exit, to bound a stream's scratch storage."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def fits_size_limit(rows: DataFrame, limit: Setting) -> bool:
    """Return whether ``rows`` is estimated at ``limit`` bytes or less; False if unknown."""
    return _estimate_size_bytes(rows) <= limit.value(rows.sparkSession)


def reaches_size_ratio(rows: DataFrame, ratio: float, of: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is at least ``ratio`` times that of ``of``."""
    return _estimate_size_bytes(rows) >= ratio * _estimate_size_bytes(of)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition compute-heavy input if it is too small for Spark to split across all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if _estimate_size_bytes(rows) < num_cores * _MIN_SPLIT_BYTES
        else rows
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run ``jobs`` in a thread pool so that small Spark jobs don't wait for large ones."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in thread_targets]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each of ``items`` concurrently."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


def summary_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a small run summary DataFrame without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).where(F.lit(False))
