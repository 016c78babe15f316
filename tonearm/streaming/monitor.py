"""Validate feeds before staging and maintain running data quality metrics."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.lake import Lake
from tonearm.operators.expectations import failure_counts, passes_all
from tonearm.operators.merge import merge_totals
from tonearm.session import run_concurrently, parallel_map
from tonearm.sources.versioned_table import MicroBatch
from tonearm.star import ARRIVED_AT, StarTable
from tonearm.streaming.job import StreamJob

_METRICS_TABLE = "validation_metrics"
_METRIC_KEYS = ("table_name", "arrival_date")


class ValidationJob(StreamJob):
    """Appends feed rows with a non-null key and sequence value to staging and updates the metrics.

    All feeds write to one metrics table, so concurrent jobs must share ``metrics_lock``.
    """

    def __init__(self, lake: Lake, table: StarTable, metrics_lock: Lock):
        self.staging = lake.silver(f"{table.name}_staging")
        self._table = table
        self._metrics = lake.gold(_METRICS_TABLE)
        self._metrics_lock = metrics_lock
        self._rules = {
            "null_id": f"{table.key} IS NOT NULL",
            "null_time": f"{table.sequence} IS NOT NULL",
        }
        bronze = lake.bronze(table.name)
        super().__init__(f"validate_{table.name}", self.staging.folder, bronze.folder)

    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.staging.append(df.filter(passes_all(self._rules)), batch.name),
            lambda: self._count(df, batch),
        )

    def _count(self, df: DataFrame, batch: MicroBatch) -> None:
        counts = df.groupBy(
            F.lit(self._table.name).alias("table_name"),
            F.col(ARRIVED_AT).cast("date").alias("arrival_date"),
        ).agg(
            F.count("*").alias("rows_read"),
            *failure_counts(self._rules),
            F.count_if(~passes_all(self._rules)).alias("dropped_rows"),
        )
        with self._metrics_lock:
            merge_totals(self._metrics.version(), counts, _METRIC_KEYS, batch)


def validate_feeds(lake: Lake, tables: Sequence[StarTable]) -> None:
    """Validate the new bronze files of ``tables`` in parallel."""
    lock = Lock()
    parallel_map(
        lake.spark, lambda table: ValidationJob(lake, table, lock).run(), tables
    )


def validation_metrics(lake: Lake) -> DataFrame:
    """Return rows read, failures per rule, rows dropped and drop rate by table and arrival date."""
    counts = lake.gold(_METRICS_TABLE).read()
    return counts.withColumn("drop_rate", F.col("dropped_rows") / F.col("rows_read"))
