"""Thresholds at which operators switch to large-scale strategies. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A merge fully rewrites a table up to this size; for larger tables it writes only changed rows.
REWRITE_WHOLE_BYTES = Setting("spark.tonearm.rewriteWholeBytes", 32 << 20)

# Once a table has this many deltas, they are compacted into one before the next merge.
MAX_DELTAS = Setting("spark.tonearm.mostAmendments", 32)

# Time filters scan input up to this size directly; larger input uses file skipping.
SCAN_WHOLE_BYTES = Setting("spark.tonearm.scanWholeBytes", 1 << 30)

# Hot key detection is skipped for input up to this size, because it fits in a single task.
SKEW_CHECK_BYTES = Setting("spark.tonearm.skewCheckBytes", 2 << 20)

# A key with more rows than this is treated as hot and split before a window or join.
HOT_KEY_ROWS = Setting("spark.tonearm.heavyKeyRows", 20_000)

# A point-in-time join compares an event with at most this many versions of its key.
SHORT_HISTORY_VERSIONS = Setting("spark.tonearm.shortHistoryVersions", 128)

# Batch size for processing a backlog in streams that allow arbitrary batch boundaries.
BATCH_BYTES = Setting("spark.tonearm.batchBytes", 1 << 40)

# A many-to-many join key that produces more rows than this is split across multiple tasks.
PAIRS_PER_TASK = Setting("spark.tonearm.pairsPerTask", 250_000)

# Approximate maximum rows per task for large shuffles that feed sorts or hash tables.
TASK_ROWS = Setting("spark.tonearm.taskRows", 500_000)
