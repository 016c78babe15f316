"""Config overrides that force small test datasets through the large-table code paths."""

from tonearm.settings import (
    HOT_KEY_ROWS,
    PAIRS_PER_TASK,
    REWRITE_WHOLE_BYTES,
    SCAN_WHOLE_BYTES,
    SHORT_HISTORY_VERSIONS,
    SKEW_CHECK_BYTES,
)

LARGE_TABLE_CONF = {
    REWRITE_WHOLE_BYTES.key: 0,
    SCAN_WHOLE_BYTES.key: 0,
    SKEW_CHECK_BYTES.key: 0,
    HOT_KEY_ROWS.key: 8,
    PAIRS_PER_TASK.key: 50,
    SHORT_HISTORY_VERSIONS.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}
