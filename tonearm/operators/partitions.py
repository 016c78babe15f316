"""Scale the number of shuffle partitions with the row count to keep task size bounded.

Adaptive query execution (AQE) coalesces partitions by compressed size and never adds any. Narrow
rows take many times that size once sorted or hashed, so those stages are sized by row count instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from tonearm.settings import TASK_ROWS


def choose_num_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if one per core is enough."""
    required_partitions = math.ceil(row_count / TASK_ROWS.value(spark))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, shuffle_partitions)


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` for the next stage; a no-op if ``num_partitions`` is None."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
