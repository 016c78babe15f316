"""Deterministic sampling and train/test splits.

Rows are selected by a seeded hash of their key, so the result does not depend on row order,
partitioning or cluster size. Keys must be unique.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.names import column

# The top 12 bits of the hash assign each row to one of 4,096 equally likely, ordered buckets.
_BUCKET_SHIFT = 64 - 12


def _seeded_hash(key: str, *seeds: int | str) -> Column:
    return F.xxhash64(*map(F.lit, seeds), column(key))


def capped_sample(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes, or all rows if there are fewer.

    The sample is independent of a split that uses the same seed.
    """
    key_hash = _seeded_hash(key, seed, "sample")
    # Pre-filter so that tasks don't each send their own top rows to the final sort. About twice the
    # sample size passes; the probability that too few rows do is below one in 10^20.
    row_count = df.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    candidates_df = df.filter(
        key_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / row_count
    )
    return candidates_df.orderBy(key_hash, column(key)).limit(sample_size)


def stratified_split(
    df: DataFrame, key: str, label_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split_name``: 'test' for ``test_fraction`` of each class (rounded), otherwise 'train'.

    Ranking a whole class would run in a single task. Instead, rows are ranked within hash buckets,
    and a small table of bucket sizes gives the remaining test quota for each bucket.
    """
    key_hash = _seeded_hash(key, seed)
    bucketed_df = df.withColumn("_bucket", F.shiftright(key_hash, _BUCKET_SHIFT))
    class_window = Window.partitionBy("_class")
    preceding_window = class_window.orderBy("_slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    test_quota = F.round(F.sum("count").over(class_window) * test_fraction)
    remaining_quota = test_quota - F.coalesce(
        F.sum("count").over(preceding_window), F.lit(0)
    )
    quotas_df = (
        bucketed_df.groupBy(
            column(label_col).alias("_class"), F.col("_bucket").alias("_slot")
        )
        .count()
        .select("_class", "_slot", remaining_quota.alias("_owed"))
    )
    join_condition = column(label_col).eqNullSafe(F.col("_class")) & (
        F.col("_bucket") == F.col("_slot")
    )
    rank = F.row_number().over(
        Window.partitionBy("_class", "_slot").orderBy(key_hash, column(key))
    )
    split_name = F.when(rank <= F.col("_owed"), "test").otherwise("train")
    return (
        bucketed_df.join(quotas_df, join_condition)
        .withColumn("split_name", split_name)
        .drop("_bucket", *quotas_df.columns)
    )
