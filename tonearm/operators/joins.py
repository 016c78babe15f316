"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tonearm.functions.names import column, quoted
from tonearm.operators.partitions import repartition_by_keys, choose_num_partitions
from tonearm.operators.skew import HotKeys, SkewSample
from tonearm.session import fits_broadcast, materialize
from tonearm.settings import PAIRS_PER_TASK

_DIMENSION_KEY = "_dimension_key"


@dataclass(frozen=True)
class FactJoiner:
    """The fact side of a chain of dimension joins, such as plays joined to users and tracks.

    Small dimensions are broadcast. Otherwise, fact rows with hot keys are salted, and only the
    dimension rows for those keys are replicated to each salt bucket. The ``probe`` sample goes
    through the same joins, so it also detects hot keys introduced by earlier dimensions and
    estimates the current row count, which determines the number of partitions.
    """

    rows: DataFrame
    probe: SkewSample
    may_repeat: bool

    @classmethod
    def of(cls, df: DataFrame) -> FactJoiner:
        return cls(df, SkewSample.of(df), may_repeat=True)

    @classmethod
    def distinct(cls, df: DataFrame, like: DataFrame) -> FactJoiner:
        """Wrap a duplicate-free ``df``, sampling skew from ``like``, a cheaper-to-read proxy."""
        return cls(df, SkewSample.of(like), may_repeat=False)

    def probed(self) -> FactJoiner:
        """Return a copy with the skew sample checkpointed so that several steps can reuse it."""
        return replace(self, probe=self.probe.stored())

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FactJoiner:
        """Apply a row-wise transformation to both the fact rows and the skew sample."""
        probe = replace(self.probe, rows=func(self.probe.rows))
        return replace(self, rows=func(self.rows), probe=probe)

    def lookup(self, dim_df: DataFrame, join_key: str, how: str = "left") -> FactJoiner:
        """Join on the shared column ``join_key``; ``how`` is 'left', 'inner' or 'semi'."""
        dim_df = dim_df.withColumnRenamed(join_key, _DIMENSION_KEY)
        fact_key = column(join_key)
        dim_key = F.col(_DIMENSION_KEY)
        joined = self.join(dim_df, fact_key == dim_key, [fact_key], [dim_key], how)
        return joined.transform(lambda df: df.drop(_DIMENSION_KEY))

    def join(
        self,
        dim_df: DataFrame,
        condition: Column,
        own_keys: Sequence[Column],
        its_keys: Sequence[Column],
        how: str = "left",
    ) -> FactJoiner:
        """Join on ``condition``, which must imply that ``own_keys`` equal ``its_keys``."""
        can_broadcast = fits_broadcast(dim_df)
        joiner = self if can_broadcast else self.probed()
        plain_join = joiner.transform(lambda df: df.join(dim_df, condition, how))
        if can_broadcast:
            return plain_join
        wide_fact_keys = _widen_integer_keys(self.rows, own_keys)
        wide_dim_keys = _widen_integer_keys(dim_df, its_keys)
        if not _are_hash_compatible(
            self.rows.select(*wide_fact_keys), dim_df.select(*wide_dim_keys)
        ):
            return plain_join
        if not _are_hash_compatible(
            self.rows.select(*own_keys), dim_df.select(*its_keys)
        ):
            own_keys, its_keys = wide_fact_keys, wide_dim_keys
        hot_keys = joiner.probe.heavy_keys(wide_fact_keys)
        num_partitions = choose_num_partitions(
            self.rows.sparkSession, joiner.probe.row_count()
        )
        if not hot_keys:
            left_df = repartition_by_keys(self.rows, num_partitions, *own_keys)
            right_df = repartition_by_keys(dim_df, num_partitions, *its_keys)
            return replace(plain_join, rows=left_df.join(right_df, condition, how))
        replicated_df = dim_df.withColumn(
            "_copy", _explode_salts(hot_keys.pieces_of(wide_dim_keys))
        )
        joined_df = repartition_by_keys(
            joiner._dealt(wide_fact_keys, hot_keys), num_partitions, *own_keys, "_piece"
        ).join(
            repartition_by_keys(replicated_df, num_partitions, *its_keys, "_copy"),
            condition & (F.col("_piece") == F.col("_copy")),
            how,
        )
        return replace(plain_join, rows=joined_df.drop("_hash", "_piece", "_copy"))

    def _dealt(self, keys: Sequence[Column], hot_keys: HotKeys) -> DataFrame:
        """Add the salt column ``_piece``. Unlike a random salt, it is stable across task retries."""
        df = self.rows.withColumn("_hash", _row_hash(self.rows))
        salt_source = F.col("_hash")
        if self.may_repeat and _has_skewed_duplicates(self.probe):
            # Duplicates share a hash. Their positions in hash order are unique and still deterministic.
            df = df.sortWithinPartitions(salt_source)
            salt_source = F.monotonically_increasing_id()
        return df.withColumn(
            "_piece", F.pmod(F.xxhash64(salt_source), hot_keys.pieces_of(keys))
        )


def _has_skewed_duplicates(probe: SkewSample) -> bool:
    """Return whether any row has too many exact duplicates for a single salt bucket."""
    hashes_df = probe.rows.select(_row_hash(probe.rows).alias("_hash"))
    return replace(probe, rows=hashes_df).heavy_keys([F.col("_hash")]) is not None


def _widen_integer_keys(df: DataFrame, keys: Sequence[Column]) -> list[Column]:
    """Cast integer ``keys`` to long so that equal values hash the same regardless of width."""
    return [
        key.cast("long") if isinstance(field.dataType, IntegralType) else key
        for key, field in zip(keys, df.select(*keys).schema, strict=True)
    ]


def _are_hash_compatible(own_keys: DataFrame, its_keys: DataFrame) -> bool:
    """Return whether equal keys also have equal hashes; implicit casts and collations break this."""
    fact_types, dim_types = (
        [dtype for _, dtype in keys_df.dtypes] for keys_df in (own_keys, its_keys)
    )
    return fact_types == dim_types and not any(
        "collate" in dtype for dtype in fact_types
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark can only hash maps and variants after a cast to string."""
    has_unhashable_type = re.search("map<|variant", df.schema.simpleString())
    return F.xxhash64(F.struct("*").cast("string") if has_unhashable_type else "*")


def _explode_salts(num_buckets: Column) -> Column:
    """Replicate a row once for each salt value from 0 to ``num_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), num_buckets.cast("long") - 1))


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner-join two DataFrames, salting each key according to its output size.

    When a key repeats on both sides, a small input can produce a huge output, so keys are sized by
    the product of their counts. Rows in ``left_df`` should be distinct, as they are salted by value.
    """
    counts_df = left_df.groupBy(quoted(join_key)).agg(F.count("*").alias("_left"))
    counts_df = counts_df.join(
        right_df.groupBy(quoted(join_key)).agg(F.count("*").alias("_right")), join_key
    )
    required_tasks = F.ceil(
        F.col("_left") / PAIRS_PER_TASK.value(left_df.sparkSession) * F.col("_right")
    )
    hot_keys_df = counts_df.filter(required_tasks > 1).select(
        quoted(join_key), F.least(required_tasks, "_left").alias("_pieces")
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, join_key)
    hot_keys_df, num_buckets = materialize(hot_keys_df), F.coalesce("_pieces", F.lit(1))
    left_df, right_df = (
        FactJoiner.of(df).lookup(hot_keys_df, join_key).rows
        for df in (left_df, right_df)
    )
    salted_df = left_df.withColumn("_piece", F.pmod(F.xxhash64("*"), num_buckets))
    replicated_df = right_df.withColumn("_piece", _explode_salts(num_buckets))
    # An explicit partition count stops AQE from coalescing small partitions.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = salted_df.repartition(num_partitions, quoted(join_key), "_piece").join(
        replicated_df, [join_key, "_piece"]
    )
    return joined_df.drop("_piece", "_pieces")
