"""Detect hot keys, which have too many rows for a single task.

Aggregations handle skew through partial aggregation before the shuffle. Joins, windows and range
shuffles don't, so operators that use them first check a small sample for hot keys. The outcome only
selects between equivalent plans, so misclassifying a key near the threshold is harmless.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.names import column
from tonearm.session import checkpoint, fits_size_limit
from tonearm.settings import HOT_KEY_ROWS, SKEW_CHECK_BYTES

# Only the hottest keys are tracked. Any other key has under 1/4096 of the rows and is not split.
_MAX_HOT_KEYS = 4096
_MIN_SALT_BUCKETS = 64
_MAX_SALT_BUCKETS = 4096

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLE_COUNT_AT_THRESHOLD = 200


@dataclass(frozen=True)
class HotKeys:
    """Each hot key's share of all hot key rows, by key hash, and the total salt bucket count."""

    shares: dict[int, float]
    pieces: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], probe: SkewSample | None = None
    ) -> HotKeys | None:
        """Run a job to detect hot keys, unless ``df`` is small enough for a single task.

        If a ``probe`` sample is given, the job reads it instead of ``df``.
        """
        if fits_size_limit(df, SKEW_CHECK_BYTES):
            return None
        return (probe or SkewSample.of(df)).heavy_keys(list(map(column, keys)))

    def include(self, keys: Sequence[Column]) -> Column:
        """Return a predicate matching hot keys; ``keys`` must have the types used for detection."""
        return F.xxhash64(*keys).isin(*self.shares)

    def pieces_of(self, keys: Sequence[Column]) -> Column:
        """Return a key's salt bucket count, rounded up to a power of 4, or 1 if it is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, share in self.shares.items():
            hashes_by_bucket_count[
                4 ** max(math.ceil(math.log(share * self.pieces, 4)), 1)
            ].append(key_hash)
        bucket_counts = (
            F.when(F.xxhash64(*keys).isin(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        )
        return F.when(self.include(keys), F.coalesce(*bucket_counts)).otherwise(1)


@dataclass(frozen=True)
class SkewSample:
    """A random ``fraction`` of a DataFrame, used to estimate row counts per key."""

    rows: DataFrame
    fraction: float
    is_stored: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> SkewSample:
        fraction = min(
            _SAMPLE_COUNT_AT_THRESHOLD / HOT_KEY_ROWS.value(df.sparkSession), 1.0
        )
        return cls(df.sample(fraction, seed=0), fraction)

    def stored(self) -> SkewSample:
        """Return a checkpointed sample so that later queries don't rescan the source."""
        return (
            self
            if self.is_stored
            else SkewSample(checkpoint(self.rows), self.fraction, True)
        )

    def union(self, other: SkewSample) -> SkewSample:
        """Union two samples, which must have the same sampling fraction."""
        return SkewSample(
            self.rows.unionByName(other.rows, allowMissingColumns=True), self.fraction
        )

    def row_count(self) -> float:
        """Run a job to estimate the source row count from the sample."""
        return self.rows.count() / self.fraction

    def heavy_keys(self, keys: Sequence[Column]) -> HotKeys | None:
        """Run a job to find the hot values of ``keys``; return None if there are none."""
        threshold = HOT_KEY_ROWS.value(self.rows.sparkSession)
        hot_key_counts = (
            self.rows.groupBy(F.xxhash64(*keys))
            .agg((F.count("*") / self.fraction).alias("size"))
            .filter(F.col("size") > threshold)
            .orderBy(F.desc("size"))
            .take(_MAX_HOT_KEYS)
        )
        if not hot_key_counts:
            return None
        total_hot_rows = sum(count for _, count in hot_key_counts)
        num_buckets = min(
            max(round(total_hot_rows / threshold), _MIN_SALT_BUCKETS), _MAX_SALT_BUCKETS
        )
        return HotKeys(
            {key_hash: count / total_hot_rows for key_hash, count in hot_key_counts},
            num_buckets,
        )
