"""Looking at a row's neighbours in time without handing a whole key to one task.

A window partitioned by key stalls when one key holds a large share of the rows. Such keys are cut
into time slices of equal size. Each slice gets one seed row that carries what the slices before it
have to pass on, and the window then runs per key and slice with exactly the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tonearm.functions.names import column, quoted
from tonearm.functions.times import EPOCH, moment, seconds_between
from tonearm.operators.skew import HotKeys
from tonearm.session import materialize

_SLICE = "_slice"
_SEED = "_seed"


@dataclass(frozen=True)
class Timeline:
    """Rows in order within their key. The ``order`` columns must be non-null and break all ties."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Order ``rows``, first running a job to find heavy keys unless the input is small."""
        heavy = HotKeys.find(rows, keys)
        return cls.slicing(heavy, materialize(rows) if heavy else rows, keys, order)

    @classmethod
    def slicing(
        cls,
        heavy: HotKeys | None,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> Timeline:
        """Order ``rows``, whose ``heavy`` keys are known. Slicing reads the rows several times."""
        frame = _slice_hot_keys(rows, keys, order[0], heavy) if heavy else rows
        return cls(frame, tuple(keys), tuple(order))

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add as ``name`` the last non-null ``value`` among the key's earlier rows."""
        return self._with_nearest(name, value, F.asc_nulls_first, F.max_by)

    def with_next(self, name: str, value: Column) -> Timeline:
        """Add as ``name`` the first non-null ``value`` among the key's later rows."""
        return self._with_nearest(name, value, F.desc_nulls_first, F.min_by)

    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def _with_nearest(
        self,
        name: str,
        value: Column,
        direction: Callable[[str], Column],
        outermost: Callable[[str, Column], Column],
    ) -> Timeline:
        keys = list(map(quoted, self.keys))
        order = list(map(quoted, self.order))

        def nearest(within: list[str], along: list[str]) -> Column:
            window = Window.partitionBy(*within).orderBy(*map(direction, along))
            passed = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.last(name, ignorenulls=True).over(passed)

        rows = self.frame.withColumn(name, value)
        if _SLICE not in rows.columns:
            return replace(self, frame=rows.withColumn(name, nearest(keys, order)))

        position = F.when(F.col(name).isNotNull(), F.struct(*order))
        seeds = (
            rows.filter(F.col(_SLICE).isNotNull())
            .groupBy(*keys, _SLICE)
            .agg(outermost(name, position).alias(name))
            .withColumns({name: nearest(keys, [_SLICE]), _SEED: F.lit(True)})
        )
        # Seeds are null in the order columns, so they come first in either direction.
        seeded = rows.unionByName(seeds, allowMissingColumns=True)
        linked = seeded.withColumn(name, nearest([*keys, _SLICE], order))
        return replace(self, frame=linked.filter(F.col(_SEED).isNull()).drop(_SEED))


def _slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], time: str, heavy: HotKeys
) -> DataFrame:
    """Add a slice number, rising with ``time``, to the rows of heavy keys."""
    axis = _to_sortable_number(rows, time)
    is_heavy = heavy.include(list(map(column, keys)))
    if isinstance(rows.schema[time].dataType, (StringType, BinaryType)):
        rank = _rank_against_sample(rows.filter(is_heavy), time, heavy.pieces)
        return rows.withColumn(_SLICE, F.when(is_heavy, rank))
    if axis is None:
        return rows
    placed = rows.withColumn("_axis", F.when(is_heavy, axis))
    slicer = QuantileDiscretizer(
        inputCol="_axis",
        outputCol=_SLICE,
        numBuckets=heavy.pieces,
        relativeError=0.25 / heavy.pieces,
        handleInvalid="keep",
    )
    return slicer.fit(placed).transform(placed).withMetadata(_SLICE, {}).drop("_axis")


def _rank_against_sample(rows: DataFrame, name: str, size: int) -> Column:
    """How many of ``size`` values drawn from a column don't exceed it, by binary search."""
    drawn = (
        rows.select(column(name).alias("value")).distinct().orderBy(F.xxhash64("value"))
    )
    (listed,) = drawn.limit(size).agg(F.sort_array(F.collect_list("value"))).first()
    edges = F.lit(listed).cast(ArrayType(rows.schema[name].dataType))

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(edges, rank + step - 1) <= column(name), rank + step
        ).otherwise(rank)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _to_sortable_number(rows: DataFrame, name: str) -> Column | None:
    """A number that never falls as the column rises; None if its type has no such number."""
    kind = rows.schema[name].dataType
    if isinstance(kind, (DateType, TimestampNTZType)):
        return seconds_between(moment(EPOCH), column(name).cast("timestamp_ntz")).cast(
            "double"
        )
    if isinstance(kind, (NumericType, TimestampType)):
        return column(name).cast("double")
    return None
