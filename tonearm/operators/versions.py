"""Build current rows (SCD Type 1) and full histories (SCD Type 2) from a change feed.

Ties on the ordering column are broken by comparing all columns from left to right, with nulls
lowest. Results are therefore deterministic regardless of input order or partitioning, and a
retried task selects the same rows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.names import column, quoted
from tonearm.operators.skew import HotKeys, SkewSample
from tonearm.operators.timeline import Timeline
from tonearm.session import fits_broadcast, materialize

START_DATE = "start_date"
END_DATE = "end_date"


def all_not_null(*col_names: str) -> Column:
    """Return a condition that is true where all the given columns are non-null."""
    return reduce(and_, (column(name).isNotNull() for name in col_names))


def prune_trailing_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop all columns after the rightmost of ``required_cols``.

    Ties are broken from left to right, so trailing columns cannot affect the required values
    after deduplication and do not need to be read or shuffled.
    """
    return df.drop(*df.columns[max(map(df.columns.index, required_cols)) + 1 :])


def latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the latest row per key by ``order_col``, keeping the greatest row on ties."""
    return _deduplicate_by_key(df, keys, order_col, F.max)


def latest_repartitioned(
    df: DataFrame, keys: Sequence[str], order_col: str, num_partitions: int | None
) -> DataFrame:
    """Run ``latest`` across ``num_partitions`` partitions, for inputs that are cheap to rescan.

    On its own, the aggregation sorts each input split in full, however many rows it decompresses
    to. This variant shuffles first and pre-aggregates only the hot keys.
    """
    if not num_partitions:
        return latest(df, keys, order_col)
    key_columns = list(map(column, keys))
    if hot_keys := HotKeys.find(df.select(*key_columns), keys):
        is_hot = hot_keys.include(key_columns)
        df = df.filter(~is_hot).unionByName(latest(df.filter(is_hot), keys, order_col))
    return latest(df.repartition(num_partitions, *key_columns), keys, order_col)


def earliest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the earliest row per key by ``order_col``, keeping the smallest row on ties."""
    return _deduplicate_by_key(df, keys, order_col, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    if set(df.columns) == set(keys):
        return df.distinct()
    # Partial aggregation reduces a hot key to one row per task before the shuffle. Select the keys
    # from the aggregated struct, not the grouping columns, so a downstream join gets its own
    # shuffle. Without it, adaptive query execution would not split the other side's hot keys.
    sort_cols = [order_col, *(name for name in df.columns if name != order_col)]
    selected_row = agg_fn(F.struct(*map(quoted, sort_cols))).alias("_row")
    deduplicated_df = df.groupBy(*map(quoted, keys)).agg(selected_row)
    return deduplicated_df.select(*(f"_row.{quoted(name)}" for name in df.columns))


def unseen(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys are not in ``existing_df``, using a null-safe anti join."""
    join_keys = list(map(quoted, keys))
    join_conditions = [F.expr(f"fresh.{name} <=> seen.{name}") for name in join_keys]
    df = df.alias("fresh")
    existing_df = existing_df.alias("seen")
    if fits_broadcast(df.select(*join_keys)) and not fits_broadcast(existing_df):
        # Prefilter the large existing side with a broadcast semi join to avoid shuffling it.
        existing_df = existing_df.join(df.select(*join_keys), join_conditions, "semi")
    return df.join(existing_df, join_conditions, "anti")


def history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    in_key_ranges: bool = False,
    probe: SkewSample | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history with one version per key and non-null ``sequence_col`` value.

    Each version is valid from ``start_date`` until ``end_date``, which is the start of the key's
    next version, or null for the current one. An ``end_date`` from a previous run can only move
    earlier, so part of a stored history can be merged with new changes without reading the rest.
    Set ``in_key_ranges`` to range-partition the result by key. Pass an existing skew sample of
    ``changes`` as ``probe`` to avoid resampling.
    """
    changes = changes.filter(all_not_null(sequence_col))
    quoted_keys = list(map(quoted, keys))
    hot_keys = HotKeys.find(changes, keys, probe)
    if hot_keys:
        versions_df = _build_scd2_versions(changes, keys, sequence_col, hot_keys)
        return (
            versions_df.repartitionByRange(*quoted_keys, START_DATE)
            if in_key_ranges
            else versions_df
        )
    # Without hot keys, one shuffle covers deduplication, the window and the output partitioning.
    changes = (
        changes.repartitionByRange(*quoted_keys)
        if in_key_ranges
        else changes.repartition(*quoted_keys)
    )
    return _build_scd2_versions(changes, keys, sequence_col, None)


def _build_scd2_versions(
    changes: DataFrame, keys: Sequence[str], sequence_col: str, hot_keys: HotKeys | None
) -> DataFrame:
    version_keys = list(map(quoted, [*keys, sequence_col]))
    data_cols = [
        quoted(name) for name in changes.columns if name not in (START_DATE, END_DATE)
    ]
    attributes = F.struct(*(name for name in data_cols if name not in version_keys))
    known_end = (
        F.col(END_DATE)
        if END_DATE in changes.columns
        else F.when(F.lit(False), column(sequence_col))
    )
    versions_df = (
        changes.groupBy(*version_keys)
        .agg(F.max(attributes).alias("_row"), F.min(known_end).alias("_known_end"))
        .select(*version_keys, "_row.*", "_known_end")
    )
    if hot_keys:
        versions_df = materialize(versions_df)
    timeline = Timeline.slicing(hot_keys, versions_df, keys, [sequence_col])
    with_next_df = timeline.with_next("_next", column(sequence_col)).rows()
    end_date = F.least("_known_end", "_next")
    return with_next_df.select(
        *data_cols, column(sequence_col).alias(START_DATE), end_date.alias(END_DATE)
    )


def collapse_history(
    versions_df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with identical ``tracked_cols`` into one validity period.

    Use this as a view over the full history, not as a storage format: a late-arriving change
    cannot be placed correctly between collapsed versions.
    """
    state = F.struct(*map(quoted, tracked_cols))
    period_start = F.when(~state.eqNullSafe(F.col("_state_before")), F.col(START_DATE))
    with_period_df = (
        Timeline.of(versions_df, keys, [START_DATE])
        .with_previous("_state_before", state)
        .with_previous("_opened", period_start)
        .rows()
        .withColumn("_period", F.coalesce(period_start, "_opened"))
    )
    return (
        with_period_df.groupBy(*map(quoted, [*keys, "_period", *tracked_cols]))
        .agg(
            F.max_by(END_DATE, START_DATE).alias(END_DATE),
            F.count("*").alias("versions"),
        )
        .withColumnRenamed("_period", START_DATE)
        .select(*map(quoted, [*keys, START_DATE, END_DATE, *tracked_cols, "versions"]))
    )
