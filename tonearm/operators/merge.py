"""Atomically merge a batch of changes into a stored table.

A merge into a large table looks up the stored rows for the batch's keys and writes only the rows
that change. Large tables are clustered by key so that the lookup can skip most of the data.
Passing a ``batch`` ID makes a merge idempotent: it is a no-op if that batch was already applied.
Passing a ``probe`` sample of the changes lets it detect hot keys without rescanning them.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tonearm.functions.names import column, quoted
from tonearm.operators.joins import FactJoiner
from tonearm.operators.skew import HotKeys, SkewSample
from tonearm.operators.versions import (
    END_DATE,
    START_DATE,
    all_not_null,
    history,
    latest,
)
from tonearm.session import (
    fits_broadcast,
    fits_size_limit,
    materialize,
    reaches_size_ratio,
    short_lived_scratch,
)
from tonearm.settings import MAX_DELTAS, REWRITE_WHOLE_BYTES
from tonearm.sources.versioned_table import ROW_POSITION, MicroBatch, Version

Transform = Callable[[DataFrame], DataFrame]

# Approximate maximum number of key ranges pushed down to the Parquet reader per batch.
_NUM_KEY_RANGES = 32

# Once a batch reaches this fraction of the table's rows, a delta costs more than a full rewrite.
_BACKLOG_RATIO = 0.25


def merge(
    base: Version,
    select_affected: Transform,
    apply_changes: Transform,
    sort_cols: Sequence[str],
    batch: MicroBatch | None = None,
    notes: dict | None = None,
    build_delta: Transform | None = None,
    incoming: int | None = None,
) -> Version:
    """Replace the stored rows matched by ``select_affected`` with the output of ``apply_changes``.

    ``apply_changes`` must leave unaffected rows unchanged, as it receives every row of a small
    table. For a large table, its output is diffed against its input unless ``build_delta`` is given.
    A large table is also fully rewritten if the ``incoming`` row count indicates a backlog.
    """
    if base.has_applied(batch):
        return base
    with short_lived_scratch():
        stored = base.read()
        if not (base.number and is_large(stored)) or _is_backlog(incoming, base):
            return base.rewrite(apply_changes(stored), batch, notes)
        if max(len(base.added), len(base.displaced)) >= MAX_DELTAS.value(
            stored.sparkSession
        ):
            base = base.fold(sort_cols)
        old = materialize(base.locate(select_affected))
        delta_df = (
            build_delta(old)
            if build_delta
            else _symmetric_difference(
                old, apply_changes(old.drop(ROW_POSITION)), sort_cols
            )
        )
        return base.amend(delta_df, sort_cols, batch, notes)


def _is_backlog(incoming: int | None, base: Version) -> bool:
    return incoming is not None and incoming >= _BACKLOG_RATIO * base.rows_in_files()


def _symmetric_difference(
    old: DataFrame, new: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Return rows in exactly one of two duplicate-free inputs; old rows keep their row position."""
    return (
        old.unionByName(new, allowMissingColumns=True)
        .repartitionByRange(*map(quoted, sort_cols))
        .groupBy(*map(quoted, new.columns))
        .agg(F.max(ROW_POSITION).alias(ROW_POSITION), F.count("*").alias("_sides"))
        .filter("_sides = 1")
        .drop("_sides")
    )


def with_keys_of(
    changes: DataFrame, keys: Sequence[str], stored: DataFrame
) -> DataFrame:
    """Return the ``stored`` rows whose keys appear in ``changes``, using null-safe equality."""
    key_cols = list(map(quoted, keys))
    changed_keys_df = changes.select(*key_cols)
    if isinstance(changed_keys_df.schema[0].dataType, IntegralType):
        stored, lookup_keys_df = _prune_by_key_range(stored, changed_keys_df, keys[0])
    else:
        lookup_keys_df = materialize(changed_keys_df.distinct())
    composite_key = F.struct(*key_cols).alias("_keys")
    keyed_df = stored.select("*", composite_key)
    matched = FactJoiner.distinct(keyed_df, like=keyed_df).lookup(
        lookup_keys_df.select(composite_key), "_keys", "semi"
    )
    return matched.rows.drop("_keys")


def _prune_by_key_range(
    stored: DataFrame, changed_keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return stored rows and distinct changed keys, pruned where the integer ``key`` cannot match."""
    key_value = column(key).cast("long")
    key_name = quoted(key)
    min_max_aggs = [F.min(key_value), F.max(key_value)]

    def drop_keys_above_max(lookup_keys_df: DataFrame, stored: DataFrame) -> DataFrame:
        # With increasing IDs, all but a batch's late-arriving rows are above the stored maximum.
        _, max_stored_key = stored.agg(*min_max_aggs).first()
        return lookup_keys_df.filter(key_value.isNull() | (key_value <= max_stored_key))

    # Scanning all stored keys is cheaper than shuffling a backlog's keys. For a smaller batch,
    # first prune the table to the batch's key ranges.
    is_backlog = reaches_size_ratio(
        changed_keys_df.select(key_name), _BACKLOG_RATIO, of=stored.select(key_name)
    )
    lookup_keys_df = materialize(
        (
            drop_keys_above_max(changed_keys_df, stored)
            if is_backlog
            else changed_keys_df
        ).distinct()
    )
    min_key, max_key = lookup_keys_df.agg(*min_max_aggs).first()
    range_bits = (((max_key or 0) - (min_key or 0)) // _NUM_KEY_RANGES).bit_length()
    key_ranges = (
        lookup_keys_df.filter(all_not_null(key))
        .groupBy(F.shiftright(key_value, range_bits))
        .agg(*min_max_aggs)
        .collect()
    )
    predicates = [
        f"{key_name} >= {lower} AND {key_name} <= {upper}"
        for _, lower, upper in key_ranges
    ]
    stored = stored.filter(" OR ".join([*predicates, f"{key_name} IS NULL"]))
    if not (is_backlog or fits_broadcast(lookup_keys_df)):
        lookup_keys_df = materialize(drop_keys_above_max(lookup_keys_df, stored))
    if fits_broadcast(lookup_keys_df):
        return stored, lookup_keys_df
    # There are too many keys to broadcast, but blocks of adjacent keys may be few enough.
    for block_bits in (6, 12):
        block_id = F.shiftright(key_value, block_bits)
        blocks_df = materialize(
            lookup_keys_df.select(block_id.alias("_block")).distinct()
        )
        if fits_broadcast(blocks_df):
            return (
                stored.join(blocks_df, block_id.eqNullSafe(F.col("_block")), "semi"),
                lookup_keys_df,
            )
    return stored, lookup_keys_df


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough that its files should be range-partitioned by key."""
    return not fits_size_limit(df, REWRITE_WHOLE_BYTES)


def upserted(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    probe: SkewSample | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Return the latest row per key across ``stored`` and ``changes``, partitioned for writing.

    Range partitioning takes an extra pass over the data. If the result will be shuffled again
    before it is written, set ``hashed`` to use hash partitioning instead.
    """
    combined_df = stored.unionByName(changes, allowMissingColumns=True)
    if not is_large(combined_df):
        return latest(combined_df, keys, sequence)
    return latest(
        _repartition_for_merge(stored, changes, keys, sequence, probe, hashed),
        keys,
        sequence,
    )


def _repartition_for_merge(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    probe: SkewSample | None,
    hashed: bool = False,
) -> DataFrame:
    """Union the inputs and shuffle once for both deduplication and, unless ``hashed``, file order.

    All rows for a key go to one task, so a batch with hot keys is deduplicated first.
    """
    if HotKeys.find(changes, keys, probe):
        changes = latest(changes, keys, sequence)
    combined_df = stored.unionByName(changes, allowMissingColumns=True)
    key_cols = list(map(quoted, keys))
    return (
        combined_df.repartition(*key_cols)
        if hashed
        else combined_df.repartitionByRange(*key_cols)
    )


def _build_upsert_delta(
    old: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    probe: SkewSample | None,
) -> DataFrame:
    """Return the upsert delta: each inserted or updated row, plus any stored row it replaces."""
    combined_df = _repartition_for_merge(old, changes, keys, sequence, probe)
    data_cols = combined_df.drop(ROW_POSITION).columns
    # A stored row outranks an identical change because only the stored row has a row position.
    sort_key = F.struct(
        *map(quoted, dict.fromkeys([sequence, *data_cols, ROW_POSITION]))
    )
    stored_row = F.max(F.when(F.col(ROW_POSITION).isNotNull(), sort_key))
    return (
        combined_df.groupBy(*map(quoted, keys))
        .agg(F.max(sort_key).alias("_winner"), stored_row.alias("_stored"))
        .filter(F.col("_winner")[ROW_POSITION].isNull())
        .select(F.inline(F.array("_winner", "_stored")))
        .filter(all_not_null(sequence))
        .select(*map(quoted, data_cols), ROW_POSITION)
    )


def merge_latest(
    base: Version,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    batch: MicroBatch | None = None,
    notes: dict | None = None,
    probe: SkewSample | None = None,
) -> Version:
    """Merge as SCD Type 1, keeping the row with the greatest non-null ``sequence`` per key."""
    changes = changes.filter(all_not_null(sequence))
    upsert_kwargs = {
        "changes": changes,
        "keys": keys,
        "sequence": sequence,
        "probe": probe,
    }
    apply_changes = partial(upserted, **upsert_kwargs)
    build_delta = partial(_build_upsert_delta, **upsert_kwargs)
    return merge(
        base,
        partial(with_keys_of, changes, keys),
        apply_changes,
        keys,
        batch,
        notes,
        build_delta,
    )


def merge_history(
    base: Version,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    batch: MicroBatch | None = None,
    notes: dict | None = None,
    probe: SkewSample | None = None,
) -> Version:
    """Merge as SCD Type 2: each change adds a version and splits the validity period it falls in."""

    def apply_changes(stored: DataFrame) -> DataFrame:
        combined_df = stored.unionByName(changes, allowMissingColumns=True)
        combined_sample = SkewSample.of(stored).union(probe) if probe else None
        return history(
            combined_df,
            keys,
            sequence,
            in_key_ranges=is_large(combined_df),
            probe=combined_sample,
        )

    return merge(
        base,
        partial(with_keys_of, changes, keys),
        apply_changes,
        [*keys, sequence],
        batch,
        notes,
    )


def merge_totals(
    base: Version,
    increments_df: DataFrame,
    keys: Sequence[str],
    batch: MicroBatch,
    keep: Column | None = None,
) -> Version:
    """Add ``increments_df`` (one row per key) to stored totals, deleting those that fail ``keep``."""
    key_cols = list(map(quoted, keys))

    def apply_increments(stored: DataFrame) -> DataFrame:
        combined_df = stored.unionByName(increments_df, allowMissingColumns=True)
        sums = [
            F.sum(quoted(name)).alias(name)
            for name in combined_df.columns
            if name not in keys
        ]
        partitioned_df = (
            combined_df.repartitionByRange(*key_cols)
            if is_large(combined_df)
            else combined_df
        )
        totals_df = partitioned_df.groupBy(*key_cols).agg(*sums)
        return totals_df if keep is None else totals_df.filter(keep)

    return merge(
        base, partial(with_keys_of, increments_df, keys), apply_increments, keys, batch
    )


def get_scd1_merge_actions(
    base: Version,
    merged: Version,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Return the action an SCD Type 1 merge from ``base`` to ``merged`` took per key in ``changes``.

    The output has the key's stored row, ``merge_action`` ('inserted', 'updated' or 'ignored') and
    ``old_sequence``, the sequence value of the previously stored row.
    """
    changes = changes.filter(all_not_null(sequence))
    versions = (replace(base, schema=merged.schema), merged)
    before_df, after_df = (
        with_keys_of(changes, keys, version.read()) for version in versions
    )
    row_struct = F.struct(*map(quoted, after_df.columns))
    old_df = before_df.select(*map(quoted, keys), row_struct.alias("_old"))
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_old") != row_struct, "updated")
        .otherwise("ignored")
    )
    return after_df.join(old_df, list(keys), "left").select(
        *map(quoted, after_df.columns),
        action.alias("merge_action"),
        F.col("_old")[sequence].alias("old_sequence"),
    )


def get_scd2_merge_actions(merged: Version, keys: Sequence[str]) -> DataFrame:
    """Return the row versions added or modified by the SCD Type 2 merge that produced ``merged``.

    ``merge_action`` is 'inserted', 'closed' (no longer current), 'shortened' (split by a
    late-arriving change) or 'replaced' (lost a tiebreak); ``old_end_date`` is the previous end date.
    """
    before_df, after_df = merged.changes()
    row_struct = F.struct(*map(quoted, after_df.columns))
    old_df = before_df.select(*map(quoted, keys), START_DATE, row_struct.alias("_old"))
    old_end_date = F.col("_old")[END_DATE]
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(old_end_date.isNull() & F.col(END_DATE).isNotNull(), "closed")
        .when(F.col(END_DATE) < old_end_date, "shortened")
        .when(F.col("_old") != row_struct, "replaced")
    )
    return (
        after_df.join(old_df, [*keys, START_DATE], "left")
        .withColumns({"merge_action": action, "old_end_date": old_end_date})
        .filter(F.col("merge_action").isNotNull())
        .drop("_old")
    )
