"""Tests that table merges are atomic and independent of batch boundaries and order."""

from datetime import datetime
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.expected import (
    CHANGE_SCHEMA,
    expected_history,
    expected_latest,
    generate_random_changes,
)
from tests.rows import frame, rows_written
from tonearm.operators.merge import (
    get_scd2_merge_actions,
    merge_history,
    merge_latest,
    merge_totals,
    get_scd1_merge_actions,
    with_keys_of,
)
from tonearm.plans.replay import split_by_arrival
from tonearm.session import materialize
from tonearm.settings import MAX_DELTAS
from tonearm.sources.versioned_table import MicroBatch
from tonearm.star import PLAYS, TRACKS, USERS, FeedStar

MERGE_FUNCTIONS = [merge_latest, merge_history]


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(merge_latest, expected_latest), (merge_history, expected_history)],
)
def test_table_is_correct_after_each_out_of_order_batch(
    spark, lake, either_size, merge, expected
):
    table = lake.gold("things")
    changes = generate_random_changes(seed=6)
    received = []
    Random(6).shuffle(changes)
    for batch in (changes[:100], changes[100:103], [], changes[103:], changes[:50]):
        received += batch
        merge(table.version(), frame(spark, CHANGE_SCHEMA, *batch), ["id"], "time")
        assert_same_rows(table.read(), expected(received))


@pytest.mark.parametrize(
    ("table", "merge"),
    [(PLAYS, merge_latest), (USERS, merge_history), (TRACKS, merge_history)],
)
def test_daily_merge_has_low_write_amplification(
    spark, lake, as_if_large, medium_feeds, table, merge
):
    changes_df = FeedStar.in_folder(spark, medium_feeds).changes(table)
    initial_df, daily_df, _ = split_by_arrival(
        changes_df, datetime(2024, 10, 10), datetime(2024, 10, 11)
    )
    before = merge(
        lake.gold(table.name).version(), initial_df, [table.key], table.sequence
    )

    after = merge(before, daily_df, [table.key], table.sequence)

    assert 0 < rows_written(after) <= 3 * daily_df.count() < rows_written(before) / 20
    full_load = merge(
        lake.gold("whole").version(),
        initial_df.union(daily_df),
        [table.key],
        table.sequence,
    )
    assert_same_rows(after.read(), collect_sorted_rows(full_load.read()))


def test_scd2_merge_writes_only_affected_versions(spark, lake, as_if_large):
    changes = [(5000, 2 * time, "a", 1) for time in range(90)]
    late_change = (5000, 7, "b", 1)
    table = lake.gold("things")
    before = merge_history(
        table.version(), frame(spark, CHANGE_SCHEMA, *changes), ["id"], "time"
    )

    after = merge_history(
        before, frame(spark, CHANGE_SCHEMA, late_change, changes[0]), ["id"], "time"
    )

    intervals = [
        collect_sorted_rows(df.select("time", "end_date")) for df in after.changes()
    ]
    assert intervals == [[(6, 8)], [(6, 7), (7, 8)]]
    assert_same_rows(after.read(), expected_history([*changes, late_change]))


@pytest.mark.parametrize("threshold", ["10m", "20k", -1])
def test_key_lookup_returns_exactly_the_batch_keys(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    boundary_df = frame(spark, "id bigint", (None,), (-(2**63),), (2**63 - 1,))
    batch_df = spark.range(0, 40_000, 2).union(boundary_df)

    matched_df = with_keys_of(
        batch_df, ["id"], materialize(spark.range(100_000).union(boundary_df))
    )

    assert collect_sorted_rows(matched_df) == collect_sorted_rows(batch_df)
    assert "LessThanOrEqual(id,39998)" in get_query_plan(matched_df, "formatted")


def test_backlog_key_lookup_materializes_only_late_keys(spark):
    late_df = frame(spark, "id bigint", (None,), (-1,), (7,), (7,), (999,))
    target_df = materialize(spark.range(1000).union(frame(spark, "id bigint", (None,))))

    with patch(
        "tonearm.operators.merge.materialize", side_effect=materialize
    ) as materialize_spy:
        matched_df = with_keys_of(
            spark.range(1000, 9000).union(late_df), ["id"], target_df
        )

    assert collect_sorted_rows(matched_df) == [(None,), (7,), (999,)]
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [4]


@pytest.mark.parametrize("ids", [[], [None], [-5], [None, 3, 3, 9000]])
@pytest.mark.parametrize("with_null", [False, True])
def test_backlog_key_lookup_handles_empty_target_and_null_or_duplicate_keys(
    spark, ids, with_null
):
    target_df = materialize(frame(spark, "id bigint", *((key,) for key in ids)))
    batch_df = spark.range(9000).union(
        frame(spark, "id bigint", *[(None,)] * with_null)
    )

    matched_df = with_keys_of(batch_df, ["id"], target_df)

    assert collect_sorted_rows(matched_df) == [
        (key,) for key in ids if key == 3 or key is None and with_null
    ]


def test_delta_merging_and_compaction_preserve_data(
    spark, lake, as_if_large, configure
):
    configure({MAX_DELTAS.key: 2})
    table, received = lake.gold("things"), []
    for batch_id in range(5):
        batch = [
            (0, batch_id, "a", 1),
            (batch_id, batch_id, "b", 1),
            (batch_id + 1, 0, "c", 1),
        ]
        received += batch
        batch_df = frame(spark, CHANGE_SCHEMA, *batch)
        metadata = {"number": batch_id}
        merged = merge_latest(
            table.version(),
            batch_df,
            ["id"],
            "time",
            MicroBatch("s", batch_id),
            metadata,
        )
        assert len(merged.added) <= 2
    lake.register_gold("things")

    compacted = merged.compact(["id"])

    for df in (merged.read(), compacted.read(), spark.table(lake.gold_name("things"))):
        assert_same_rows(df, expected_latest(received))
    assert "Join" not in get_query_plan(compacted.read()) and compacted.notes == {
        "number": 4
    }
    assert (
        compacted.compact(["id"]) == compacted
        and table.made_by(MicroBatch("s", 4)) == merged
    )


@pytest.mark.parametrize("merge", MERGE_FUNCTIONS)
def test_failed_merge_leaves_table_unchanged(spark, lake, merge):
    table = lake.gold("things")
    before = merge(
        table.version(), frame(spark, "id bigint, time bigint", (1, 1)), ["id"], "time"
    )
    failing_df = spark.range(8).withColumn(
        "time", F.expr("if(id = 7, raise_error('lost'), id)")
    )

    with pytest.raises(Exception, match="lost"):
        merge(before, failing_df, ["id"], "time")

    assert table.version() == before


def test_added_columns_are_null_in_files_that_were_not_rewritten(
    spark, lake, as_if_large
):
    initial_df = frame(spark, "id bigint, time int", (1, 1), (100_000, 1), (200_000, 1))
    evolved_df = frame(spark, "id bigint, time int, extra string", (1, 2, "new"))
    base = merge_latest(lake.gold("things").version(), initial_df, ["id"], "time")

    merged = merge_latest(base, evolved_df, ["id"], "time")

    assert collect_sorted_rows(merged.read()) == [
        (1, 2, "new"),
        (100_000, 1, None),
        (200_000, 1, None),
    ]
    lake.register_gold("things")
    assert collect_sorted_rows(
        spark.table(lake.gold_name("things"))
    ) == collect_sorted_rows(merged.read())


def test_merge_totals_is_idempotent_on_batch_replay(spark, lake, either_size):
    table = lake.gold("totals")
    batches = {0: [("a", 2), (None, 1), ("b", 1)], 1: [("a", 3), (None, 1), ("b", -1)]}
    for batch_id in (0, 1, 1):
        increments_df = frame(spark, "name string, n bigint", *batches[batch_id])
        merge_totals(
            table.version(),
            increments_df,
            ["name"],
            MicroBatch("s", batch_id),
            F.col("n") > 0,
        )

    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 5)]


def test_scd1_merge_reports_action_per_key(spark, lake, either_size):
    target_df = frame(
        spark, CHANGE_SCHEMA, *((key, 5, "a", None) for key in range(1, 6))
    )
    changes = [
        (1, 6, None, 1),
        (2, 4, "z", 1),
        (3, 5, "a", None),
        (4, 5, "a", 1),
        (9, 1, "a", 1),
    ]
    batch_df = frame(spark, CHANGE_SCHEMA, *changes)
    base = merge_latest(lake.gold("things").version(), target_df, ["id"], "time")

    actions_df = get_scd1_merge_actions(
        base, merge_latest(base, batch_df, ["id"], "time"), batch_df, ["id"], "time"
    )

    assert collect_sorted_rows(actions_df) == [
        (1, 6, None, 1, "updated", 5),
        (2, 5, "a", None, "ignored", 5),
        (3, 5, "a", None, "ignored", 5),
        (4, 5, "a", 1, "updated", 5),
        (9, 1, "a", 1, "inserted", None),
    ]


def test_scd2_merge_reports_action_per_changed_version(spark, lake, either_size):
    target_df = frame(
        spark,
        CHANGE_SCHEMA,
        (1, 1, "a", 1),
        (1, 5, "a", 1),
        (2, 1, "a", 1),
        (3, 1, "a", 1),
    )
    batch_df = frame(
        spark,
        CHANGE_SCHEMA,
        (1, 3, "a", 1),
        (1, 7, "a", 1),
        (2, 1, "b", 1),
        (3, 1, "a", 1),
    )
    base = merge_history(lake.gold("things").version(), target_df, ["id"], "time")

    actions_df = get_scd2_merge_actions(
        merge_history(base, batch_df, ["id"], "time"), ["id"]
    )

    assert collect_sorted_rows(
        actions_df.select("id", "time", "merge_action", "old_end_date", "end_date")
    ) == [
        (1, 1, "shortened", 5, 3),
        (1, 3, "inserted", None, 5),
        (1, 5, "closed", None, 7),
        (1, 7, "inserted", None, None),
        (2, 1, "replaced", None, None),
    ]
