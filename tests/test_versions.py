"""Tests for latest records, SCD Type 2 history and point-in-time joins against a Python reference."""

import re
from itertools import groupby
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
)
from tests.expected import (
    CHANGE_SCHEMA,
    expected_history,
    expected_latest,
    generate_random_changes,
)
from tests.rows import frame
from tonearm.operators.as_of import VersionLookup
from tonearm.operators.joins import FactJoiner
from tonearm.operators.skew import HotKeys
from tonearm.operators.timeline import Timeline
from tonearm.operators.versions import (
    prune_trailing_columns,
    earliest,
    history,
    latest,
    collapse_history,
    unseen,
)
from tonearm.settings import HOT_KEY_ROWS, SKEW_CHECK_BYTES

_NUMBERS = st.none() | st.integers(0, 2)
_LABELS = st.none() | st.text("aBé", max_size=1)


@given(st.lists(st.tuples(_NUMBERS, _NUMBERS, _LABELS, _NUMBERS), min_size=10))
def test_earliest_and_latest_break_ties_by_remaining_columns(spark, changes):
    df = frame(spark, CHANGE_SCHEMA, *changes).repartition(3)
    earliest_by_key = {row[0]: row for row in reversed(sort_rows(changes))}
    latest_by_key = {row[0]: row for row in sort_rows(changes)}

    assert_same_rows(earliest(df, ["id"], "time"), list(earliest_by_key.values()))
    assert_same_rows(latest(df, ["id"], "time"), list(latest_by_key.values()))


def test_pruning_trailing_columns_preserves_latest_values(spark):
    changes = generate_random_changes(seed=1)
    pruned_df = prune_trailing_columns(
        frame(spark, CHANGE_SCHEMA, *changes).dropna(subset="time"), "label"
    )
    assert_same_rows(
        latest(pruned_df, ["id"], "time"), [row[:3] for row in expected_latest(changes)]
    )


def test_unseen_uses_null_safe_key_comparison(spark):
    df = frame(spark, "id int", (None,), (1,), (2,))
    seen_df = frame(spark, "id int", (None,), (1,))
    assert collect_sorted_rows(unseen(df, seen_df, ["id"])) == [(2,)]


def test_unseen_broadcasts_small_batch_against_large_table(spark):
    unseen_df = unseen(
        frame(spark, "id bigint", (-1,), (5,)), spark.range(2_000_000), ["id"]
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", get_query_plan(unseen_df))
    assert collect_sorted_rows(unseen_df) == [(-1,)]


@pytest.mark.parametrize("in_key_ranges", [False, True])
def test_history(spark, either_size, in_key_ranges):
    changes = generate_random_changes(seed=2)
    history_df = history(
        frame(spark, CHANGE_SCHEMA, *changes), ["id"], "time", in_key_ranges
    )
    assert_same_rows(history_df, expected_history(changes))


def test_history_with_composite_key_and_special_characters_in_column_names(
    spark, either_size
):
    changes = [(1, "a", n) for n in range(20)] + [(1, "b", 5)]
    df = frame(spark, "a int, b string, c int", *changes).toDF(
        "shop.id", "item id", "seen.at"
    )

    history_df = history(df, ["shop.id", "item id"], "seen.at")

    item_a_versions = [(1, "a", n, n, n + 1 if n < 19 else None) for n in range(20)]
    assert_same_rows(history_df, [*item_a_versions, (1, "b", 5, 5, None)])


def test_history_without_hot_keys_uses_one_shuffle(spark):
    history_df = history(
        frame(spark, CHANGE_SCHEMA, *generate_random_changes(seed=3)), ["id"], "time"
    )
    assert get_query_plan(history_df).count("Exchange") == 1


def test_collapse_history_starts_new_period_only_when_tracked_columns_change(
    spark, either_size
):
    changes = generate_random_changes(seed=4)
    expected = []
    for (key, label), group in groupby(
        expected_history(changes), lambda row: (row[0], row[2])
    ):
        versions = list(group)
        expected.append((key, versions[0][-2], versions[-1][-1], label, len(versions)))

    result = collapse_history(
        history(frame(spark, CHANGE_SCHEMA, *changes), ["id"], "time"),
        ["id"],
        ["label"],
    )

    assert_same_rows(result, expected)


def test_previous_and_next_values_propagate_across_all_null_slices(spark, as_if_large):
    df = spark.range(200).select(F.lit(1).alias("key"), F.col("id").alias("time"))
    sparse_col = F.when(F.col("time").isin(20, 150), F.col("time"))

    timeline = (
        Timeline.of(df, ["key"], ["time"])
        .with_previous("a", sparse_col)
        .with_next("b", sparse_col)
    )

    expected = [
        (
            1,
            time,
            max((value for value in (20, 150) if value < time), default=None),
            min((value for value in (20, 150) if value > time), default=None),
        )
        for time in range(200)
    ]
    assert_same_rows(timeline.rows(), expected)


def test_hot_key_is_split_into_small_slices(spark, configure):
    configure({SKEW_CHECK_BYTES.key: 0, HOT_KEY_ROWS.key: 1000})
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS time"
    )

    sliced_df = Timeline.of(df, ["key"], ["time"]).frame.drop("time")

    assert len(HotKeys.find(df, ["key"]).shares) == 1
    assert HotKeys.find(df, ["time"]) is None
    assert (
        sliced_df.groupBy(sliced_df.columns).count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_hot_key_is_sliced_by_log_position(spark, configure, kind):
    configure({SKEW_CHECK_BYTES.key: 0, HOT_KEY_ROWS.key: 1000})
    position = F.format_string("log-%08x", "id").cast(kind).alias("position")
    df = spark.range(9000).select(
        "id", F.expr("if(id % 3 = 0, -1, id) AS key"), position
    )

    timeline = Timeline.of(df, ["key"], ["position"])

    assert (
        timeline.frame.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 500
    )
    lagged_df = (
        timeline.with_previous("before", F.col("id")).rows().select("id", "before")
    )
    assert_same_rows(
        lagged_df, [(n, n - 3 if n and n % 3 == 0 else None) for n in range(9000)]
    )


def test_as_of_join_matches_version_valid_at_event_time(spark, either_size):
    changes = generate_random_changes(seed=5)
    rng = Random(5)
    keys = [None, 0, 0, 0, 99, *range(12)]
    times = [None, *range(-2, 45)]
    events = [(rng.choice(keys), rng.choice(times)) for _ in range(300)]
    versions = expected_history(changes)

    def get_attributes_as_of(key, event_time) -> tuple:
        candidates = [
            row
            for row in versions
            if row[0] == key and event_time is not None and row[1] <= event_time
        ]
        return candidates[-1][2:4] if candidates else (None, None)

    joiner = FactJoiner.of(frame(spark, "id bigint, at int", *events))
    history_df = history(frame(spark, CHANGE_SCHEMA, *changes), ["id"], "time").drop(
        "time"
    )

    result = VersionLookup(history_df, "id", joiner, "at").attach(joiner).rows

    assert_same_rows(
        result, [(*event, *get_attributes_as_of(*event)) for event in events]
    )
