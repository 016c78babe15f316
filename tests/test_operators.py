"""Tests for data quality expectations, star views, rankings and deterministic sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_query_plan, collect_sorted_rows, collect_sorted_values
from tests.rows import frame, land
from tonearm.operators.expectations import passes_all, quarantine, build_rule_report
from tonearm.operators.frames import top_n_per_group, top_n
from tonearm.operators.sampling import capped_sample, stratified_split
from tonearm.operators.star_view import JoinSpec, build_star_view
from tonearm.streaming.silver import SilverSpec, refresh_silver

RULES = {"has an id": "id IS NOT NULL", "is.positive": "size > 0"}


@pytest.fixture
def sized(spark):
    return frame(spark, "id int, size int", (1, 5), (2, None), (None, 5), (None, 0))


def test_quarantine_treats_null_rule_result_as_failure(lake, sized):
    valid_table = lake.silver("clean")
    quarantine_table = lake.silver("set_aside")

    assert quarantine(sized, RULES, valid_table, quarantine_table, "only") == (1, 3)
    assert collect_sorted_rows(valid_table.read()) == [(1, 5)]
    assert collect_sorted_rows(quarantine_table.read()) == [
        (None, 0, "has an id,is.positive"),
        (None, 5, "has an id"),
        (2, None, "is.positive"),
    ]


def test_row_failing_multiple_rules_counts_as_dropped_once(sized):
    assert collect_sorted_rows(build_rule_report(sized, RULES)) == [
        (name, 2, 2, 1, 3) for name in RULES
    ]


def test_all_rows_pass_empty_rule_set(sized):
    assert sized.filter(passes_all({})).count() == 4


def test_star_view_joins_dataframes_and_named_tables_on_any_earlier_alias(spark, lake):
    land(lake.bronze("labels"), "code int, label string", (7, "seven"))
    refresh_silver(lake, [SilverSpec("labels")])
    fact_df = frame(spark, "id int, link int", (1, 10), (2, None), (3, 30))
    links_df = frame(spark, "link int, code int", (10, 7), (10, 8), (None, 7))
    specs = [
        JoinSpec(fact_df, "f", ["f.id"]),
        JoinSpec(links_df, "k", ["k.code * 2 AS doubled"], "f.link = k.link"),
        JoinSpec(lake.silver_name("labels"), "n", ["n.label"], "k.code = n.code"),
    ]

    view_df = build_star_view(spark, specs)

    assert view_df.columns == ["id", "doubled", "label"]
    assert collect_sorted_rows(view_df) == [
        (1, 14, "seven"),
        (1, 16, None),
        (2, None, None),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "entries",
    [
        [],
        [("a", "true")],
        [("a", None), ("b", None)],
        [("a", None), ("A", "a.id = A.id")],
    ],
)
def test_star_view_rejects_invalid_join_specs(spark, sized, entries):
    with pytest.raises(ValueError):
        build_star_view(
            spark,
            [JoinSpec(sized, alias, ["1"], condition) for alias, condition in entries],
        )


def test_rankings_break_ties_by_ascending_id(spark):
    scores = [(4, None, 9), (3, None, 9), (2, "a", 1), (1, None, 5)]
    df = frame(spark, "id int, kind string, score int", *scores).repartition(2)
    top_per_kind_df = top_n_per_group(df, ["kind"], "score", "id", 2).select(
        "rank_no", "id"
    )

    assert collect_sorted_rows(top_n(df, "score", "id", 2)) == [
        (1, 3, None, 9),
        (2, 4, None, 9),
    ]
    assert collect_sorted_rows(top_per_kind_df) == [(1, 2), (1, 3), (2, 4)]
    assert "row_number(), 2, Partial" in get_query_plan(top_per_kind_df)


def test_sample_is_capped_uniform_and_deterministic(spark):
    df = spark.range(20_000)

    ids = collect_sorted_values(capped_sample(df, "id", 2000, seed=1), "id")

    assert len(set(ids)) == 2000
    assert all(
        150 < size < 250 for size in Counter(key // 2000 for key in ids).values()
    )
    assert ids == collect_sorted_values(
        capped_sample(df.repartition(3), "id", 2000, seed=1), "id"
    )
    assert ids != collect_sorted_values(capped_sample(df, "id", 2000, seed=2), "id")
    assert capped_sample(spark.range(5), "id", 2000, seed=1).count() == 5


def test_stratified_split_holds_out_lowest_hashes_per_class(spark):
    label_expr = F.expr(
        "CASE WHEN id < 1 THEN 2 WHEN id < 9 THEN NULL ELSE int(id % 3 = 0) END"
    )
    df = spark.range(30_000).withColumns(
        {"label": label_expr, "draw": F.xxhash64(F.lit(42), "id")}
    )
    ids_by_label = {}
    for key, label, _ in sorted(collect_sorted_rows(df), key=lambda row: row[2]):
        ids_by_label.setdefault(label, []).append(key)

    split_df = stratified_split(df.repartition(5), "id", "label", 0.2, seed=42)

    expected = sorted(
        key for ids in ids_by_label.values() for key in ids[: round(len(ids) / 5)]
    )
    assert (
        collect_sorted_values(split_df.filter("split_name = 'test'"), "id") == expected
    )
    assert split_df.filter("split_name = 'train'").count() == 30_000 - len(expected)


def test_sample_is_independent_of_split_with_same_seed(spark):
    split_df = stratified_split(
        spark.range(20_000).withColumn("y", F.lit(1)), "id", "y", 0.2, seed=42
    )
    splits = collect_sorted_values(
        capped_sample(split_df, "id", 1000, seed=42), "split_name"
    )
    assert 160 <= splits.count("test") <= 240
