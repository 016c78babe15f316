"""Tests that salted joins match plain joins and avoid oversized partitions on skewed keys."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.expected import CHANGE_SCHEMA, generate_random_changes
from tests.rows import frame
from tonearm.operators.joins import FactJoiner, join_many_to_many
from tonearm.operators.skew import SkewSample
from tonearm.operators.star_view import JoinSpec, build_star_view
from tonearm.session import checkpoint
from tonearm.settings import PAIRS_PER_TASK, TASK_ROWS


def max_partition_fraction(df) -> float:
    sizes = collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_matches_plain_join(spark, either_size, how, key_type):
    fact_df = frame(
        spark,
        CHANGE_SCHEMA,
        *generate_random_changes(seed=8),
        *[(None, 1, "a", 1)] * 20,
    )
    dim_rows = [(0, "heavy"), (0, "twice"), (1, "light"), (None, "null")]
    dim_df = frame(spark, f"id {key_type}, name string", *dim_rows)

    joined_df = FactJoiner.of(fact_df).lookup(dim_df, "id", how).rows

    assert_same_rows(joined_df, collect_sorted_rows(fact_df.join(dim_df, "id", how)))


def test_salting_supports_map_columns(spark, as_if_large):
    fact_df = spark.range(50).selectExpr("0L AS key", "map('n', id) AS tags")
    joined_df = (
        FactJoiner.of(fact_df).lookup(spark.range(1).toDF("key"), "key", "inner").rows
    )
    assert joined_df.count() == 50


def test_small_dimension_is_broadcast_without_scanning_facts(spark):
    unreadable_df = spark.range(100_000).filter("raise_error('read too early') IS NULL")
    joiner = FactJoiner.of(unreadable_df).lookup(
        spark.range(9).withColumn("name", F.lit("x")), "id"
    )
    assert "BroadcastHashJoin" in get_query_plan(joiner.rows)


@pytest.mark.parametrize("heavy_key", ["7", "NULL"])
def test_lookup_distributes_duplicate_rows_of_skewed_key(spark, unaided, heavy_key):
    fact_df = spark.range(90_000).selectExpr(f"if(id % 3 = 0, {heavy_key}, id) AS key")
    dim_df = spark.range(90_000).toDF("key")

    assert max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 0.33
    assert (
        max_partition_fraction(FactJoiner.of(fact_df).lookup(dim_df, "key").rows) < 0.2
    )


def test_lookup_salts_skewed_key_with_narrower_dimension_key_type(spark, unaided):
    fact_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 7, id) AS key")
    dim_df = spark.range(90_000).selectExpr("int(id) AS key")
    joined_df = FactJoiner.of(fact_df).lookup(dim_df, "key", "inner").rows
    assert joined_df.count() == 90_000 and max_partition_fraction(joined_df) < 0.2


def test_star_view_salts_skewed_composite_key_with_non_equi_condition(spark, unaided):
    plays_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS track", "1 AS shop"
    )
    prices_df = spark.range(90_000).selectExpr(
        "id AS track", "1 AS shop", "45000 AS since"
    )
    conditions = [
        "price.track = play.track",
        "play.shop = price.shop",
        "play.id >= price.since",
    ]
    specs = [
        JoinSpec(plays_df, "play", ["play.id"]),
        JoinSpec(prices_df, "price", ["since"], conditions),
    ]

    view_df = build_star_view(spark, specs)

    assert collect_sorted_rows(view_df.agg(F.count("*"), F.count("since"))) == [
        (90_000, 45_000)
    ]
    assert max_partition_fraction(view_df) < 0.2


@pytest.mark.parametrize("track", ["id", "if(id % 3 = 0, 7, id)"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_large_star_view_shuffles_once_into_small_partitions(
    spark, unaided, configure, track, key_type
):
    configure({TASK_ROWS.key: 2000})
    plays_df = spark.range(90_000).selectExpr("id", f"{track} AS track")
    tracks_df = spark.range(90_000).selectExpr(
        f"{key_type}(id) AS track", "id + 1 AS artist"
    )
    specs = [
        JoinSpec(plays_df, "play", ["play.id"]),
        JoinSpec(tracks_df, "track", ["artist"], "play.track = track.track"),
    ]

    view_df = build_star_view(spark, specs)

    plan = get_query_plan(view_df)
    sizes = collect_sorted_values(
        view_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(sizes) == 90_000 and max(sizes) < 5000
    assert plan.count("Exchange") == 2 and plan.count("Sort [") == 2


def test_salt_bucket_count_scales_with_key_frequency(spark, unaided):
    keys_df = spark.range(400_000).selectExpr("if(id < 300000, 0, id % 20 + 1) AS key")
    skewed_keys = SkewSample.of(keys_df).heavy_keys([F.col("key")])

    buckets_by_key = dict(
        collect_sorted_rows(
            spark.range(22).select("id", skewed_keys.pieces_of([F.col("id")]))
        )
    )

    assert buckets_by_key == {0: 256, **dict.fromkeys(range(1, 21), 4), 21: 1}


def test_partition_assignment_is_independent_of_row_order(spark, unaided):
    fact_df = spark.range(30_000, numPartitions=2).selectExpr(
        "0L AS key", "id % 1000 AS value"
    )

    def get_partition_assignments(sort_order) -> list:
        sorted_df = checkpoint(fact_df.sortWithinPartitions(sort_order))
        joined_df = (
            FactJoiner.of(sorted_df).lookup(spark.range(1).toDF("key"), "key").rows
        )
        return collect_sorted_rows(joined_df.select("value", F.spark_partition_id()))

    assert get_partition_assignments(F.asc("value")) == get_partition_assignments(
        F.desc("value")
    )


def test_star_view_salts_skewed_key_from_earlier_join(spark, unaided):
    plays_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS track")
    tracks_df = spark.range(90_000).selectExpr("id", "id + 1 AS artist")
    artists_df = spark.range(90_000)
    specs = [
        JoinSpec(plays_df, "play", ["play.id"]),
        JoinSpec(tracks_df, "track", [], "track.id = play.track"),
        JoinSpec(
            artists_df, "artist", ["artist.id AS artist"], "track.artist = artist.id"
        ),
    ]

    view_df = build_star_view(spark, specs)

    assert view_df.filter("artist = 8").count() == 30_001
    assert max_partition_fraction(view_df) < 0.12


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark, configure):
    configure({PAIRS_PER_TASK.key: 1000})
    left_df = spark.range(600, numPartitions=1).selectExpr(
        "if(id < 300, 0, id) AS key", "id AS a"
    )
    right_df = left_df.toDF("key", "b")

    joined_df = join_many_to_many(left_df, right_df, "key")

    assert (
        joined_df.exceptAll(left_df.join(right_df, "key")).isEmpty()
        and joined_df.count() == 90_300
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_chained_lookups_sample_facts_once(spark, unaided):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    joiner = FactJoiner.of(
        spark.range(1000, numPartitions=1).mapInArrow(count_scans, "id long")
    )
    for column in "abc":
        joiner = joiner.lookup(spark.range(1000).withColumn(column, F.lit(1)), "id")
    assert scan_count.value == 1
