"""Tests for salted joins and the connected components algorithm built on them."""

import random

from pyspark.sql import functions as F

from tests.comparison import get_query_plan, collect_sorted_rows
from tonearm.llm.components import find_component_roots
from tonearm.llm.lookups import attach
from tonearm.session import summary_frame


def test_attach_matches_left_join(spark, either_join):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (None, "a"), (5, None)]
    df = summary_frame(spark, rows, "id int, key string")
    lookup_df = summary_frame(
        spark, [("a", 10), ("c", 30), (None, 0)], "key string, value int"
    )
    assert collect_sorted_rows(
        attach(df, lookup_df, "key", "id")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_salted_join_balances_hot_key_across_partitions(spark, unaided):
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    joined_df = attach(
        skewed_df,
        spark.range(30_000).selectExpr("id AS key", "id AS value"),
        "key",
        "id",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert "Broadcast" not in get_query_plan(joined_df)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.3 * 30_000 / 16


def test_finds_components_of_chain_shuffled_chain_and_star_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(-50, 150)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((9999, leaf) for leaf in range(5000, 5300)),
        *[(7000, 7000), (None, 7001), (0, 1), (1, 0)],
    ]
    roots_df = find_component_roots(
        summary_frame(spark, edges, "a long, b long"), links_per_task=60
    )
    assert collect_sorted_rows(roots_df) == [
        *((node, -50) for node in range(-49, 151)),
        *((node, 1000) for node in range(1001, 1200)),
        *((node, 5000) for node in [*range(5001, 5300), 9999]),
    ]
