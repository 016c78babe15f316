"""Tests for HNSW graphs and merged shard results, checked against exact nearest neighbours."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.llm.texts import with_conflicting_columns
from tonearm.llm import plans
from tonearm.llm.hnsw import NO_NODE, HnswGraph
from tonearm.llm.neighbours import VectorIndex
from tonearm.session import summary_frame


def embeddings(spark, rows):
    return with_conflicting_columns(
        summary_frame(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(rows, queries, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        nearest = sorted(
            (math.dist(query, vector), i) for i, vector in rows if i != query_id
        )
        neighbours += [
            (query_id, n + 1, i, distance)
            for n, (distance, i) in enumerate(nearest[:k])
        ]
    return neighbours


@pytest.mark.parametrize("cluster_distance", [0, 10])
def test_hnsw_recall_is_at_least_90_percent(cluster_distance):
    rng = np.random.default_rng(1)
    centres = cluster_distance * rng.normal(size=(30, 32))
    points = centres[rng.integers(30, size=3100)] + rng.normal(size=(3100, 32))
    vectors, queries = points[:3000], points[3000:]
    graph = HnswGraph.build(vectors, links=12, beam=48)

    actual_ids, _ = HnswGraph.from_flat(vectors, 12, graph.flat()[0]).search(
        queries, beam=64
    )

    expected_ids = [
        np.linalg.norm(vectors - query, axis=1).argsort()[:10] for query in queries
    ]
    assert (
        np.mean(
            [np.isin(a, b[:10]) for a, b in zip(expected_ids, actual_ids, strict=True)]
        )
        >= 0.9
    )
    assert [layer.shape for layer in graph.layers] == [
        (3000, 24),
        (250, 12),
        (20, 12),
        (1, 12),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE].tolist()
            assert len({node, *neighbours}) == len(neighbours) + 1 and max(row) < len(
                layer
            )


def test_duplicate_vectors_break_ties_by_id_across_shards_and_query_blocks(spark):
    points = np.random.default_rng(2).integers(1, 6, (600, 3)).tolist()
    rows = [(n, [3, 3, 3] if n % 3 == 0 else point) for n, point in enumerate(points)]
    index = VectorIndex.build(embeddings(spark, rows), shard_rows=60)
    neighbours_df = index.search(embeddings(spark, rows[::20]), k=10, block_rows=10)
    assert_same_rows(neighbours_df, brute_force_neighbours(rows, rows[::20], 10))
    assert sorted(
        i for (ids,) in collect_sorted_rows(index.nodes.select("ids")) for i in ids
    ) == [*range(600)]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1, 0]), (2, [0, 2]), (3, [3e38, -3e38])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    df = embeddings(
        spark,
        [*valid_rows, valid_rows[0], (None, [1, 1]), *enumerate(invalid_vectors, 10)],
    )
    assert_same_rows(
        VectorIndex.build(df).search(df),
        brute_force_neighbours(valid_rows, valid_rows, 10),
    )


def test_handles_empty_tables_and_external_queries(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    index = VectorIndex.build(single_row_df)
    assert (
        VectorIndex.build(empty_df).search(single_row_df).collect()
        == index.search(empty_df).collect()
        == []
    )
    assert collect_sorted_rows(index.search(single_row_df, skip_own_id=False)) == [
        (1, 1, 1, 0.0)
    ]


def test_recall_on_dataset(spark, medium_feeds):
    rows = run_duckdb_query(medium_feeds, "SELECT vec_id, embedding FROM embeddings")
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    actual = collect_sorted_rows(plans.nearest_embeddings(spark, medium_feeds))
    expected_set, actual_set = (
        {(q, i, round(d, 12)) for q, _, i, d in results}
        for results in (expected, actual)
    )
    assert len(actual) == len(expected) and len(expected_set & actual_set) >= 0.9 * len(
        expected
    )
