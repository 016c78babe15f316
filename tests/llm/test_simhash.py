"""Test SimHash, bit-sliced Hamming distances and connected components against plain Python."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.comparison import sort_rows, collect_sorted_rows, run_duckdb_query
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tonearm.llm import plans
from tonearm.llm.bit_slices import find_pairs_within_radius
from tonearm.llm.simhash import build_fingerprint_edges, near_duplicates
from tonearm.session import summary_frame


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def close(values, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_components(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(values, close(values, 2))
    result = []
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value]
        ]
        min_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        result.append((doc_id, value, min_id, len(ids)))
    return result


def make_fingerprint_cluster(size: int, max_flips: int, bits: int = 64) -> list[int]:
    """Generate distinct fingerprints within Hamming distance ``max_flips`` of a fixed centre."""
    rng, values = random.Random(size), set()
    while len(values) < size:
        flipped_bits = rng.sample(range(64 - bits, 64), rng.randint(0, max_flips))
        values.add(0x9E3779B97F4A7C15 ^ sum(1 << bit for bit in flipped_bits))
    return sorted(values)


@pytest.mark.parametrize("radius", range(9))
@pytest.mark.parametrize("mask", [0, 0b111, (1 << 22) - 1])
def test_bit_sliced_search_matches_brute_force_per_bucket(radius, mask):
    values = sorted(make_fingerprint_cluster(200, 6), key=lambda value: value & mask)
    batches = find_pairs_within_radius(np.array(values, np.uint64), mask, radius)
    actual = [
        (values[a], values[b]) for pairs in batches for a, b in zip(*pairs, strict=True)
    ]
    assert sorted(actual) == sorted(
        (a, b) for a, b in close(values, radius) if not (a ^ b) & mask
    )


@pytest.mark.parametrize(("radius", "key_bands"), [(2, 1), (3, 2), (0, 1)])
def test_hot_key_tiling_preserves_connected_components(spark, radius, key_bands):
    values = [
        to_signed_int64(value) for value in make_fingerprint_cluster(400, 9, bits=30)
    ]
    nodes_df = summary_frame(spark, [(value,) for value in values], "node long")
    edges = collect_sorted_rows(
        build_fingerprint_edges(nodes_df, radius, key_bands, tile_rows=90)
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, close(values, radius)
    )


def test_clusters_exact_duplicates_near_duplicates_and_edge_cases(spark, either_join):
    base = prose(1, 1500)
    texts = [*EDGE_CASE_TEXTS, base, base.upper(), prose(2, 40_000), *[prose(3)] * 50]
    texts += [f"{base} {prose(seed, seed)}" for seed in range(1, 25)]
    rows = [
        *enumerate(texts),
        (4, "one"),
        (4, prose(4)),
        (None, "ONE"),
        (None, prose(5)),
    ]
    expected = [
        (i, to_signed_int64(value), *rest)
        for i, value, *rest in expected_components(rows)
    ]
    assert collect_sorted_rows(near_duplicates(documents(spark, rows))) == sort_rows(
        expected
    )
    assert (
        len(
            {
                value
                for _, value, min_id, _ in expected
                if min_id == len(EDGE_CASE_TEXTS)
            }
        )
        > 3
    )


def test_empty_input_produces_no_components(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_simhash_components_plan_matches_reference(spark, small_feeds):
    expected = expected_components(
        run_duckdb_query(small_feeds, "SELECT doc_id, text FROM documents")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected
    ]
    assert collect_sorted_rows(
        plans.simhash_components(spark, small_feeds)
    ) == sort_rows(expected_hex)
