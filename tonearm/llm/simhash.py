"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

The 64 bits are split into bands. Two fingerprints within Hamming distance ``radius`` differ in at
most that many bands and match on the rest, so one table per combination of matching bands finds
every pair. Fingerprints that share a table's key are compared using bit planes.
"""

import math
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tonearm.llm.bit_slices import to_bit_matrix, find_pairs_within_radius
from tonearm.llm.components import EDGE_SCHEMA, UnionFind, find_component_roots
from tonearm.llm.lookups import attach
from tonearm.llm.tasks import as_column, apply_in_batches, ship_package, sanitize_text
from tonearm.session import materialize

_SEED = 42
# Small enough that the per-bit counts fit in 16-bit integers.
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each window of ``shingle`` words (or all
    words, if there are fewer) is joined with spaces and hashed with XXH64. A bit is set if it is
    set in more than half of the hashes, so text that is null or has no words gives 0.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    return apply_in_batches(
        partial(_compute_fingerprints, shingle),
        "long",
        sanitize_text(text).cast("binary"),
    )


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
    shingle: int = 3,
    radius: int = 2,
    key_bands: int = 1,
    tile_rows: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_rows`` for each row.

    Rows are connected if their fingerprints differ in at most ``radius`` bits. Each connected
    component is identified by its smallest id, which is null only if all of its ids are null. Texts
    without words share fingerprint 0 and are matched like any others. Duplicate rows each get a
    result. Other columns are not read, and texts are never shuffled. See
    ``build_fingerprint_edges`` for ``key_bands`` and ``tile_rows``, which don't affect the result.
    """
    fingerprints = materialize(
        docs.select(
            as_column(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("node")
        )
    )
    aggregations = [
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_rows"),
    ]
    nodes = materialize(fingerprints.groupBy("node").agg(*aggregations))
    roots = find_component_roots(
        build_fingerprint_edges(nodes.select("node"), radius, key_bands, tile_rows)
    )

    # Most rows are singleton components, so exclude them from the lookup tables below.
    connected_nodes = roots.union(roots.select("root", "root").distinct())
    members = materialize(
        nodes.join(connected_nodes, "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("component_rows") > 1))
        .withColumn("root", F.coalesce("root", "node"))
    )
    components = members.groupBy("root").agg(
        F.min("component_id").alias("component_id"),
        F.sum("component_rows").alias("component_rows"),
    )
    assignments = attach(
        members.select("node", "root"), components, "root", spread_by="node"
    )
    return attach(
        fingerprints, materialize(assignments.drop("root")), "node", spread_by="doc_id"
    ).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_rows", F.lit(1)).alias("component_rows"),
    )


def build_fingerprint_edges(
    nodes: DataFrame, radius: int, key_bands: int = 1, tile_rows: int = 50_000
) -> DataFrame:
    """Build edges with the same connectivity as all distinct fingerprint pairs within ``radius``.

    Each task returns a spanning forest of the pairs it finds rather than every pair. Keys use
    ``key_bands`` out of ``radius + key_bands`` bands: higher values give longer keys and fewer
    comparisons, but more tables to shuffle. A value of 2 suits tens of billions of documents.

    Keys are hashed into buckets (``cell``) of about ``tile_rows / 2`` rows. A bucket that exceeds
    ``tile_rows`` because of key skew is split into parts, and each pair of parts forms a tile.
    """
    if radius < 0 or key_bands < 1 or radius + key_bands > 64:
        raise ValueError(
            "need 0 <= radius, 1 <= key_bands, and at most 64 of both together"
        )
    spark = nodes.sparkSession
    ship_package(spark)
    masks = _build_key_masks(radius, key_bands)
    num_buckets = max(
        math.ceil(2 * nodes.count() / tile_rows), spark.sparkContext.defaultParallelism
    )
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    tables = F.posexplode(F.array(*(F.lit(mask).cast("long") for mask in signed_masks)))
    keyed = nodes.toDF("node").select("node", tables.alias("table", "mask"))
    bucket = F.pmod(
        F.xxhash64(F.col("node").bitwiseAND(F.col("mask"))), F.lit(num_buckets)
    )
    bucketed = keyed.select(
        "node", (bucket * len(masks) + F.col("table")).alias("cell")
    )

    part_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    skewed_buckets = materialize(part_counts.filter(F.col("parts") > 1))
    tiles = (
        attach(bucketed, skewed_buckets, "cell", spread_by="node")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("node", "cell"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter((F.col("parts") == 1) | (F.col("other") != F.col("part")))
        .withColumn(
            "tile",
            F.least("part", "other") * F.col("parts") + F.greatest("part", "other"),
        )
        .select("node", "cell", "tile")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        mask = masks[tile["cell"][0].as_py() % len(masks)]
        return _find_spanning_edges(np.sort(tile["node"].to_numpy()), mask, radius)

    return tiles.groupBy("cell", "tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _build_key_masks(radius: int, key_bands: int) -> list[int]:
    band_offsets = [
        64 * band // (radius + key_bands) for band in range(radius + key_bands + 1)
    ]
    band_masks = [(1 << end) - (1 << start) for start, end in pairwise(band_offsets)]
    return [sum(combination) for combination in combinations(band_masks, key_bands)]


def _find_spanning_edges(nodes: np.ndarray, mask: int, radius: int) -> pa.Table:
    key_order = np.argsort(nodes.view(np.uint64) & np.uint64(mask), kind="stable")
    forest = UnionFind(nodes)
    for left, right in find_pairs_within_radius(
        nodes.view(np.uint64)[key_order], mask, radius
    ):
        forest.unite(key_order[left], key_order[right])
    return forest.links()


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = [_majority_bits(text, shingle) for text in texts.to_pylist()]
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))


def _majority_bits(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles
