"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Rows are hash-partitioned by id, so shards are balanced regardless of how the vectors cluster.
Each query block is cogrouped with each shard, and the per-shard results are merged.
Vectors that are null, empty or all zero, or that contain a null or non-finite value, are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tonearm.llm.hnsw import NO_NODE, HnswGraph
from tonearm.llm.ragged import (
    unflatten_lists,
    lengths_to_offsets,
    flatten_lists,
    expand_ranges,
)
from tonearm.llm.tasks import as_column, ship_package
from tonearm.session import materialize

_NODE_SCHEMA = (
    "shard int, dimensions int, links int, node int, ids array<long>, vector array<double>,"
    " neighbours array<int>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Vector index backed by a DataFrame of graph ``nodes``, which can be saved and loaded as usual.

    Each node holds a vector that is distinct within its shard, the sorted ids of the rows with that
    vector, and a flat array of its neighbours on all layers. Duplicates therefore add no nodes.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        vec_id: str | Column = "vec_id",
        vector: str | Column = "embedding",
        shard_rows: int = 8192,
        links: int = 16,
        beam: int = 64,
    ) -> VectorIndex:
        """Index every row that has a non-null id and a valid vector, ignoring duplicate rows.

        Uses enough shards to occupy every core and keep each at about ``shard_rows`` rows or
        fewer. A new node searches for ``beam`` candidates and links to up to ``links`` of them.
        """
        if links < 2:
            raise ValueError("a node needs at least two links")
        spark = df.sparkSession
        ship_package(spark)
        num_shards = max(
            math.ceil(df.count() / shard_rows), spark.sparkContext.defaultParallelism
        )
        sharded = _filter_valid_vectors(df, vec_id, vector).withColumn(
            "shard", _hash_bucket(num_shards)
        )
        groups = sharded.repartitionById(num_shards, "shard").groupBy(
            "shard", "dimensions"
        )

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, links, beam)

        return cls(materialize(groups.applyInArrow(build_shard, _NODE_SCHEMA)))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        query_id: str | Column = "vec_id",
        vector: str | Column = "embedding",
        skip_own_id: bool = True,
        beam: int = 128,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact distance in double precision, and ties go to the smaller id. A wider
        ``beam`` improves recall. Only vectors of equal dimension are compared, and a query with no
        candidates returns no rows. Duplicate id pairs are deduplicated to their minimum distance.
        """
        ship_package(queries.sparkSession)
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        num_blocks = max(math.ceil(queries.count() / block_rows), 1)
        query_blocks = _filter_valid_vectors(queries, query_id, vector).withColumn(
            "block", _hash_bucket(num_blocks)
        )

        def replicate_and_group(
            df: DataFrame, replica_col: str, num_replicas: int
        ) -> GroupedData:
            replicated = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            keys = ["shard", "block", "dimensions"]
            # Groups are compute-heavy for their size, so Spark must not coalesce their partitions.
            return replicated.repartition(
                4 * max(num_shards, num_blocks), *keys
            ).groupBy(*keys)

        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(nodes, block, k, max(beam, k + 1), skip_own_id)

        cogrouped = replicate_and_group(self.nodes, "block", num_blocks).cogroup(
            replicate_and_group(query_blocks, "shard", num_shards)
        )
        return _merge_top_k(
            cogrouped.applyInArrow(
                search_shard, "query_id long, vec_id long, score double"
            ),
            k,
        )


def _filter_valid_vectors(
    df: DataFrame, row_id: str | Column, vector: str | Column
) -> DataFrame:
    vectors = df.select(
        as_column(row_id).cast("long").alias("id"),
        as_column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        is_finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    )
    return vectors.where(is_valid).withColumn("dimensions", F.size("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-shard results into each query's top ``k``. Relies on each id being in one shard."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["vector"])[0].reshape(len(table), -1)


def _build_shard(table: pa.Table, links: int, beam: int) -> pa.Table:
    unique_vectors, inverse = np.unique(_matrix(table), axis=0, return_inverse=True)
    num_nodes, dimensions = unique_vectors.shape
    order = np.random.default_rng(0).permutation(num_nodes)
    graph = HnswGraph.build(unique_vectors[order], links, beam)
    node_id_pairs = np.unique(
        np.stack([np.argsort(order)[inverse], table["id"].to_numpy()], 1), axis=0
    )
    return pa.table(
        {
            "shard": table["shard"][:num_nodes],
            "dimensions": table["dimensions"][:num_nodes],
            "links": np.full(num_nodes, links, np.int32),
            "node": np.arange(num_nodes, dtype=np.int32),
            "ids": unflatten_lists(
                node_id_pairs[:, 1],
                lengths_to_offsets(np.bincount(node_id_pairs[:, 0])),
            ),
            "vector": unflatten_lists(
                graph.vectors.ravel(), np.arange(num_nodes + 1) * dimensions
            ),
            "neighbours": unflatten_lists(*graph.flat()),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam: int, skip_own_id: bool
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _MATCH_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    neighbours, _ = flatten_lists(nodes["neighbours"])
    graph = HnswGraph.from_flat(_matrix(nodes), nodes["links"][0].as_py(), neighbours)
    candidates, sq_distances = graph.search(_matrix(queries), beam)

    # Keep k + 1 nodes, and k + 1 ids per node, in case one is the query's own row.
    is_nearest = (candidates != NO_NODE) & (sq_distances <= sq_distances[:, k, None])
    ids, offsets = flatten_lists(nodes["ids"])
    hit_indices, id_indices = expand_ranges(
        offsets[candidates[is_nearest]],
        np.diff(offsets)[candidates[is_nearest]].clip(max=k + 1),
    )
    query_ids = np.repeat(queries["id"].to_numpy(), is_nearest.sum(axis=1))
    matches = pa.table(
        [
            query_ids[hit_indices],
            ids[id_indices],
            np.sqrt(sq_distances[is_nearest])[hit_indices],
        ],
        schema=_MATCH_SCHEMA,
    )
    ranked = matches.to_pandas().sort_values(["score", "vec_id"])
    if skip_own_id:
        ranked = ranked[ranked.query_id != ranked.vec_id]
    top_k = ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    return pa.Table.from_pandas(top_k, _MATCH_SCHEMA, preserve_index=False)
