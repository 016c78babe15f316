"""Distributed connected components, where even a single component may not fit on one machine."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.lookups import attach
from tonearm.llm.tasks import ship_package
from tonearm.session import materialize

EDGE_SCHEMA = "node long, parent long"


def find_component_roots(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two integer columns. Roots have no output row; self-loops and
    edges with a null endpoint are ignored.

    Every edge points from a node to a smaller parent. Each iteration applies pointer jumping, which
    halves long paths, and then every task contracts its edges into stars. The edge count never
    grows, and edges pointing to the same root stay distributed across all tasks.
    """
    spark = links.sparkSession
    ship_package(spark)
    endpoints_df = links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    node = F.greatest("a", "b").cast("long")
    parent = F.least("a", "b").cast("long")
    links = materialize(
        endpoints_df.select(node.alias("node"), parent.alias("parent")).distinct()
    )
    num_tasks = max(
        math.ceil(links.count() / links_per_task), spark.sparkContext.defaultParallelism
    )
    for iteration in count():
        unconverged_df = materialize(_find_unconverged_nodes(links))
        if unconverged_df.isEmpty():
            return links.withColumnRenamed("parent", "root")
        compressed_df = attach(
            links, unconverged_df.toDF("parent", "next"), "parent", spread_by="node"
        )
        compressed_df = compressed_df.select(
            "node", F.coalesce("next", "parent").alias("parent")
        )
        # Co-locate a node's edges only after the first iteration, when it has at most one per task.
        partition_hash = (
            F.xxhash64("node") if iteration else F.xxhash64("node", "parent")
        )
        bucketed_df = compressed_df.withColumn(
            "task", F.pmod(partition_hash, F.lit(num_tasks))
        )
        links = materialize(
            bucketed_df.groupBy("task")
            .applyInArrow(_contract_to_stars, EDGE_SCHEMA)
            .distinct()
        )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child."""
    parents_df = links.select(F.col("parent").alias("node"))
    return (
        links.unionByName(parents_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("links"))
        .filter(F.col("parent").isNotNull() & (F.col("links") > 1))
        .drop("links")
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(nodes)
    union_find.unite(*node_indices.reshape(endpoints.shape))
    return union_find.links()


class UnionFind:
    """Vectorized union-find over the sorted ``nodes`` of one task."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of node indices in ``left`` and ``right``."""
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.Table:
        """Return an edge from each non-root node to the smallest node in its component."""
        parents = self._nodes[self._roots]
        return pa.table({"node": self._nodes, "parent": parents}).filter(
            self._nodes != parents
        )
