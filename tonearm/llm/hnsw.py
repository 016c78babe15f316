"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Searches and insertions run in batches so that each hop is vectorised with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tonearm.llm.ragged import lengths_to_offsets, expand_ranges, runs

NO_NODE = -1

# Number of searches per batch; each search keeps one visited flag per node.
_SEARCH_BATCH_SIZE = 256
# Distances are computed in blocks that fit in the CPU cache.
_CACHE_BLOCK_ELEMENTS = 1 << 15


@dataclass(frozen=True)
class HnswGraph:
    """HNSW graph with nodes numbered from the top level down, so each layer holds a prefix of them.

    ``layers[level][node]`` lists the neighbours of a node, padded with ``NO_NODE``. The bottom
    layer has twice the maximum degree of the others. Node 0 is the entry point for every search.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph in growing batches. ``vectors`` must be distinct and in random order."""
        graph = cls._unlinked(vectors, links)
        start = 1
        for level in reversed(range(len(graph.layers))):
            while start < len(graph.layers[level]):
                # Nodes in a batch can't link to each other, so keep it small relative to the graph.
                end = min(
                    start + min(start // 8 + 1, _SEARCH_BATCH_SIZE),
                    len(graph.layers[level]),
                )
                graph._insert(np.arange(start, end), level, links, beam)
                start = end
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, links: int, neighbours: np.ndarray
    ) -> HnswGraph:
        graph = cls._unlinked(vectors, links)
        for layer, indices in zip(graph.layers, graph._flat_layout()[0], strict=True):
            layer[:] = neighbours[indices]
        return graph

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened neighbours (by node, bottom layer first) and per-node offsets."""
        layout, offsets = self._flat_layout()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, indices in zip(self.layers, layout, strict=True):
            neighbours[indices] = layer
        return neighbours, offsets

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam`` nodes (or ``NO_NODE``) and squared distances per query, nearest first."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nodes, _ = self._walk(0, batch, self._descend(batch, 0), beam)
            distances = self._distances(batch, nodes)
            order = np.argsort(distances, axis=1, kind="stable")
            results.append(
                [np.take_along_axis(array, order, 1) for array in (nodes, distances)]
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    @classmethod
    def _unlinked(cls, vectors: np.ndarray, links: int) -> HnswGraph:
        layers = [np.full((len(vectors), 2 * links), NO_NODE, np.int32)]
        while len(layers[-1]) > links:
            layers.append(np.full((len(layers[-1]) // links, links), NO_NODE, np.int32))
        return cls(vectors, layers)

    def _flat_layout(self) -> tuple[list[np.ndarray], np.ndarray]:
        nodes = np.arange(len(self.vectors))
        offsets = lengths_to_offsets(
            sum((nodes < len(layer)) * layer.shape[1] for layer in self.layers)
        )
        layer_offsets = lengths_to_offsets([layer.shape[1] for layer in self.layers])
        layout = [
            offsets[: len(layer), None]
            + np.arange(layer_offsets[level], layer_offsets[level + 1])
            for level, layer in enumerate(self.layers)
        ]
        return layout, offsets

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above ``level`` and return each query's entry point."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._walk(upper_level, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _walk(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ):
        """Search a layer best-first, expanding the nearest unexpanded candidate in the beam.

        Each candidate is packed into one integer so that a plain sort merges new ones into the
        beam. The high bits hold the distance, which is therefore rounded down slightly. The next
        bits hold the node, and the lowest bit is set until the candidate has been expanded.
        """
        layer = self.layers[level]
        active = np.arange(len(queries))
        low_mask = (2 << len(layer).bit_length()) - 1
        empty_slot = np.float64(np.inf).view(np.int64)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam), empty_slot)
        frontier = entry_points[:, None]
        while len(active):
            rows, cols = np.nonzero(
                ~visited.take(frontier + active[:, None] * visited.shape[1])
            )
            query_indices = active[rows]
            nodes = frontier[rows, cols]
            visited[query_indices, nodes] = True
            distances = self._pair_distances(queries, query_indices, nodes).view(
                np.int64
            )
            merged = np.full((len(active), beam + frontier.shape[1]), empty_slot)
            merged[:, :beam] = beams[active]
            merged[rows, beam + cols] = (
                distances & ~low_mask | (nodes - NO_NODE) << 1 | 1
            )
            merged.sort(axis=1)
            beams[active] = merged[:, :beam]

            nearest = (merged[:, :beam] & 1).argmax(axis=1)
            has_unexpanded = beams[active, nearest] & 1 == 1
            active = active[has_unexpanded]
            nearest = nearest[has_unexpanded]
            beams[active, nearest] -= 1
            frontier = layer[((beams[active, nearest] & low_mask) >> 1) + NO_NODE]
        return ((beams & low_mask) >> 1) + NO_NODE, (beams & ~low_mask).view(np.float64)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's squared distances to its row of ``nodes``; inf for ``NO_NODE``."""
        distances = np.full(nodes.shape, np.inf)
        valid = np.nonzero(nodes != NO_NODE)
        distances[valid] = self._pair_distances(queries, valid[0], nodes[valid])
        return distances

    def _pair_distances(self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray):
        """Return the squared distance between each ``queries[rows[i]]`` and node ``nodes[i]``."""
        distances = np.empty(len(nodes))
        block_size = _CACHE_BLOCK_ELEMENTS // queries.shape[1] + 1
        for start in range(0, len(nodes), block_size):
            block = slice(start, start + block_size)
            diffs = self.vectors.take(nodes[block], axis=0)
            diffs -= queries.take(rows[block], axis=0)
            distances[block] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, links: int, beam: int
    ) -> None:
        entry_points = self._descend(self.vectors[new_nodes], top_level)
        for level in range(top_level, -1, -1):
            candidates, distances = self._walk(
                level, self.vectors[new_nodes], entry_points, beam
            )
            selected = self._select(candidates, distances, links)
            self.layers[level][new_nodes, :links] = selected
            rows, cols = np.nonzero(selected != NO_NODE)
            self._link(self.layers[level], selected[rows, cols], new_nodes[rows])
            entry_points = candidates[:, 0]

    def _link(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add edges, then prune the neighbours of any node that exceeds the maximum degree."""
        order = np.argsort(sources, kind="stable")
        offsets = runs(sources[order])
        nodes = sources[order][offsets[:-1]]
        num_added = np.diff(offsets)
        max_degree = layer.shape[1]
        adjacency = np.pad(
            layer[nodes],
            [(0, 0), (0, num_added.max(initial=1))],
            constant_values=NO_NODE,
        )
        adjacency[expand_ranges((adjacency != NO_NODE).sum(axis=1), num_added)] = (
            targets[order]
        )
        layer[nodes] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            source_vectors = self.vectors[nodes[rows]]
            candidates = adjacency[rows]
            distances = self._distances(source_vectors, candidates)
            layer[nodes[rows]] = self._select(candidates, distances, max_degree)

    def _select(
        self, candidates: np.ndarray, distances: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select diverse neighbours using the HNSW heuristic.

        Candidates are taken nearest first, and dropped if they are closer to an already selected
        neighbour than to the source node.
        """
        vectors = self.vectors[candidates]
        vectors -= vectors[:, :1].copy()
        gram = vectors @ vectors.transpose(0, 2, 1)
        sq_norms = gram.diagonal(axis1=1, axis2=2).copy()
        rows = np.arange(len(candidates))
        distances = distances.copy()
        selected = np.full((len(candidates), max_degree), NO_NODE, np.int32)
        for slot in range(max_degree):
            nearest = distances.argmin(axis=1)
            has_candidate = np.isfinite(distances[rows, nearest])
            selected[has_candidate, slot] = candidates[rows, nearest][has_candidate]
            dist_to_selected = (
                sq_norms + sq_norms[rows, nearest, None] - 2 * gram[rows, nearest]
            )
            distances[dist_to_selected < distances] = distances[rows, nearest] = np.inf
        return selected
