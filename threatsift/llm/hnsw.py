"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Searches and insertions are batched, so every step is a vectorized NumPy call.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from threatsift.llm.arrays import expand_segments

NO_NODE = -1
_INSERT_BATCH_SIZE = 256
# A beam entry packs a distance, a node id and an "expanded" bit, so one sort orders all three.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """Unit `vectors` in random order, with per-layer adjacency lists padded with `NO_NODE`.

    Layer 0 contains all nodes and each higher layer is a prefix of the layer below. Because the
    order is random, this is equivalent to the standard geometric level assignment.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Build the graph, linking each node to up to `degree` diverse near neighbours.

        Adjacency lists have capacity `2 * degree` to allow for reverse edges.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes
        ]
        graph = Graph(vectors.astype(np.float32), layers)
        start = 1
        for size in reversed(layer_sizes):
            while start < size:
                end = min(size, 2 * start, start + _INSERT_BATCH_SIZE)
                graph._insert(np.arange(start, end), degree, beam)
                start = end
        return graph

    def search(self, queries: np.ndarray, beam: int, hints: np.ndarray) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each query.

        `hints` gives each query an additional entry point in layer 0, or `NO_NODE`.
        """
        queries = queries.astype(np.float32)
        nearest = np.zeros((len(queries), 1), np.int64)
        for adjacency in reversed(self.layers[1:]):
            nearest = self._search_layer(adjacency, queries, nearest, 1)
        entry_points = np.column_stack(
            [nearest, np.where(hints == nearest[:, 0], NO_NODE, hints)]
        )
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = True
        beam_entries = np.full((len(queries), beam), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            already_visited = visited[active[:, None], frontier]
            visited[active[:, None], frontier] = True
            distances = np.abs(1 - self._cosines(queries[active], frontier))
            packed = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
            packed[already_visited] = _EMPTY_ENTRY
            merged = np.sort(np.concatenate([beam_entries[active], packed], axis=1))[
                :, :beam
            ]

            rows = np.arange(len(active))
            nearest_unexpanded = (merged & 1).argmin(axis=1)
            selected = merged[rows, nearest_unexpanded]
            merged[rows, nearest_unexpanded] |= 1
            beam_entries[active] = merged
            can_expand = selected & 1 == 0
            active = active[can_expand]
            frontier = adjacency[_unpack_node_ids(selected[can_expand])]
        return _unpack_node_ids(beam_entries)

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[batch]
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        batch_cosines = np.where(batch[:, None] > batch, vectors @ vectors.T, -np.inf)
        peers = batch[np.argsort(-batch_cosines, axis=1)[:, :degree]]
        peers[peers >= batch[:, None]] = NO_NODE
        nearest = np.zeros((len(batch), 1), np.int64)
        for adjacency in reversed(self.layers):
            in_layer = batch[0] < len(adjacency)
            nearest = self._search_layer(
                adjacency, vectors, nearest, beam if in_layer else 1
            )
            if in_layer:
                neighbours = self._diverse(
                    batch, np.concatenate([nearest, peers], axis=1)
                )[:, :degree]
                adjacency[batch, : neighbours.shape[1]] = neighbours
                self._link_back(adjacency, batch, neighbours)

    def _link_back(
        self, adjacency: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        rank, row = np.nonzero(neighbours.T != NO_NODE)
        order = np.argsort(neighbours[row, rank], kind="stable")
        targets, n_incoming = np.unique(neighbours[row, rank], return_counts=True)
        incoming = np.full((len(targets), n_incoming.max()), NO_NODE)
        incoming[expand_segments(n_incoming)] = batch[row[order]]
        max_degree = adjacency.shape[1]
        merged = -np.sort(
            -np.concatenate([adjacency[targets], incoming[:, :max_degree]], axis=1)
        )
        over_capacity = merged[:, max_degree] != NO_NODE
        merged[over_capacity] = self._diverse(
            targets[over_capacity], merged[over_capacity]
        )
        adjacency[targets] = merged[:, :max_degree]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic, nearest first.

        A candidate is pruned if it is closer to an already selected neighbour than to its node.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == NO_NODE] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, cosines)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        candidates[pruned] = NO_NODE
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable"), 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    """Extract node ids from packed beam entries. Empty entries map to `NO_NODE`."""
    return entries.astype(np.int32) >> 1
