"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

Follows Malkov and Yashunin (2018), with insertions and searches batched for NumPy vectorisation.
The vectors must be in random order: each layer holds the first sixteenth of the nodes in the layer
below, so the input order provides the random level assignment. Node 0 is the entry point.
"""

from __future__ import annotations

import numpy as np

from paylens.llm.arrays import mark_run_starts

DEGREE = 16
EF_CONSTRUCTION = 64

_BATCH_SIZE = 256
# A beam entry packs the distance, node id and expanded flag into an int64, so one sort orders the beam.
_EMPTY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


class Graph:
    """An HNSW graph: unit vectors and per-layer adjacency lists, top layer first, padded with -1."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Build the graph by inserting vectors in batches no larger than its current node count."""
        layers = [np.full((len(vectors), 2 * DEGREE), -1, np.int32)]
        while len(layers[0]) >= 2 * DEGREE:
            layers.insert(0, np.full((len(layers[0]) // DEGREE, DEGREE), -1, np.int32))
        graph, num_inserted = cls(vectors, layers), 1
        while num_inserted < len(vectors):
            end = min(num_inserted + min(num_inserted, _BATCH_SIZE), len(vectors))
            graph._insert(np.arange(num_inserted, end))
            num_inserted = end
        return graph

    def search(self, queries: np.ndarray, ef_search: int) -> np.ndarray:
        """Return up to ``ef_search`` approximate neighbours per query, nearest first, padded with -1."""
        queries, nearest = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int64
        )
        for layer in self.layers:
            beam_width = ef_search if layer is self.layers[-1] else 1
            nearest = self._search_layer(layer, queries, nearest[:, 0], beam_width)
        return nearest

    def _insert(self, nodes: np.ndarray) -> None:
        vectors = self.vectors[nodes]
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in self.layers:
            new_nodes = nodes[nodes < len(layer)]
            nearest = self._search_layer(
                layer, vectors, entry_points, EF_CONSTRUCTION if len(new_nodes) else 1
            )
            entry_points = nearest[:, 0]
            if len(new_nodes):
                # The batch is not in the graph yet, so compare its nodes pairwise.
                similarity = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(similarity, -np.inf)
                batch_nearest = new_nodes[
                    np.argsort(-similarity, axis=1)[
                        :, : min(DEGREE, len(new_nodes) - 1)
                    ]
                ]
                candidates = np.hstack([nearest[: len(new_nodes)], batch_nearest])
                layer[new_nodes, :DEGREE] = self._choose(new_nodes, candidates, DEGREE)
                self._link_back(layer, new_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search, expanding each active query's nearest unexpanded node per step."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points] = True
        beams = np.full((len(queries), beam_width), _EMPTY)
        beams[:, 0] = self._entries(queries, entry_points)
        while len(active):
            current = beams[active]
            nearest_unexpanded = np.arange(len(active)), np.argmin(current & 1, axis=1)
            neighbours = layer[current[nearest_unexpanded] >> 1 & _NODE_MASK]
            current[nearest_unexpanded] |= 1
            unvisited = ~visited[active[:, None], neighbours]
            query_idx = np.repeat(active, unvisited.sum(axis=1))
            nodes = neighbours[unvisited]
            visited[query_idx, nodes] = True
            candidates = np.full(neighbours.shape, _EMPTY)
            candidates[unvisited] = self._entries(queries[query_idx], nodes)
            beams[active] = current = np.sort(np.hstack([current, candidates]), axis=1)[
                :, :beam_width
            ]
            active = active[~(current & 1).all(axis=1)]
        return np.where(beams == _EMPTY, -1, beams >> 1 & _NODE_MASK)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = np.abs(1 - np.einsum("ij,ij->i", queries, self.vectors[nodes]))
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours by the diversity heuristic, then backfill with the nearest pruned ones."""
        row_idx = np.arange(len(nodes))
        similarity = (self.vectors[candidates] @ self.vectors[nodes][:, :, None])[
            :, :, 0
        ]
        similarity[candidates < 0] = -np.inf
        order = row_idx[:, None], np.argsort(-similarity, axis=1)
        candidates = candidates[order]
        similarity = similarity[order]
        candidate_vectors = self.vectors[candidates]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarity[:, None, :]
        )
        is_diverse = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            is_diverse[:, i + 1 :] &= ~(occludes[:, i, i + 1 :] & is_diverse[:, [i]])
        return candidates[
            row_idx[:, None],
            np.argsort(~is_diverse, axis=1, kind="stable")[:, :max_degree],
        ]

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning neighbour lists that exceed the maximum degree."""
        max_degree = layer.shape[1]
        targets = layer[new_nodes].ravel()
        sources = np.repeat(new_nodes, max_degree)
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        targets, sources = targets[order], sources[order]
        is_run_start = mark_run_starts(targets)
        row_idx = np.cumsum(is_run_start) - 1
        col_idx = np.arange(len(row_idx)) - np.flatnonzero(is_run_start)[row_idx]
        nodes = targets[is_run_start]
        in_bounds = col_idx < DEGREE
        reverse_edges = np.full((len(nodes), DEGREE), -1, np.int32)
        reverse_edges[row_idx[in_bounds], col_idx[in_bounds]] = sources[in_bounds]
        merged = -np.sort(-np.hstack([layer[nodes], reverse_edges]), axis=1)
        layer[nodes] = merged[:, :max_degree]
        overflow_idx = np.flatnonzero(merged[:, max_degree] >= 0)
        for start in range(0, len(overflow_idx), _BATCH_SIZE):
            batch = overflow_idx[start : start + _BATCH_SIZE]
            candidates = merged[batch, : (merged[batch] >= 0).sum(axis=1).max()]
            layer[nodes[batch]] = self._choose(nodes[batch], candidates, max_degree)
