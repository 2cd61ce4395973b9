"""Similarity join of one vector shard against another's HNSW graph, clustered with union-find."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from paylens.llm.hnsw import Graph

INITIAL_EF_SEARCH = 32

_BATCH_SIZE = 256
_AUDIT_SAMPLE_SIZE = 128


class Links(NamedTuple):
    """Search results. Arrays are indexed by the graph's nodes, followed by the queries."""

    counts: np.ndarray  # total weight of each vector's matches
    roots: np.ndarray  # lowest index in each vector's connected component
    beam: int
    recall: float


@dataclass(frozen=True)
class RangeSearch:
    """Finds graph ``members`` whose cosine similarity to a query is at least ``threshold``."""

    graph: Graph
    members: np.ndarray
    threshold: float

    def linked(self, queries: np.ndarray, ef_search: int) -> np.ndarray:
        """Return a mask of the members found for each query, verified in double precision.

        If matches fill at least half the beam, the results may be truncated, so that query falls
        back to brute force. All queries do once ``ef_search`` reaches the shard size.
        """
        if ef_search >= len(self.members):
            return self.exactly(queries)
        neighbours = self.graph.search(queries, ef_search)
        match_mask = np.zeros((len(queries), len(self.members)), bool)
        rows = np.arange(len(queries))
        for candidates in neighbours.T:
            similarities = np.einsum("ij,ij->i", queries, self.members[candidates])
            is_match = (similarities >= self.threshold) & (candidates >= 0)
            match_mask[rows[is_match], candidates[is_match]] = True
        is_saturated = (
            2 * np.count_nonzero(match_mask[rows[:, None], neighbours], axis=1)
            >= ef_search
        )
        match_mask[is_saturated] = self.exactly(queries[is_saturated])
        return match_mask

    def exactly(self, queries: np.ndarray) -> np.ndarray:
        """Return a mask of the members that match each query, using brute-force search."""
        return queries @ self.members.T >= self.threshold

    def audited_beam(self, queries: np.ndarray, min_recall: float) -> tuple[int, float]:
        """Double the beam width until recall reaches ``min_recall``; return the width and recall.

        Recall is measured against brute force. Most vectors have no duplicate, so the audit uses
        both a sample of the queries and members perturbed to just above the threshold, and takes
        the lower recall. Recall is averaged per query so that one large cluster cannot hide many
        missed pairs.
        """
        rng = np.random.default_rng(len(queries))
        samples = [
            rng.permutation(queries)[:_AUDIT_SAMPLE_SIZE],
            self._tilted_members(rng),
        ]
        ground_truths = [self.exactly(sample) for sample in samples]
        ef_search = INITIAL_EF_SEARCH
        while True:
            recall = min(
                self._recall(*audit_set, ef_search)
                for audit_set in zip(samples, ground_truths)
            )
            if recall >= min_recall or ef_search >= len(self.members):
                return ef_search, recall
            ef_search *= 2

    def link(
        self, queries: np.ndarray, weights: np.ndarray, min_recall: float
    ) -> Links:
        """Run all queries and return the weighted match counts and connected components.

        In a self-join, each pair is counted once, regardless of which side found it.
        """
        ef_search, recall = self.audited_beam(queries, min_recall)
        num_members = len(self.members)
        counts = np.zeros(len(weights), np.int64)
        roots = np.arange(len(weights))
        if queries is self.members:
            roots[num_members:] -= num_members
        match_bits = np.zeros((num_members, -(-num_members // 8)), np.uint8)
        for offset in range(0, len(queries), _BATCH_SIZE):
            match_mask = self.linked(queries[offset : offset + _BATCH_SIZE], ef_search)
            if queries is self.members:
                match_bits[offset : offset + _BATCH_SIZE] = np.packbits(
                    match_mask, axis=1
                )
                reverse_bits = match_bits[:, offset // 8 : (offset + _BATCH_SIZE) // 8]
                match_mask |= np.unpackbits(
                    reverse_bits.T.copy(), axis=0, count=len(match_mask)
                ).view(bool)
                match_mask = np.tril(match_mask, offset - 1)
            query_ids, node_ids = np.divmod(np.flatnonzero(match_mask), num_members)
            query_ids += num_members + offset
            np.add.at(counts, query_ids, weights[node_ids])
            np.add.at(counts, node_ids, weights[query_ids])
            _union(roots, query_ids, node_ids)
        return Links(counts, roots, ef_search, recall)

    def _recall(
        self, queries: np.ndarray, ground_truth: np.ndarray, ef_search: int
    ) -> float:
        has_match = ground_truth.any(axis=1)
        if not has_match.any():
            return 1.0
        true_positives = (
            self.linked(queries[has_match], ef_search) & ground_truth[has_match]
        )
        return float(
            np.mean(true_positives.sum(axis=1) / ground_truth[has_match].sum(axis=1))
        )

    def _tilted_members(self, rng: np.random.Generator) -> np.ndarray:
        sample = self.members[rng.integers(len(self.members), size=_AUDIT_SAMPLE_SIZE)]
        noise = rng.normal(size=sample.shape)
        orthogonal = normalize_rows(
            noise - sample * np.einsum("ij,ij->i", noise, sample)[:, None]
        )
        cosine = self.threshold + (1 - self.threshold) / 10
        return normalize_rows(cosine * sample + np.sqrt(1 - cosine**2) * orthogonal)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing every path to its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
