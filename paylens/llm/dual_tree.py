"""Dual-tree nearest-neighbour search that assigns integer points to codebook entries.

One kd-tree holds the points and the other the entries. A node pair is pruned when, everywhere in
the point node's bounding box, some entry is strictly closer than the entry node's bounding box. A
point node with one remaining candidate is assigned in bulk. Only ambiguous leaves compare points
with entries directly. All arithmetic is on integers, so the result matches brute force exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from paylens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    mark_run_starts,
)

LEAF_SIZE = 64


class KDTree(NamedTuple):
    """A kd-tree whose node i holds ``points[starts[i]:starts[i] + sizes[i]]``. The root is 0."""

    points: np.ndarray
    numbers: np.ndarray  # original input index of each point
    starts: np.ndarray
    sizes: np.ndarray
    lefts: np.ndarray  # index of the left child, or 0 for a leaf
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_SIZE) -> KDTree:
        """Split each node at the median of its widest axis until it is small or all points match."""
        indices = np.arange(len(points))
        levels = []
        num_nodes = 0
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            positions, offsets = ranges(starts, sizes), lengths_to_offsets(sizes)
            level_points, node_indices = points[
                indices[positions]
            ], offsets_to_row_indices(offsets)
            lows, highs, sums = (
                reduction.reduceat(level_points, offsets[:-1])
                for reduction in (np.minimum, np.maximum, np.add)
            )
            should_split = (sizes > leaf_points) & (highs > lows).any(axis=1)
            num_nodes += len(starts)
            left_children = np.where(
                should_split, num_nodes + 2 * (np.cumsum(should_split) - 1), 0
            )
            levels.append((starts, sizes, left_children, lows, highs, sums))

            split_coords = level_points[
                np.arange(len(level_points)),
                np.argmax(highs - lows, axis=1)[node_indices],
            ]
            indices[positions] = indices[
                positions[np.lexsort((split_coords, node_indices))]
            ]
            starts = starts[should_split]
            left_sizes = sizes[should_split] // 2
            sizes = sizes[should_split]
            starts = np.column_stack([starts, starts + left_sizes]).ravel()
            sizes = np.column_stack([left_sizes, sizes - left_sizes]).ravel()
        return cls(points[indices], indices, *map(np.concatenate, zip(*levels)))

    @classmethod
    def of_entries(cls, codebook: np.ndarray) -> KDTree:
        """Build a tree with one leaf per distinct entry, identified by its first codebook index."""
        entries, first_indices = np.unique(codebook, axis=0, return_index=True)
        tree = cls.build(entries, leaf_points=1)
        return tree._replace(numbers=first_indices[tree.numbers])


class Assignment(NamedTuple):
    """Codebook entries assigned to entire nodes of ``tree`` and to its remaining points."""

    tree: KDTree
    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray

    def totals(self, num_entries: int) -> np.ndarray:
        """Return each entry's point sum followed by its point count, using cached node sums."""
        tree = self.tree
        totals = np.zeros((num_entries, tree.points.shape[1] + 1), np.int64)
        np.add.at(
            totals,
            self.node_entries,
            np.c_[tree.sums[self.nodes], tree.sizes[self.nodes]],
        )
        point_totals = np.c_[tree.points[self.places], np.ones_like(self.places)]
        np.add.at(totals, self.place_entries, point_totals)
        return totals

    def entries(self) -> np.ndarray:
        """Return the entry assigned to each point, in input order."""
        tree = self.tree
        sizes = self.tree.sizes[self.nodes]
        entries = np.empty(len(tree.points), np.int64)
        entries[tree.numbers[self.places]] = self.place_entries
        node_point_indices = tree.numbers[ranges(tree.starts[self.nodes], sizes)]
        entries[node_point_indices] = np.repeat(self.node_entries, sizes)
        return entries


def assign_nearest(point_tree: KDTree, entry_tree: KDTree) -> Assignment:
    """Assign each point to the nearest entry by squared distance, breaking ties by lowest index."""
    nodes, leaves = _find_candidate_pairs(point_tree, entry_tree)
    entry_rows = entry_tree.starts[leaves]
    order = np.lexsort((entry_tree.numbers[entry_rows], nodes))
    nodes = nodes[order]
    entry_rows = entry_rows[order]
    run_starts = np.flatnonzero(mark_run_starts(nodes))
    counts = np.diff(run_starts, append=len(nodes))
    resolved = run_starts[counts == 1]
    ambiguous = run_starts[counts > 1]

    squared_norms = (entry_tree.points**2).sum(axis=1)
    nearest = [np.empty(0, np.int64)]
    starts = point_tree.starts[nodes[ambiguous]]
    sizes = point_tree.sizes[nodes[ambiguous]]
    for run_start, count, start, size in zip(
        ambiguous, counts[counts > 1], starts, sizes
    ):
        candidates = entry_rows[run_start : run_start + count]
        dot_products = (
            point_tree.points[start : start + size] @ entry_tree.points[candidates].T
        )
        nearest.append(
            candidates[np.argmin(squared_norms[candidates] - 2 * dot_products, axis=1)]
        )
    node_entries = entry_tree.numbers[entry_rows[resolved]]
    point_entries = entry_tree.numbers[np.concatenate(nearest)]
    return Assignment(
        point_tree, nodes[resolved], node_entries, ranges(starts, sizes), point_entries
    )


def _find_candidate_pairs(
    point_tree: KDTree, entry_tree: KDTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point node, entry leaf) pairs: one per resolved node, several per ambiguous leaf.

    The frontier stays sorted by point node, and the wider node of each pair is split first.
    """
    point_widths, entry_widths = (
        (tree.highs - tree.lows).sum(axis=1) for tree in (point_tree, entry_tree)
    )
    nodes = np.array([0])
    candidates = np.array([0])
    final_pairs = []
    while len(nodes):
        keep_mask = (
            _distance_gap_lower_bound(point_tree, nodes, entry_tree, candidates) <= 0
        )
        nodes = nodes[keep_mask]
        candidates = candidates[keep_mask]
        group_ids = np.cumsum(mark_run_starts(nodes)) - 1
        is_leaf = point_tree.lefts[nodes] == 0
        is_entry_wider = entry_widths[candidates] >= point_widths[nodes]
        split_entry = (entry_tree.lefts[candidates] > 0) & (is_leaf | is_entry_wider)
        has_entry_split = np.bincount(group_ids, split_entry)[group_ids] > 0
        is_resolved = (np.bincount(group_ids)[group_ids] == 1) & (
            entry_tree.lefts[candidates] == 0
        )
        is_final = is_resolved | (is_leaf & ~has_entry_split)
        final_pairs.append((nodes[is_final], candidates[is_final]))

        split_point_node = ~has_entry_split & ~is_final
        is_deferred = has_entry_split & ~split_entry
        frontier = [(nodes[is_deferred], candidates[is_deferred])]
        for child in (0, 1):
            frontier.append(
                (nodes[split_entry], entry_tree.lefts[candidates[split_entry]] + child)
            )
            frontier.append(
                (
                    point_tree.lefts[nodes[split_point_node]] + child,
                    candidates[split_point_node],
                )
            )
        nodes, candidates = map(np.concatenate, zip(*frontier))
        order = np.argsort(nodes, kind="stable")
        nodes = nodes[order]
        candidates = candidates[order]
    return tuple(map(np.concatenate, zip(*final_pairs)))


def _distance_gap_lower_bound(
    point_tree: KDTree, nodes: np.ndarray, entry_tree: KDTree, candidates: np.ndarray
) -> np.ndarray:
    """Lower-bound how much farther a node's points are from a candidate's box than from a pivot.

    The pivot is whichever candidate's median entry is closest to the node's centre. The gap in
    squared distance is a sum over dimensions, and each term is smallest at one end of the node's box.
    """
    lows = point_tree.lows[nodes]
    highs = point_tree.highs[nodes]
    medians = entry_tree.points[
        entry_tree.starts[candidates] + entry_tree.sizes[candidates] // 2
    ]
    squared_diffs = ((lows + highs) // 2 - medians) ** 2
    is_run_start = mark_run_starts(nodes)
    pivots = medians[
        np.lexsort((squared_diffs.sum(axis=1), nodes))[is_run_start][
            np.cumsum(is_run_start) - 1
        ]
    ]
    entry_box = entry_tree.lows[candidates], entry_tree.highs[candidates]
    gaps = (
        (bound - np.clip(bound, *entry_box)) ** 2 - (bound - pivots) ** 2
        for bound in (lows, highs)
    )
    return np.minimum(*gaps).sum(axis=1)
