"""Exact intersection sizes between two blocks of shingle sets, computed within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges
from paylens.llm.batches import Columns, flatten_list_array

# Shingles in more than 1 / _DENSITY_FACTOR of the sets use bitsets; the rest use posting lists.
_DENSITY_FACTOR = 64


def connecting_links(tile: pa.Table, percent: int) -> Columns:
    """Return a spanning forest of the edges with Jaccard similarity of at least ``percent`` / 100.

    Sets are compared across the tile's two blocks, or within the block if there is only one.
    """
    doc_ids = np.asarray(tile["doc_id"])
    blocks = np.asarray(tile["block"])
    components = np.asarray(tile["component"]).copy()
    left_rows, right_rows = (
        np.flatnonzero(blocks == tile[column][0].as_py()) for column in ("low", "high")
    )
    left, right = (
        flatten_list_array(tile["shingles"].take(rows))
        for rows in (left_rows, right_rows)
    )
    right_sizes, edges = np.diff(right[1]), []
    for row, left_size, intersection_sizes in zip(
        left_rows, np.diff(left[1]), count_intersections(*left, *right)
    ):
        similar_rows = right_rows[
            (100 + percent) * intersection_sizes >= percent * (left_size + right_sizes)
        ]
        unmerged_rows = similar_rows[components[similar_rows] != components[row]]
        if len(unmerged_rows):
            components_to_merge, first_indices = np.unique(
                components[unmerged_rows], return_index=True
            )
            edges += [
                (doc_ids[row], other_id)
                for other_id in doc_ids[unmerged_rows[first_indices]]
            ]
            components[np.isin(components, components_to_merge)] = components[row]
    return list(np.array(edges, np.int64).reshape(-1, 2).T)


def count_intersections(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each left set, yield the size of its intersection with every right set."""
    encoded = pa.array(np.concatenate([left, right])).dictionary_encode()
    left, right = np.split(np.asarray(encoded.indices), [len(left)])
    right_count = len(right_offsets) - 1
    right_rows = offsets_to_row_indices(right_offsets)
    doc_freqs = np.bincount(right, minlength=len(encoded.dictionary))
    # Shingles present in every right set (e.g. form boilerplate) only need to be counted.
    is_universal = doc_freqs == right_count
    is_sparse = doc_freqs * _DENSITY_FACTOR <= right_count
    bit_positions = np.where(
        is_universal | is_sparse, -1, np.cumsum(~(is_universal | is_sparse)) - 1
    )
    left_bits = _build_bitsets(bit_positions, left, left_offsets)
    right_bits = _build_bitsets(bit_positions, right, right_offsets)
    postings = right_rows[np.argsort(right, kind="stable")]
    posting_offsets = lengths_to_offsets(doc_freqs)
    for row, (start, end) in enumerate(pairwise(left_offsets.tolist())):
        shingles = left[start:end]
        sparse_shingles = shingles[is_sparse[shingles]]
        counts = np.bincount(
            postings[
                ranges(posting_offsets[sparse_shingles], doc_freqs[sparse_shingles])
            ],
            minlength=right_count,
        )
        counts += np.bitwise_count(right_bits & left_bits[:, [row]]).sum(
            axis=0, dtype=np.int32
        )
        yield counts + np.count_nonzero(is_universal[shingles])


def _build_bitsets(
    bit_positions: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each set's dense shingles as a bitset, stored as one column of 64-bit words."""
    bit_matrix = np.zeros(
        (len(offsets) - 1, (bit_positions.max(initial=0) // 64 + 1) * 64), bool
    )
    is_dense = bit_positions[shingles] >= 0
    bit_matrix[
        offsets_to_row_indices(offsets)[is_dense], bit_positions[shingles[is_dense]]
    ] = True
    return np.packbits(bit_matrix, axis=1).view(np.uint64).T.copy()
