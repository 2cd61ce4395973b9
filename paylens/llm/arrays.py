"""NumPy helpers for ragged arrays, stored as flat values plus row start offsets."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for ``values``, returning the match indices in ``values`` and in ``sorted_keys``."""
    key_indices = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(key_indices < len(sorted_keys))
    matched_indices = in_bounds[
        sorted_keys[key_indices[in_bounds]] == values[in_bounds]
    ]
    return matched_indices, key_indices[matched_indices]


def iter_batch_ranges(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges holding at most ``max_values`` values, or one oversized row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialise arrays into one binary value, which Spark transfers without per-element overhead."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialise the arrays written by ``pack``."""
    stream, arrays = io.BytesIO(packed), []
    while stream.tell() < len(packed):
        arrays.append(np.load(stream, allow_pickle=False))
    return arrays
