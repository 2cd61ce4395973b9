"""NumPy routines for the sparse suffix array: sampling suffixes and comparing them once sorted."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import lengths_to_offsets, ranges, mark_run_starts
from paylens.llm.batches import to_binary_array, flatten_string_array
from paylens.llm.words import Words, combine_hashes, hash_ngrams

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Minimiser positions, each with the range of windows that selected it."""

    positions: np.ndarray
    keys: np.ndarray  # hash of the suffix's leading n-gram
    least_left: (
        np.ndarray
    )  # windows start least_left to most_left words before the anchor
    most_left: np.ndarray
    extents: (
        np.ndarray
    )  # distance to the last consecutive duplicate merged into this anchor


class SuffixMatches(NamedTuple):
    """Match results per suffix. Bit ``i`` represents the window starting ``i`` words before it."""

    repeated: (
        np.ndarray
    )  # bitmask of the windows that also occur in an earlier document
    left: np.ndarray  # number of matched words before the suffix
    right: np.ndarray  # number of matched words from the start of the suffix onwards
    source: np.ndarray  # row index of the earliest matching document


@dataclass(frozen=True)
class MinimizerWindows:
    """Sliding windows of ``words`` words, each anchored at its lowest-hash ``key_words``-gram.

    Identical windows select the same anchor, so every duplicate passage at least one window long
    contains a sampled suffix.
    """

    words: int

    @property
    def slack(self) -> int:
        """The number of words in a window that are outside its anchor's key."""
        return min(30, self.words * 3 // 5)

    @property
    def key_words(self) -> int:
        """The number of words in an anchor's key."""
        return self.words - self.slack

    def anchors(self, words: Words) -> Anchors:
        """Return the anchors of all windows that lie within one text. Ties go to the leftmost.

        In highly repetitive text nearly every position is an anchor, so consecutive anchors with
        identical windows are merged into the first.
        """
        keys = hash_ngrams(words.hashes, self.key_words)
        window_minima = keys & ~_POSITION_MASK | np.arange(len(keys), dtype=np.uint64)
        window_size = 1
        while window_size <= self.slack:
            step = min(window_size, self.slack + 1 - window_size)
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
            window_size += step
        window_starts = ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self.words + 1, 0)
        )
        window_anchors = (window_minima[window_starts] & _POSITION_MASK).view(np.int64)
        first_windows = np.flatnonzero(mark_run_starts(window_anchors))
        positions = window_anchors[first_windows]
        window_counts = np.diff(first_windows, append=len(window_anchors))
        max_left = positions - window_starts[first_windows]
        # These keys cover an anchor's first and last windows, and therefore all windows in between.
        key_offsets = [*range(0, self.slack, self.key_words), self.slack]
        outer_starts = (
            window_starts[first_windows],
            window_starts[first_windows] + window_counts - 1,
        )
        text_ids = np.searchsorted(words.offsets, positions, "right")
        covering_keys = (
            keys[start + offset] for start in outer_starts for offset in key_offsets
        )
        is_run_start = mark_run_starts(
            text_ids, max_left, window_counts, *covering_keys
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ends = np.flatnonzero(np.roll(is_run_start, -1))
        columns = (
            positions,
            keys[positions].view(np.int64),
            max_left - window_counts + 1,
            max_left,
        )
        return Anchors(
            *(column[run_starts] for column in columns),
            positions[run_ends] - positions[run_starts],
        )

    def flanks(self, words: Words, anchors: Anchors) -> tuple[pa.Array, pa.Array]:
        """Return each anchor's window word hashes before its key (nearest first) and after it."""
        left_lengths = anchors.most_left
        right_lengths = self.slack - anchors.least_left
        before = words.hashes[-ranges(1 - anchors.positions, left_lengths)]
        after = words.hashes[ranges(anchors.positions + self.key_words, right_lengths)]
        return to_binary_array(
            before, lengths_to_offsets(left_lengths)
        ), to_binary_array(after, lengths_to_offsets(right_lengths))

    def compare(
        self,
        groups: np.ndarray,
        ranks: np.ndarray,
        window_masks: np.ndarray,
        *flanks: pa.Array,
    ) -> SuffixMatches:
        """Match the windows of sorted suffixes against those of lower-ranked documents.

        Only windows set in ``window_masks`` are compared. The longest common prefix (LCP) of
        adjacent suffixes gives how far each run matches to the right. Runs are then extended left
        one word at a time, with each step requiring one fewer matching word on the right.
        """
        before, after = map(self._as_matrix, flanks)
        match_lengths = np.cumprod(after[1:] == after[:-1], axis=1, dtype=np.int8).sum(
            axis=1
        )
        lcp = np.where(mark_run_starts(groups), -1, np.append(0, match_lengths))

        repeated, left, right = (np.zeros(len(groups), np.int64) for _ in range(3))
        source = np.arange(len(groups))
        left_hashes = np.zeros(len(groups), np.uint64)
        for left_offset in range(self.slack + 1):
            if left_offset:
                left_hashes = combine_hashes(left_hashes, before[:, left_offset - 1])
            rows = np.flatnonzero(window_masks >> left_offset & 1)
            run_ids = np.cumsum(lcp < self.slack - left_offset, dtype=np.uint64)
            window_keys = combine_hashes(left_hashes[rows], run_ids[rows])
            order = np.lexsort((ranks[rows], window_keys))
            rows = rows[order]
            is_first = mark_run_starts(window_keys[order])
            earliest = rows[is_first][np.cumsum(is_first) - 1]
            is_duplicate = ranks[rows] > ranks[earliest]
            rows = rows[is_duplicate]
            earliest = earliest[is_duplicate]
            repeated[rows] |= 1 << left_offset
            left[rows], right[rows] = left_offset, np.maximum(
                right[rows], self.words - left_offset
            )
            source[rows] = np.where(
                ranks[earliest] < ranks[source[rows]], earliest, source[rows]
            )
        return SuffixMatches(repeated, left, right, source)

    def _as_matrix(self, flank: pa.Array) -> np.ndarray:
        data, offsets = flatten_string_array(flank)
        matrix = np.zeros((len(flank), self.slack), np.uint32)
        matrix[np.arange(self.slack) < np.diff(offsets)[:, None] // 4] = data.view(
            "<u4"
        )
        return matrix
