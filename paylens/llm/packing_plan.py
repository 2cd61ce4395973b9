"""Bin packing on a histogram: Martello-Toth reduction, then best fit decreasing.

Chunks of equal length are interchangeable, so a plan only records how many sequences use each
combination of lengths. Plan size and running time depend on the capacity, not the number of chunks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


class SlotRange(NamedTuple):
    """The slots assigned to chunks of one length with ranks in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that hold exactly ``histogram[length]`` chunks of each length."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three chunks from some optimal packing, and the remaining histogram.

    For two sets containing a given chunk, A dominates B if B's other chunks can be grouped so that
    each group is no longer than a corresponding other chunk of A. Removing chunks only eliminates
    alternatives, so a dominant set is applied as many times as the counts allow. Passes repeat
    until no dominant set is found.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, previous_count = [], -1
    while previous_count < len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in range(capacity, 0, -1):
            while counts[length] and (lengths := _find_dominant_set(counts, length)):
                required = Counter(lengths)
                num_sequences = min(
                    int(counts[size]) // count for size, count in required.items()
                )
                np.subtract.at(counts, list(lengths), num_sequences)
                fixed_patterns.append(PackingPattern(lengths, num_sequences))
    return fixed_patterns, {
        int(length): int(counts[length]) for length in np.flatnonzero(counts)
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each chunk, longest first, in the fullest sequence with enough free space.

    A sequence remains the best fit after receiving a chunk, so it gets as many chunks of that
    length as fit. Each length splits a pattern into at most three.
    """
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    by_free_space[capacity].append(PackingPattern((), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        for free_space in range(length, capacity + 1):
            while remaining and by_free_space[free_space]:
                lengths, num_sequences = by_free_space[free_space].pop()
                per_sequence = free_space // length
                num_filled = min(num_sequences, remaining // per_sequence)
                remainder = (
                    remaining % per_sequence if num_filled < num_sequences else 0
                )
                remaining -= num_filled * per_sequence + remainder
                num_partial = int(remainder > 0)
                num_unchanged = num_sequences - num_filled - num_partial
                for num_added, count in (
                    (per_sequence, num_filled),
                    (remainder, num_partial),
                    (0, num_unchanged),
                ):
                    if count:
                        new_pattern = PackingPattern(
                            lengths + (length,) * num_added, count
                        )
                        by_free_space[free_space - num_added * length].append(
                            new_pattern
                        )
    return [
        pattern
        for free_space in range(capacity)
        for pattern in by_free_space[free_space]
    ]


def assign_slots(patterns: list[PackingPattern]) -> Iterator[SlotRange]:
    """Number the sequences from 0 and assign them ranges of chunk ranks for each length."""
    next_rank, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            end_rank = next_rank[length] + per_sequence * num_sequences
            yield SlotRange(
                length,
                next_rank[length],
                end_rank,
                first_sequence,
                per_sequence,
                offset,
            )
            next_rank[length] = end_rank
            offset += length * per_sequence
        first_sequence += num_sequences


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...]:
    """Return the dominant set containing a chunk of ``length``, or ``()`` if none is found."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The dominance checks below need at most four chunks of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 4))
    if not len(candidates):
        return (length,)
    longest = int(candidates[-1])
    max_extra_chunks = np.searchsorted(np.cumsum(candidates[:3]), free_space, "right")
    if max_extra_chunks == 1 or longest == free_space:
        return length, longest
    if max_extra_chunks > 2:
        return ()

    # Pair each candidate with the longest preceding one such that both fit in the free space.
    upper_bounds = np.searchsorted(candidates, free_space - candidates, "right")
    pair_idx = np.minimum(upper_bounds, np.arange(len(candidates))) - 1
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    exceeds_longest = longer + shorter > longest
    if not exceeds_longest.any():
        return length, longest
    if pair_idx[-1] >= 0 and shorter[exceeds_longest].max() <= shorter[-1]:
        return length, longest, int(shorter[-1])
    return ()
