"""Test bin packing against exhaustive search, and packed sequences against the source documents."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from paylens.llm import packing, packing_plan
from paylens.llm.bpe import resolve_tokenizer_path
from paylens.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum (bin count, last bin load) over all chunk orderings."""
        candidates = []
        for i, length in enumerate(remaining):
            num_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            fits = load + length <= capacity
            candidates.append(
                (num_bins, load + length) if fits else (num_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def expand_patterns(patterns) -> list[tuple[int, ...]]:
    return [pattern.lengths for pattern in patterns for _ in range(pattern.sequences)]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_sizes = random.Random(0), Counter()
    for _ in range(1500):
        min_length = rng.randint(1, 12)
        lengths = [
            rng.randint(min_length, rng.choice([22, 40]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed_patterns, remaining_counts = packing_plan.reduce_by_dominance(
            Counter(lengths), 40
        )

        bins, remaining = expand_patterns(fixed_patterns), list(
            Counter(remaining_counts).elements()
        )
        assert sorted([*sum(bins, ()), *remaining]) == sorted(lengths)
        assert all(sum(bin_lengths) <= 40 for bin_lengths in bins)
        assert len(bins) + optimal_bin_count(remaining, 40) == optimal_bin_count(
            lengths, 40
        )
        bin_sizes.update(map(len, bins))
    assert set(bin_sizes) == {1, 2, 3}


def test_dominance_reduction_finds_packing_that_best_fit_misses():
    histogram = Counter([10, 8, 8, 7, 3, 3])
    assert len(expand_patterns(packing_plan.best_fit_decreasing(histogram, 20))) == 3
    assert len(expand_patterns(packing_plan.plan_packing(histogram, 20))) == 2


def test_histogram_best_fit_matches_per_chunk_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        lengths = [
            rng.randint(1, rng.choice([6, 30])) for _ in range(rng.randint(0, 200))
        ]
        loads = []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 30), default=0)
            loads.remove(best_load) if best_load else None
            loads.append(best_load + length)
        bins = expand_patterns(packing_plan.best_fit_decreasing(Counter(lengths), 30))
        assert sorted(map(sum, bins)) == sorted(loads)


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 1025)}
    patterns = packing_plan.plan_packing(histogram, 1024)
    lower_bound = sum(length * count for length, count in histogram.items()) / 1024
    assert len(list(packing_plan.assign_slots(patterns))) < 10_000
    assert (
        lower_bound
        <= sum(pattern.sequences for pattern in patterns)
        < 1.001 * lower_bound
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark, cluster_like):
    gen = TextGenerator(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(gen.text(gen.randint(1, 40)) for _ in range(200)),
        *["hot"] * 150,
    ]
    texts += [" a" * 63, " a" * 64, gen.text(20_000), "".join(gen.words(20_000))]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))

    packed = packing.pack_sequences(packing.chunk_documents(docs, path, 2, 64), 64)

    rows = packing.sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4").tolist() for row in rows
    }
    rebuilt = [[] for _ in texts]
    for row in packed.orderBy("piece").collect():
        assert row.start == len(rebuilt[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        rebuilt[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(str(path))
    assert rebuilt == [[*tokenizer.encode(text or "").ids, 2] for text in texts]
    total_tokens = sum(map(len, rebuilt))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) < 1.01 * total_tokens / 64
    )


def test_duplicate_and_null_id_rows_get_distinct_offsets(spark):
    rows = [(1, 0, 3, "x"), (1, 0, 3, "x"), (None, 0, 3, None)]
    chunks = spark.createDataFrame(
        rows, "doc_id long, piece int, length int, offset string"
    )
    assignments = (
        packing.pack_sequences(chunks, 9).select("sequence_id", "offset").collect()
    )
    assert sorted(assignments) == [(0, 0), (0, 3), (0, 6)]
    assert packing.pack_sequences(chunks.limit(0), 9).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_sequences(chunks, 2)
