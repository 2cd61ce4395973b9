"""Test tokenization and hashing against plain Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm.arrays import iter_batch_ranges, lengths_to_offsets
from paylens.llm.words import ASCII_LOWER, hash_ngrams, split_terms, split_words

PIECES = st.sampled_from(
    ["a", "B", "é", "É", " ", "\n", "\x0b", "\x1c", " ", "\0", "q" * 23]
)
TEXTS = st.lists(st.none() | st.lists(PIECES).map("".join), min_size=1)


def decode_words(words) -> list[list[str]]:
    tokens = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], ASCII_LOWER)

    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").replace("B", "b")) for text in texts
    ]
    assert decode_words(words) == expected
    tokens = sum(expected, [])
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_split_terms_returns_lowercase_unicode_alphanumeric_tokens():
    terms = split_terms(pa.array(["Über-“Ωmega”, x86…日本語 ok!", None]))
    assert decode_words(terms) == [["über", "ωmega", "x86", "日本語", "ok"], []]


def test_ngram_hashes_depend_on_all_words_and_their_order():
    hashes = np.random.default_rng(0).integers(2, size=3000).astype(np.uint64)
    for size in (1, 2, 5, 7, 12):
        ngrams = [
            tuple(hashes[start : start + size])
            for start in range(len(hashes) - size + 1)
        ]
        hashed = hash_ngrams(hashes, size)
        assert (
            len(set(ngrams))
            == len(set(hashed))
            == len(set(zip(ngrams, hashed, strict=True)))
        )
    assert len(hash_ngrams(hashes[:3], 5)) == 0


def test_only_single_row_batches_exceed_size_limit():
    assert list(iter_batch_ranges(lengths_to_offsets([2, 2, 9, 1, 3, 1]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
