"""Vectorized tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paylens.llm.batches import flatten_string_array

_SPACE = 0x20
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables that map every separator to a space.
CASE_SENSITIVE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
ASCII_LOWER = CASE_SENSITIVE.lower()
_ALPHANUMERIC = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    offsets: np.ndarray  # text i has the words offsets[i]:offsets[i + 1]
    data: np.ndarray  # the translated bytes of all texts
    starts: np.ndarray  # word j is data[starts[j]:ends[j]]
    ends: np.ndarray
    origins: np.ndarray  # start offset of each text in data


def split_words(texts: pa.Array, translation: bytes = CASE_SENSITIVE) -> Words:
    """Apply the ``translation`` table and tokenize on ASCII whitespace."""
    prefixed = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b" "
    )
    raw, text_offsets = flatten_string_array(prefixed)
    data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    hashes = _hash_words(data, starts, ends - starts)
    return Words(
        hashes,
        np.searchsorted(starts, text_offsets),
        data,
        starts,
        ends,
        text_offsets[:-1] + 1,
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return split_words(normalized, _ALPHANUMERIC)


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    mixed = first * _GOLDEN_GAMMA
    mixed += second
    for multiplier, shift in zip(_MULTIPLIERS, (30, 27)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of ``size`` consecutive words."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def hash_stems(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size``-byte prefix hashes and indices of words longer than ``size`` bytes."""
    word_indices = np.flatnonzero(words.ends - words.starts > size)
    hashes = _hash_words(
        words.data, words.starts[word_indices], np.full(len(word_indices), size)
    )
    # Invert the bits so that a stem does not collide with a whole word of the same spelling.
    return ~hashes, word_indices


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks. The rare long words are hashed individually."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
