"""Byte-pair encoding (BPE) and decoding using vectorised merge rounds in NumPy.

Texts are split at guaranteed word boundaries, and each distinct chunk in a batch is encoded once.
The symbols of all uncached words are stored in one flat array. Each merge round looks up the ranks
of adjacent symbols by binary search over the sorted pair keys, and merges the lowest-ranked pair in
every word. Token ids match those of the ``tokenizers`` library, whose file format is read. Its
normaliser and pre-tokeniser handle chunks that are not plain words; its BPE model is not used.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from paylens.llm.arrays import distinct, lengths_to_offsets, ranges
from paylens.llm.batches import (
    Columns,
    add_columns,
    to_binary_array,
    flatten_string_array,
    flatten_list_array,
    to_list_array,
)
from paylens.llm.corpus import sanitize_text

# Larger batches contain a higher share of duplicate words, which are only encoded once.
ENCODE_BYTES = 4 << 20

_NO_MERGE = np.iinfo(np.int32).max
_MERGE_WORDS = 8192
_LONG_WORD, _SEGMENT = 512, 32
# Each worker caches the token ids of the first chunks it sees, which include the frequent ones.
_REMEMBERED_TOKENS = 1_500_000

# Bytes that byte-level vocabularies map to themselves. The others map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [byte for byte in range(256) if byte not in _PRINTABLE]
_ALPHABET = [
    chr(0x100 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256)
]
_BYTE_OF_LETTER = {char: byte for byte, char in enumerate(_ALPHABET)}

# Possible UTF-8 lead bytes of a whitespace character.
_SPACE_LEADS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Preprocessing steps of the two tokenizer families with known word boundaries: one preserves case
# and attaches a space to the next word, the other lowercases and drops whitespace.
_SPACE_KEEPING = ["ByteLevel(use_regex=True, add_prefix_space=False)"]
_LOWER_CASING = [
    "NFC()",
    r"Replace(pattern=\s+, content= )",
    "Lowercase()",
    r"Split(pattern='s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+, invert=True)",
    "ByteLevel(use_regex=False, add_prefix_space=False)",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the ids as ``tokens`` and count as ``n_tokens``.

    The ids are little-endian unsigned 32-bit integers, which ``np.frombuffer(tokens, "<u4")``
    reads without a copy. Null or empty text produces no tokens. No special tokens are added, but
    any that appear literally in the text map to their own ids. Duplicate rows are preserved and
    there is no shuffle. Existing output columns are replaced, and empty input returns no rows.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = encoder.value.encode(texts)
        return to_binary_array(ids, offsets), np.diff(offsets)

    return add_columns(
        docs,
        encode_batch,
        [sanitize_text()],
        "tokens binary, n_tokens long",
        ENCODE_BYTES,
    )


def decode(rows: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Decode ``tokens``, including special tokens, into a ``decoded`` text column.

    Out-of-vocabulary ids are skipped, and null decodes to an empty string. If the tokenizer has no
    decoder, tokens are joined with spaces. An existing ``decoded`` column is replaced.
    """
    token_table = rows.sparkSession.sparkContext.broadcast(
        TokenTextTable(tokenizer_path)
    )

    def decode_batch(tokens: pa.Array) -> Columns:
        data, offsets = flatten_string_array(tokens)
        if (offsets % 4).any():
            raise ValueError("Tokens must take four bytes each.")
        return [token_table.value.decode(data.view("<u4"), offsets // 4)]

    return add_columns(rows, decode_batch, [col("tokens")], "decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Encode and then decode the documents, using one Python worker per task instead of two."""
    codec = docs.sparkSession.sparkContext.broadcast(
        (Encoder(tokenizer_path), TokenTextTable(tokenizer_path))
    )

    def round_trip_batch(texts: pa.Array) -> Columns:
        encoder, token_table = codec.value
        ids, offsets = encoder.encode(texts)
        return (
            to_binary_array(ids, offsets),
            np.diff(offsets),
            token_table.decode(ids, offsets),
        )

    schema = "tokens binary, n_tokens long, decoded string"
    return add_columns(docs, round_trip_batch, [sanitize_text()], schema, ENCODE_BYTES)


class MergeTable:
    """Lookup table of BPE merge rules, indexed by sorted pair keys."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], size: int):
        triples = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        creation_ranks = np.full(size, -1)
        np.maximum.at(creation_ranks, merged, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after the merges that make its two parts."
            )
        self.word_end = size
        keys = left * (size + 1) + right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to each word. Takes and returns flat symbols and word offsets.

        A very long word would take thousands of rounds, so it is merged in segments. This matches
        merging the whole word if and only if the two tokens at each split point remain separate
        when merged as a standalone word. An invalid split point is removed along with those that
        follow it, in a window that doubles on each retry.
        """
        sizes = np.diff(offsets)
        split_counts = np.where(sizes > _LONG_WORD, sizes // _SEGMENT - 1, 0)
        splits = np.repeat(offsets[:-1], split_counts) + _SEGMENT * ranges(
            np.ones_like(split_counts), split_counts
        )
        tokens = self._merge_words(symbols, np.sort(np.concatenate([offsets, splits])))
        for attempt in count():
            token_starts = np.flatnonzero(tokens >= 0)
            is_invalid = self._failing(
                splits, symbols, np.append(token_starts, len(symbols))
            )
            if not is_invalid.any():
                return tokens[token_starts], np.searchsorted(token_starts, offsets)
            split_indices = np.arange(len(splits))
            keep_mask = (
                split_indices
                - np.maximum.accumulate(np.where(is_invalid, split_indices, -np.inf))
                >= 2**attempt
            )
            bounds = np.sort(np.concatenate([offsets, splits[keep_mask]]))
            retry_segments = distinct(np.searchsorted(bounds, splits[~keep_mask])) - 1
            splits = splits[keep_mask]
            sizes = np.diff(bounds)[retry_segments]
            positions = ranges(bounds[retry_segments], sizes)
            tokens[positions] = self._merge_words(
                symbols[positions], lengths_to_offsets(sizes)
            )

    def _failing(
        self, splits: np.ndarray, symbols: np.ndarray, token_starts: np.ndarray
    ) -> np.ndarray:
        right_indices = np.searchsorted(token_starts, splits)
        pair_starts = token_starts[right_indices - 1]
        sizes = token_starts[right_indices + 1] - token_starts[right_indices - 1]
        offsets = lengths_to_offsets(sizes)
        tokens = self._merge_words(symbols[ranges(pair_starts, sizes)], offsets)
        return tokens[offsets[:-1] + splits - pair_starts] < 0

    def _merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        num_words = len(offsets) - 1
        terminated = np.insert(symbols.astype(np.int32), offsets[1:], self.word_end)
        bounds = offsets + np.arange(num_words + 1)
        for start in range(0, num_words, _MERGE_WORDS):
            batch = terminated[
                bounds[start] : bounds[min(start + _MERGE_WORDS, num_words)]
            ]
            batch[:] = self._merge_rounds(batch.copy())
        return terminated[terminated != self.word_end]

    def _merge_rounds(self, symbols: np.ndarray) -> np.ndarray:
        """Return each fully merged token at the position of its first symbol, and -1 elsewhere."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            bounds = np.append(0, np.flatnonzero(symbols == self.word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = -1
            is_active[pair_starts + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]

            merged_indices = np.flatnonzero(ranks < 0)
            ranks[merged_indices] = self._rank(
                symbols[merged_indices], symbols[merged_indices + 1]
            )
            ranks[merged_indices - 1] = self._rank(
                symbols[merged_indices - 1], symbols[merged_indices]
            )
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * (self.word_end + 1) + right
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )


class Encoder:
    """Byte-level BPE encoder for Arrow arrays. Its size is comparable to the tokenizer file's."""

    def __init__(self, path: str | os.PathLike):
        spec = _read_spec(path)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            vocab, merges, max(_get_full_vocab(spec).values()) + 1
        )
        self._inner = {char: vocab[char] for char in _ALPHABET}
        self._last = {char: vocab[char + suffix] for char in _ALPHABET}
        self._lower_casing = _get_pretokenizer_steps(spec) == _LOWER_CASING
        splitter_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_spec))
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._remembered = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, with the offset of each text."""
        data, offsets = flatten_string_array(texts)
        chunk_offsets = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        cached_chunks, cached_ids = self._remembered
        dict_encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        new_ids = self._encode_distinct(dict_encoded.dictionary[len(cached_chunks) :])
        ids_by_chunk = pa.concat_arrays([cached_ids, new_ids])
        cache_size = (
            np.searchsorted(
                np.asarray(ids_by_chunk.offsets), _REMEMBERED_TOKENS, "right"
            )
            - 1
        )
        self._remembered = (
            dict_encoded.dictionary[:cache_size],
            ids_by_chunk[:cache_size],
        )
        ids, token_offsets = flatten_list_array(
            ids_by_chunk.take(dict_encoded.indices[len(cached_chunks) :])
        )
        return ids, token_offsets[np.searchsorted(chunk_offsets, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed to be word boundaries.

        These fall before the last space in a run, after a single newline, and after a run of letters.
        """
        special_bytes = "".join(self._special).encode()
        letters = [byte for byte in range(128) if chr(byte).isalpha()]
        delimiters = [
            byte
            for byte in range(128)
            if byte not in letters and byte not in special_bytes
        ]
        text = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_non_space = ~_byte_membership_mask(text, _SPACE_LEADS)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
        is_boundary[offsets[1:] - 1] = False
        is_boundary[2:-1] |= (
            is_visible[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
        )
        is_boundary[1:-1] |= (
            _byte_membership_mask(text, letters)[:-1]
            & _byte_membership_mask(text, delimiters)[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(chunks, _PLAIN_WORD))
        plain_ids = self._encode_words(chunks.filter(is_plain))
        other_ids = self._encode_chunks(chunks.filter(~is_plain).to_pylist())
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(positions)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self._lower_casing:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        data, offsets = flatten_string_array(words)
        symbols = np.array(list(self._inner.values()), np.int32)[data]
        symbols[offsets[1:] - 1] = np.array(list(self._last.values()))[
            data[offsets[1:] - 1]
        ]
        return to_list_array(*self._merges.apply(symbols, offsets))

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words_by_chunk = [self._split(chunk) for chunk in chunks]
        words = list(chain.from_iterable(words_by_chunk))
        symbols = np.fromiter(chain.from_iterable(words), np.int32)
        ids, offsets = self._merges.apply(
            symbols, lengths_to_offsets(list(map(len, words)))
        )
        return to_list_array(
            ids, offsets[lengths_to_offsets(list(map(len, words_by_chunk)))]
        )

    def _split(self, chunk: str) -> list[list[int]]:
        """Split a chunk into words, each represented as a list of unmerged symbols."""
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append([self._special[part]])
                continue
            normalized = (
                self._splitter.normalizer.normalize_str(part)
                if self._lower_casing
                else part
            )
            for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalized):
                words.append([*map(self._inner.get, word[:-1]), self._last[word[-1]]])
        return words


class TokenTextTable:
    """Lookup table from token id to token text."""

    def __init__(self, path: str | os.PathLike):
        spec = _read_spec(path)
        id_to_token = {
            token_id: token for token, token_id in _get_full_vocab(spec).items()
        }
        self._as_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._as_bytes else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._spelt = pa.array(token_bytes, pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a flat array of token ids into one string per row."""
        tokens = self._spelt.take(np.minimum(ids, len(self._spelt) - 1))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        if not self._as_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").cast(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    overlaps_previous = np.diff(pair_starts, prepend=-2) == 1
    if not overlaps_previous.any():
        return pair_starts
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, pair_starts))
    return pair_starts[(pair_starts - run_starts) & 1 == 0]


def _byte_membership_mask(text: bytes, members: bytes | list[int]) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(byte in members for byte in range(256))), bool
    )


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(_BYTE_OF_LETTER.get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


def _get_pretokenizer_steps(spec: dict) -> list[str]:
    """List the normaliser and pre-tokeniser steps, with the options that affect their output."""
    steps = []
    for stage in filter(None, (spec["normalizer"], spec["pre_tokenizer"])):
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]:
            values = {**step, "pattern": step.get("pattern", {}).get("Regex")}
            options = ("pattern", "content", "invert", "use_regex", "add_prefix_space")
            formatted_options = ", ".join(
                f"{name}={values[name]}" for name in options if name in step
            )
            steps.append(f"{step['type']}({formatted_options})")
    return steps


def _get_full_vocab(spec: dict) -> dict[str, int]:
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return spec["model"]["vocab"] | added_tokens


def _read_spec(path: str | os.PathLike) -> dict:
    """Load a tokenizer file, rejecting unsupported options that would produce different ids."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"The model must be BPE without {', '.join(unsupported_options)}."
        )
    if _get_pretokenizer_steps(spec) not in (_SPACE_KEEPING, _LOWER_CASING):
        raise ValueError(
            f"Unsupported normaliser or pre-tokeniser: {_get_pretokenizer_steps(spec)}"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {spec['decoder']['type']}")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    for token in spec["added_tokens"]:
        if re.search(r"\s", token["content"]) or any(map(token.get, unsupported_flags)):
            raise ValueError(
                "Added tokens must be matched literally and hold no white space."
            )
    return spec
