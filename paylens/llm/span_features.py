"""Batch tokenization and feature extraction for scoring token spans."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from paylens.llm.arrays import find, lengths_to_offsets
from paylens.llm.words import combine_hashes

# Maximum number of tokens in an entity.
MAX_SPAN_TOKENS = 16

_SPACE, _BREAK, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(6)
# Digit counts are capped at this value, both per token and per span.
_MAX_DIGITS = 24
_CONTEXT_BITS = 3
_FORM_BITS = 17
_HASH_PERIOD = 64

# Feature templates for a span's first and last tokens, as (attribute, offset from that token).
_START_FEATURES = (
    ("word", -3),
    ("word", -2),
    ("word", -1),
    ("word", 0),
    ("shape", -1),
    ("shape", 0),
)
_END_FEATURES = (("word", 0), ("word", 1), ("shape", 0), ("shape", 1))
_INSIDE_FEATURES = (("word", 0), ("shape", 0))
# Pads texts with enough border tokens that no feature reads from an adjacent text.
_TEXT_SEPARATOR = " \0\0\0 "


class Tokens(NamedTuple):
    """Tokens of concatenated texts: runs of letters, runs of digits and single symbols."""

    starts: np.ndarray  # in code points
    ends: np.ndarray
    word: np.ndarray  # hash of the lower-cased token, with every digit replaced by 0
    shape: (
        np.ndarray
    )  # encodes case, digit count or symbol; preceding whitespace; a repeat flag
    digits: np.ndarray
    origins: np.ndarray  # start offset of each text
    is_border: np.ndarray


class Features(NamedTuple):
    """Feature ids that each token contributes to a span, by its role in that span."""

    first: np.ndarray
    last: np.ndarray
    inside: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize the texts, adding border tokens before, between and after them."""
    code_points = np.frombuffer(
        _TEXT_SEPARATOR.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    class_table, hash_table, multipliers = _build_lookup_tables()
    char_classes = class_table.take(code_points, mode="clip")
    run_classes = np.where(char_classes == _UPPER, _LOWER, char_classes)
    boundaries = (
        np.flatnonzero(
            (run_classes[1:] != run_classes[:-1]) | (run_classes[1:] == _SYMBOL)
        )
        + 1
    )
    is_token = char_classes[boundaries[:-1]] > _BREAK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]

    # Whitespace hashes to 0, so each token's sum can safely extend to the start of the next.
    char_offsets = np.arange(starts[0], len(code_points)) - starts.repeat(
        np.diff(starts, append=len(code_points))
    )
    char_hashes = hash_table.take(code_points[starts[0] :], mode="clip")
    char_hashes *= multipliers[char_offsets & (_HASH_PERIOD - 1)]
    word_hashes = np.add.reduceat(char_hashes, starts - starts[0])

    token_classes = char_classes[starts]
    lengths = ends - starts
    digit_counts = np.where(token_classes == _DIGIT, lengths, 0)
    case_codes = 2 * np.minimum(lengths, 3) + (char_classes[ends - 1] == _UPPER)
    shape_detail = np.select(
        [token_classes == _DIGIT, token_classes == _SYMBOL],
        [np.minimum(lengths, _MAX_DIGITS), code_points[starts]],
        case_codes,
    )
    gap_classes = np.minimum(char_classes[starts - 1], _BREAK + 1)
    is_repeat = (
        (word_hashes == np.roll(word_hashes, 1))
        | (word_hashes == np.roll(word_hashes, 2))
    ) & (token_classes < _DIGIT)
    shapes = (
        ((shape_detail * 8 + token_classes) << _CONTEXT_BITS)
        + 2 * gap_classes
        + is_repeat
    ).astype(np.uint64)
    text_offsets = lengths_to_offsets(
        [len(text) + len(_TEXT_SEPARATOR) for text in texts]
    )[:-1] + len(_TEXT_SEPARATOR)
    return Tokens(
        starts,
        ends,
        word_hashes,
        shapes,
        digit_counts,
        text_offsets,
        code_points[starts] == 0,
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Maps words and shapes to feature ids. Out-of-vocabulary values share one id per template."""

    word: np.ndarray
    shape: np.ndarray

    @classmethod
    def learn(cls, tokens: Tokens, min_doc_freq: int) -> FeatureSpace:
        """Build a vocabulary of the words and shapes found in at least ``min_doc_freq`` texts.

        Rarer values serve as training data for the out-of-vocabulary features.
        """
        text_ids = np.searchsorted(tokens.origins, tokens.starts, "right").astype(
            np.uint64
        )

        def build_vocabulary(values: np.ndarray) -> np.ndarray:
            distinct_per_text = values[
                np.unique(combine_hashes(values, text_ids), return_index=True)[1]
            ]
            unique_values, doc_freqs = np.unique(distinct_per_text, return_counts=True)
            return unique_values[doc_freqs >= min_doc_freq]

        return cls(build_vocabulary(tokens.word), build_vocabulary(tokens.shape))

    @property
    def size(self) -> int:
        """The number of features."""
        return int(self._bases[-1])

    @property
    def span_templates(self) -> list[slice]:
        """The id range of each span-level template. ``of_spans`` gives a span one id from each."""
        return [slice(*bounds) for bounds in pairwise(self._bases[-5:])]

    def of_tokens(self, tokens: Tokens) -> Features:
        """Return each token's feature ids as a span's first token, last token and any member."""
        vocab_ids = {}
        for name in ("word", "shape"):
            found, indices = find(getattr(self, name), getattr(tokens, name))
            vocab_ids[name] = np.zeros(len(tokens.starts), np.int32)
            vocab_ids[name][found] = indices + 1
        base_ids = iter(self._bases.astype(np.int32))
        return Features(
            *(
                np.stack(
                    [
                        next(base_ids) + np.roll(vocab_ids[name], -offset)
                        for name, offset in templates
                    ]
                )
                for templates in (_START_FEATURES, _END_FEATURES, _INSIDE_FEATURES)
            )
        )

    def of_spans(self, tokens: Tokens, starts: np.ndarray) -> np.ndarray:
        """Return span-level feature ids, indexed by ``[feature, start, length - 1]``.

        The features are the span's length, its digit count, its shape sequence, and that sequence
        combined with the preceding word.
        """
        token_indices = np.minimum(
            starts[..., None] + np.arange(MAX_SPAN_TOKENS), len(tokens.starts) - 1
        )
        lengths = np.broadcast_to(np.arange(MAX_SPAN_TOKENS), token_indices.shape)
        digit_counts = np.minimum(
            tokens.digits[token_indices].cumsum(axis=-1), _MAX_DIGITS
        )
        shapes = tokens.shape[token_indices]
        # Drop the first token's context bits, since they describe text before the span.
        shapes[..., 0] >>= np.uint64(_CONTEXT_BITS)
        shape_hashes = combine_hashes(
            shapes, np.arange(MAX_SPAN_TOKENS, dtype=np.uint64)
        ).cumsum(axis=-1)
        context_hashes = combine_hashes(
            shape_hashes, tokens.word[starts - 1][..., None]
        )
        buckets = [
            (hashes >> np.uint64(64 - _FORM_BITS)).astype(np.int64)
            for hashes in (shape_hashes, context_hashes)
        ]
        template_values = zip(
            self.span_templates, [lengths, digit_counts, *buckets], strict=True
        )
        return np.stack(
            [template.start + values for template, values in template_values]
        )

    @cached_property
    def _bases(self) -> np.ndarray:
        vocab_sizes = [
            len(getattr(self, name)) + 1
            for name, _ in (*_START_FEATURES, *_END_FEATURES, *_INSIDE_FEATURES)
        ]
        return lengths_to_offsets(
            [*vocab_sizes, MAX_SPAN_TOKENS, _MAX_DIGITS + 1, *[1 << _FORM_BITS] * 2]
        )


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build class and hash tables for the Basic Multilingual Plane, and positional multipliers."""

    def classify(character: str) -> int:
        if character.isspace():
            return _BREAK if character in "\r\n" else _SPACE
        if unicodedata.category(character)[0] in "LM":
            return _UPPER if character.isupper() else _LOWER
        return _DIGIT if character.isdecimal() else _SYMBOL

    characters = list(map(chr, range(1 << 16)))
    classes = np.array(list(map(classify, characters)), np.uint8)
    lowercased = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint64
    )
    hashes = combine_hashes(
        np.where(classes == _DIGIT, np.uint64(ord("0")), lowercased), np.uint64(1)
    )
    multipliers = combine_hashes(
        np.arange(_HASH_PERIOD, dtype=np.uint64), np.uint64(2)
    ) | np.uint64(1)
    return classes, np.where(classes > _BREAK, hashes, np.uint64(0)), multipliers
