"""Train a semi-Markov CRF on annotated texts and use it to extract entities from new ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from paylens.llm.arrays import ranges
from paylens.llm.semi_crf import (
    LOG_ZERO,
    Entity,
    viterbi_decode,
    forward_backward,
    pruning_thresholds,
)
from paylens.llm.span_features import (
    MAX_SPAN_TOKENS,
    Features,
    FeatureSpace,
    Tokens,
    tokenize,
)

# Maximum tokens per training window. Window boundaries never split an entity.
_WINDOW_TOKENS = 3 * MAX_SPAN_TOKENS
_WINDOWS_PER_STEP = 24
_LEARNING_RATE = 0.4
# Prevents a feature that has only had small gradients from taking a full AdaGrad step.
_DAMPING = 0.5
_NEGLIGIBLE = 1e-4
_SIGHTINGS = 8
# Number of span start positions scored per batch.
_STARTS_AT_ONCE = 1 << 13


class Span(NamedTuple):
    """A labelled range ``[start, end)`` of a text, in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF: feature weights per entity kind, and transition weights between kinds."""

    kinds: tuple[str, ...]
    space: FeatureSpace
    weights: np.ndarray
    transitions: np.ndarray

    def entities(
        self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's best-scoring entities that do not overlap its ``excluded_spans``."""
        tokens = tokenize(texts)
        is_excluded = tokens.is_border.copy()
        for start, end, _ in _to_token_spans(tokens, excluded_spans):
            is_excluded[start:end] = True
        predictions = [[] for _ in texts]
        for start, end, kind in viterbi_decode(
            self.useful_spans(tokens, is_excluded), self.transitions
        ):
            text_id = np.searchsorted(tokens.origins, tokens.starts[start], "right") - 1
            char_offsets = (
                np.array([tokens.starts[start], tokens.ends[end - 1]])
                - tokens.origins[text_id]
            )
            predictions[text_id].append(Span(self.kinds[kind], *char_offsets.tolist()))
        return predictions

    def useful_spans(
        self, tokens: Tokens, is_excluded: np.ndarray
    ) -> Iterator[tuple[Entity, float]]:
        """Yield every span that could be in the best segmentation, with its score.

        Most start positions are pruned by an upper bound: the highest token-level score of any
        span starting there, plus the maximum possible span-level score.
        """
        features = self.space.of_tokens(tokens)
        thresholds = pruning_thresholds(self.transitions)
        for offset in range(0, len(is_excluded), _STARTS_AT_ONCE):
            positions = np.arange(
                offset,
                min(offset + _STARTS_AT_ONCE, len(is_excluded)) + MAX_SPAN_TOKENS - 1,
            )
            start_scores, end_scores = self.token_scores(
                features, np.minimum(positions, len(is_excluded) - 1)
            )
            upper_bounds = (
                start_scores[: 1 - MAX_SPAN_TOKENS]
                + _sliding_max(end_scores)
                + self._most_for_a_span
            )
            candidates = np.flatnonzero((upper_bounds > thresholds).any(axis=1))
            token_scores = (
                start_scores[candidates, None]
                + end_scores[candidates[:, None] + np.arange(MAX_SPAN_TOKENS)]
            )
            starts = offset + candidates
            scores = token_scores + self.summed(self.space.of_spans(tokens, starts))
            is_viable = (scores > thresholds) & _is_span_allowed(is_excluded, starts)[
                ..., None
            ]
            for (row, last_offset, kind), score in zip(
                np.argwhere(is_viable).tolist(), scores[is_viable]
            ):
                yield Entity(
                    int(starts[row]), int(starts[row]) + last_offset + 1, kind
                ), float(score)

    def token_scores(
        self, features: Features, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end scores for the token positions in ``places``.

        A span's token-level score is its first token's start score plus its last token's end score.
        """
        first, last, inside = (
            self.summed(feature_ids.take(places, axis=1)) for feature_ids in features
        )
        prefix_sums = inside.cumsum(axis=-2, dtype=np.float64)
        return first + inside - prefix_sums, last + prefix_sums

    def summed(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights of ``features`` along the first axis, for each entity kind."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    @cached_property
    def _most_for_a_span(self) -> np.ndarray:
        return sum(
            self.weights[template].max(axis=0) for template in self.space.span_templates
        )


def fit(
    texts: Sequence[str], annotations: Sequence[Sequence[Span]], epochs: int
) -> SpanModel:
    """Maximise the likelihood of the annotated segmentations with AdaGrad on batches of windows.

    Annotations are expanded to token boundaries. Any that are empty, too long or overlap an
    earlier one are ignored.
    """
    tokens = tokenize(texts)
    kinds = tuple(sorted({span.kind for spans in annotations for span in spans}))
    space = FeatureSpace.learn(tokens, _SIGHTINGS)
    weights = np.zeros((space.size, len(kinds)), np.float32)
    model = SpanModel(kinds, space, weights, np.zeros((len(kinds), len(kinds))))
    trainer = _Trainer(model, tokens, _to_token_spans(tokens, annotations))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        windows = rng.permutation(trainer.windows)
        for offset in range(0, len(windows), _WINDOWS_PER_STEP):
            trainer.step(*windows[offset : offset + _WINDOWS_PER_STEP].T)
    return model


class _Trainer:
    """Updates a model's weights in place to fit the annotated entities."""

    def __init__(
        self, model: SpanModel, tokens: Tokens, annotations: list[tuple[int, int, str]]
    ):
        self._model = model
        self._tokens = tokens
        self._features = model.space.of_tokens(tokens)
        self._squares = np.zeros_like(model.weights)
        self._transition_squares = np.zeros_like(model.transitions)
        # The length and the kind of the entity that starts at each token.
        self._lengths, self._kinds = np.zeros((2, len(tokens.starts) + 1), np.int64)
        prev_end = 0
        for start, end, kind in sorted(annotations):
            if (
                prev_end <= start < end <= start + MAX_SPAN_TOKENS
                and not tokens.is_border[start:end].any()
            ):
                self._lengths[start], self._kinds[start] = (
                    end - start,
                    model.kinds.index(kind),
                )
                prev_end = end

    @cached_property
    def windows(self) -> np.ndarray:
        """The ``[start, end)`` token range of each training window."""
        num_tokens = len(self._tokens.starts)
        starts = np.flatnonzero(self._lengths)
        splits_entity = np.zeros(num_tokens + 1, bool)
        splits_entity[ranges(starts + 1, self._lengths[starts] - 1)] = True
        boundaries = [0]
        while boundaries[-1] < num_tokens:
            lookahead = splits_entity[
                boundaries[-1] : boundaries[-1] + _WINDOW_TOKENS + 1
            ]
            boundaries.append(boundaries[-1] + np.flatnonzero(~lookahead)[-1])
        return np.array(list(pairwise(boundaries)))

    def step(self, window_starts: np.ndarray, window_ends: np.ndarray) -> None:
        """Train on one batch of windows. The gradient is expected minus observed feature counts."""
        model, tokens = self._model, self._tokens
        positions = window_starts[:, None] + np.arange(
            _WINDOW_TOKENS + MAX_SPAN_TOKENS - 1
        )
        in_window = (
            sliding_window_view(positions, MAX_SPAN_TOKENS, axis=1)
            < window_ends[:, None, None]
        )
        positions = np.minimum(positions, len(tokens.starts) - 1)
        starts = positions[:, :_WINDOW_TOKENS]
        is_valid = in_window & _is_span_allowed(tokens.is_border, starts)
        span_features = model.space.of_spans(tokens, starts)
        start_scores, end_scores = model.token_scores(self._features, positions)
        end_scores_by_length = sliding_window_view(
            end_scores, MAX_SPAN_TOKENS, axis=1
        ).swapaxes(2, 3)
        scores = (
            start_scores[:, :_WINDOW_TOKENS, None]
            + end_scores_by_length
            + model.summed(span_features)
        )
        scores[~is_valid] = LOG_ZERO
        errors, transition_errors = forward_backward(scores, model.transitions)

        rows, columns = np.nonzero((self._lengths[starts] > 0) & in_window[..., 0])
        gold_starts = starts[rows, columns]
        errors[
            rows, columns, self._lengths[gold_starts] - 1, self._kinds[gold_starts]
        ] -= 1
        gold_ends = gold_starts + self._lengths[gold_starts]
        has_adjacent = (self._lengths[gold_ends] > 0) & (gold_ends < window_ends[rows])
        gold_transitions = (
            self._kinds[gold_starts[has_adjacent]],
            self._kinds[gold_ends[has_adjacent]],
        )
        np.subtract.at(transition_errors, gold_transitions, 1)
        _adagrad_step(
            model.transitions, self._transition_squares, ..., transition_errors
        )
        self._spread(errors, starts, span_features)

    def _spread(
        self, errors: np.ndarray, starts: np.ndarray, span_features: np.ndarray
    ) -> None:
        """Sum non-negligible span errors into per-feature gradients and update the weights."""
        rows, columns, last_offsets = error_indices = np.nonzero(
            np.abs(errors).max(axis=3) > _NEGLIGIBLE
        )
        span_starts, errors, features = (
            starts[rows, columns],
            errors[error_indices],
            self._features,
        )
        per_span = [
            features.first[:, span_starts],
            features.last[:, span_starts + last_offsets],
            span_features[:, *error_indices],
        ]
        per_span = np.concatenate(per_span)
        per_token = features.inside[:, ranges(span_starts, last_offsets + 1)]
        span_ids = np.arange(len(span_starts))
        source_spans = np.r_[
            np.tile(span_ids, len(per_span)),
            np.tile(span_ids.repeat(last_offsets + 1), len(per_token)),
        ]
        feature_ids, inverse = np.unique(
            np.r_[per_span.ravel(), per_token.ravel()], return_inverse=True
        )
        gradient = np.stack(
            [
                np.bincount(inverse, kind_errors[source_spans])
                for kind_errors in errors.T
            ],
            axis=1,
        )
        _adagrad_step(self._model.weights, self._squares, feature_ids, gradient)


def _adagrad_step(
    weights: np.ndarray, squared_sums: np.ndarray, rows: object, gradient: np.ndarray
) -> None:
    squared_sums[rows] += gradient**2
    weights[rows] -= (
        _LEARNING_RATE * gradient / (_DAMPING + np.sqrt(squared_sums[rows]))
    )


def _to_token_spans(
    tokens: Tokens, spans: Sequence[Sequence[Span]]
) -> list[tuple[int, int, str]]:
    """Convert each span to the ``(start, exclusive end, kind)`` of the tokens it overlaps."""
    return [
        (
            int(np.searchsorted(tokens.ends, text_offset + start, "right")),
            int(np.searchsorted(tokens.starts, text_offset + end)),
            kind,
        )
        for text_offset, text_spans in zip(tokens.origins, spans)
        for kind, start, end in text_spans
    ]


def _is_span_allowed(is_excluded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask, by start and length, of the spans that contain no excluded token."""
    excluded_in_span = is_excluded.take(
        starts[..., None] + np.arange(MAX_SPAN_TOKENS), mode="clip"
    )
    return ~np.logical_or.accumulate(excluded_in_span, axis=-1)


def _sliding_max(values: np.ndarray) -> np.ndarray:
    """Return the maximum over each sliding window of ``MAX_SPAN_TOKENS`` rows."""
    window_size = 1
    while window_size < MAX_SPAN_TOKENS:
        step = min(window_size, MAX_SPAN_TOKENS - window_size)
        values = np.maximum(values[:-step], values[step:])
        window_size = window_size + step
    return values
