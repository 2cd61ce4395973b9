"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over span-level scores.

A token sequence is split into segments. Each is either a single outside (non-entity) token, which
scores 0, or a typed entity of bounded length. The score of a segmentation is the sum of its entity
scores, plus a transition weight for each pair of adjacent entities.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# The score of a span that cannot be an entity.
LOG_ZERO = -1e4


class Entity(NamedTuple):
    """The token span ``[start, end)`` with entity type index ``kind``."""

    start: int
    end: int
    kind: int


class _Path(NamedTuple):
    score: float
    last: Entity | None = None
    before: _Path | None = None


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal probability of each span and the expected count of each transition.

    ``scores[text, start, length - 1, kind]`` covers a batch of texts padded to the same length.
    The forward and backward passes sum over all segmentations in log space.
    """
    batch_size, seq_len, max_span_len, kind_count = scores.shape
    # State 0 follows an outside token; state k + 1 follows an entity of kind k.
    state_transitions = np.vstack([np.zeros(kind_count), transitions])
    forward = np.full((batch_size, seq_len + max_span_len + 1, kind_count + 1), -np.inf)
    forward[:, 0, 0] = 0
    prefix_scores = np.empty((batch_size, seq_len, kind_count))
    for pos in range(seq_len):
        prefix_scores[:, pos] = _logsumexp(
            forward[:, pos, :, None] + state_transitions, axis=1
        )
        starts = np.arange(max(0, pos + 1 - max_span_len), pos + 1)
        forward[:, pos + 1, 0] = _logsumexp(forward[:, pos], axis=1)
        end_scores = prefix_scores[:, starts] + scores[:, starts, pos - starts]
        forward[:, pos + 1, 1:] = _logsumexp(end_scores, axis=1)

    backward = np.full_like(forward, -np.inf)
    backward[:, seq_len] = 0
    span_suffix_scores = np.empty_like(scores)
    suffix_scores = np.empty_like(prefix_scores)
    for pos in reversed(range(seq_len)):
        span_suffix_scores[:, pos] = (
            scores[:, pos] + backward[:, pos + 1 : pos + 1 + max_span_len, 1:]
        )
        suffix_scores[:, pos] = _logsumexp(span_suffix_scores[:, pos], axis=1)
        entity_scores = _logsumexp(
            state_transitions + suffix_scores[:, pos, None], axis=2
        )
        backward[:, pos] = np.logaddexp(entity_scores, backward[:, pos + 1, :1])

    log_partition = backward[:, 0, 0, None, None, None]
    transition_log_probs = (
        forward[:, :seq_len, 1:, None]
        + transitions
        + suffix_scores[:, :, None]
        - log_partition
    )
    return np.exp(
        prefix_scores[:, :, None] + span_suffix_scores - log_partition
    ), np.exp(transition_log_probs).sum(axis=(0, 1))


def pruning_thresholds(transitions: np.ndarray) -> np.ndarray:
    """Return the score at or below which a span can be pruned, for each entity kind.

    Such a span never outscores outside tokens, regardless of the adjacent entities.
    """
    positive_weights = np.maximum(transitions, 0)
    return -positive_weights.max(axis=0) - positive_weights.max(axis=1)


def viterbi_decode(
    spans: Iterable[tuple[Entity, float]], transitions: np.ndarray
) -> list[Entity]:
    """Return the entities of the highest-scoring segmentation, in order.

    Boundaries and types are decoded jointly. Spans scoring at or below ``pruning_thresholds`` may
    be omitted, and the decoder only visits positions where a remaining span starts or ends.
    """
    spans_by_start = defaultdict(list)
    paths_by_end = defaultdict(dict)
    for entity, score in spans:
        spans_by_start[entity.start].append((entity, score))
        spans_by_start.setdefault(entity.end, [])
    outside_path = best_path = _Path(0.0)
    for pos in sorted(spans_by_start):
        outside_path, incoming_paths = best_path, paths_by_end.pop(pos, {})
        for entity, score in spans_by_start[pos]:
            candidates = [(outside_path.score, outside_path)]
            candidates += [
                (p.score + transitions[kind, entity.kind], p)
                for kind, p in incoming_paths.items()
            ]
            prefix_score, predecessor = max(
                candidates, key=lambda candidate: candidate[0]
            )
            existing_path = paths_by_end[entity.end].get(entity.kind)
            if existing_path is None or prefix_score + score > existing_path.score:
                paths_by_end[entity.end][entity.kind] = _Path(
                    prefix_score + score, entity, predecessor
                )
        best_path = max(
            [outside_path, *incoming_paths.values()], key=lambda path: path.score
        )
    entities = []
    while best_path.last:
        entities.append(best_path.last)
        best_path = best_path.before
    return entities[::-1]


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    max_value = log_values.max(axis=axis, keepdims=True)
    return np.log(np.exp(log_values - max_value).sum(axis=axis)) + max_value.squeeze(
        axis
    )
