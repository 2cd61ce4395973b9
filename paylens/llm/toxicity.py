"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features are hashed to 64 bits to avoid hash collisions in long documents; the L1 penalty keeps the
model small. Spark counts every feature over the whole labelled sample. Training uses all features
that occur in at least two toxic examples and whose frequency differs between the two classes.

Word stems are also features, so the model generalises to forms of an insult that are missing from
the sample. Harmless words can share a stem by chance, so a stem only counts in a text where it is
frequent relative to the text's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paylens.llm.arrays import distinct, find, offsets_to_row_indices, mark_run_starts
from paylens.llm.batches import (
    Columns,
    add_columns,
    to_list_array,
    map_partitions,
    map_slices,
    release_unused_memory,
)
from paylens.llm.corpus import sanitize_text
from paylens.llm.training import TrainingSample, sample_labelled_documents
from paylens.llm.words import combine_hashes, split_terms, hash_stems

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

# Distances between the words of a pair feature: bigrams, and skip-grams over one or two words.
_DISTANCES = (1, 2, 3)
# A stem is a byte prefix of a word. It counts if it occurs at least once per _WORDS_PER_STEM words.
_STEM_BYTES = range(4, 9)
_WORDS_PER_STEM = 100
_FILTER_BITS = 20


class FeatureOccurrences(NamedTuple):
    """All occurrences of one feature type in a batch of texts."""

    hashes: np.ndarray
    owners: np.ndarray  # text index of each occurrence
    needed: (
        np.ndarray
    )  # per text, the minimum occurrences for a feature to count as present


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) optimiser with proximal steps (McMahan et al., 2013).

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A
    weight is exactly 0 while the magnitude of its adjusted gradient sum is at most ``l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 4

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Return the fitted weights of ``num_features`` binary features, followed by the intercept.

        Each example lists its active feature ids. Features are scaled by how much their frequency
        differs between the classes, so a few examples are enough to identify discriminative words.
        """
        counts = np.zeros((2, num_features), np.int64)
        for example, label in zip(examples, labels):
            counts[label, example] += 1
        scales = np.append(
            _score_relevance(counts, np.bincount(labels, minlength=2)), 1.0
        )
        penalties = np.append(np.full(num_features, self.l1), 0.0)
        sums = np.zeros(num_features + 1)
        squared_sums = np.zeros(num_features + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example in rng.permutation(len(examples)):
                feature_ids = np.append(examples[example], num_features)
                old_squared = squared_sums[feature_ids]
                weights = self._weights(
                    sums[feature_ids], old_squared, penalties[feature_ids]
                )
                gradients = (
                    _sigmoid(weights @ scales[feature_ids]) - labels[example]
                ) * scales[feature_ids]
                squared_sums[feature_ids] = new_squared = old_squared + gradients**2
                sums[feature_ids] += (
                    gradients
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.alpha
                    * weights
                )
        return self._weights(sums, squared_sums, penalties) * scales

    def _weights(
        self, sums: np.ndarray, squared_sums: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.copysign(np.maximum(np.abs(sums) - l1, 0), -sums)
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


@dataclass
class FeatureSet:
    """A vocabulary of sorted feature hashes to match texts against."""

    hashes: np.ndarray

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct features as flat indices into ``hashes``, plus offsets."""
        pair_keys, stride = [], len(self.hashes) + 1
        for features, text_ids, min_counts in _features(texts):
            candidates = np.flatnonzero(self._filter[_filter_slots(features)])
            found, feature_ids = find(self.hashes, features[candidates])
            unique_keys, counts = np.unique(
                text_ids[candidates[found]] * stride + feature_ids, return_counts=True
            )
            pair_keys.append(unique_keys[counts >= min_counts[unique_keys // stride]])
        text_ids, feature_ids = np.divmod(distinct(np.concatenate(pair_keys)), stride)
        return feature_ids, np.searchsorted(text_ids, np.arange(len(texts) + 1))

    @cached_property
    def _filter(self) -> np.ndarray:
        """A single-hash Bloom filter that rejects most unknown hashes without a search."""
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[_filter_slots(self.hashes)] = True
        return bitmap


@dataclass
class ToxicityModel:
    """A sparse logistic regression model: nonzero weights, their features and the intercept."""

    features: FeatureSet
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_ids, offsets = self.features.matches(texts)
        weight_sums = np.bincount(
            offsets_to_row_indices(offsets), self.weights[feature_ids], len(texts)
        )
        return _sigmoid(self.intercept + weight_sums)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents. No other size limit is applied.

    Features come from the text only. See ``sample_labelled_documents`` for how null and duplicate
    labels are handled. If there are no examples, the model scores every text as 0.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_examples)
    if not sample.size:
        return ToxicityModel(FeatureSet(np.empty(0, np.uint64)), np.empty(0), -math.inf)
    model = _fit_model(
        sample,
        _select_relevant_features(
            sample, _find_frequent_features(sample.rows.filter("label = 1"))
        ),
        optimizer,
    )
    release_unused_memory()
    return model


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Texts are not truncated, and identical texts get the same score. Null or empty texts are scored
    on the intercept alone. Existing columns with these names are replaced. Empty input produces
    empty output, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = add_columns(
        docs,
        lambda texts: [broadcast_model.value.probabilities(texts)],
        [sanitize_text()],
        "score double",
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _features(texts: pa.Array) -> Iterator[FeatureOccurrences]:
    """Yield unigrams, then word pairs at each distance, then stems of each length."""
    words = split_terms(texts)
    text_ids = offsets_to_row_indices(words.offsets)
    min_counts = np.ones(len(texts))
    yield FeatureOccurrences(words.hashes, text_ids, min_counts)
    for distance in _DISTANCES:
        pairs = combine_hashes(
            words.hashes[:-distance] + np.uint64(distance), words.hashes[distance:]
        )
        in_same_text = text_ids[:-distance] == text_ids[distance:]
        yield FeatureOccurrences(
            pairs[in_same_text], text_ids[distance:][in_same_text], min_counts
        )
    for stem_bytes in _STEM_BYTES:
        stems, stemmed = hash_stems(words, stem_bytes)
        yield FeatureOccurrences(
            stems, text_ids[stemmed], np.diff(words.offsets) / _WORDS_PER_STEM
        )


def _find_frequent_features(examples_df: DataFrame) -> FeatureSet:
    """Return the features that occur in at least two examples, counted across all partitions."""
    counts_df = map_slices(
        examples_df.select("text"),
        _count_document_frequencies,
        "hash long, holders int",
    )
    frequent_df = (
        counts_df.groupBy("hash")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    return FeatureSet(
        np.sort(np.asarray(frequent_df.select("hash").toArrow()[0]).view(np.uint64))
    )


def _count_document_frequencies(texts: pa.Array) -> Columns:
    """Return the distinct feature hashes in a batch of texts and their document frequencies."""
    doc_features = []
    for features, text_ids, min_counts in _features(texts):
        order = np.argsort(features, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(features[order], text_ids[order]))
        meets_min_count = (
            np.diff(run_starts, append=len(order))
            >= min_counts[text_ids[order[run_starts]]]
        )
        doc_features.append(features[order[run_starts[meets_min_count]]])
    return np.unique(np.concatenate(doc_features).view(np.int64), return_counts=True)


def _select_relevant_features(
    sample: TrainingSample, features: FeatureSet
) -> FeatureSet:
    """Select features with positive relevance. Training would leave all other weights at 0."""
    broadcast_features = sample.rows.sparkSession.sparkContext.broadcast(features)
    num_features = len(features.hashes)

    def count_by_label(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        counts = np.zeros((2, num_features), np.int64)
        for texts, labels in batches:
            feature_ids, offsets = broadcast_features.value.matches(texts)
            np.add.at(counts, (np.repeat(labels, np.diff(offsets)), feature_ids), 1)
        observed_ids = np.flatnonzero(counts.any(axis=0))
        yield observed_ids, *counts[:, observed_ids]

    schema = "place int, clean long, toxic long"
    grouped_counts = map_partitions(
        sample.rows.select("text", "label"), count_by_label, schema
    ).groupBy("place")
    feature_ids, *counts = map(
        np.asarray, grouped_counts.sum("clean", "toxic").toArrow().columns
    )
    class_sizes = np.array([sample.size - sample.positives, sample.positives])
    return FeatureSet(
        np.sort(
            features.hashes[
                feature_ids[_score_relevance(np.stack(counts), class_sizes) > 0]
            ]
        )
    )


def _fit_model(
    sample: TrainingSample, features: FeatureSet, optimizer: Ftrl
) -> ToxicityModel:
    """Collect each example's feature ids and fit on the driver, since FTRL is sequential."""
    broadcast_features = sample.rows.sparkSession.sparkContext.broadcast(features)

    def encode_examples(
        texts: pa.Array, labels: pa.Array, doc_ids: pa.Array
    ) -> Columns:
        return to_list_array(*broadcast_features.value.matches(texts)), labels, doc_ids

    table = map_slices(
        sample.rows, encode_examples, "places array<int>, label int, doc_id long"
    ).toArrow()
    order = np.argsort(np.asarray(table["doc_id"]))
    examples = [table["places"][row].values.to_numpy() for row in order]
    weights = optimizer.fit(
        examples, np.asarray(table["label"])[order], len(features.hashes)
    )
    nonzero_ids = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        FeatureSet(features.hashes[nonzero_ids]),
        weights[nonzero_ids],
        float(weights[-1]),
    )


def _score_relevance(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each feature's absolute log frequency ratio minus its standard error, floored at 0.

    The ratio compares the two classes. Frequencies are relative to ``class_sizes``, so a feature's
    score does not depend on any other feature.
    """
    totals = class_sizes[:, None] + 1
    smoothed = counts + 2 * totals / totals.sum()
    log_clean, log_toxic = np.log(smoothed / totals)
    return np.maximum(
        np.abs(log_toxic - log_clean) - np.sqrt((1 / smoothed).sum(axis=0)), 0
    )


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << _FILTER_BITS) - 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
