"""A binary random forest classifier, trained on the cluster and small enough to broadcast."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from paylens.llm.arrays import pack, unpack
from paylens.llm.batches import Columns, map_slices


class Tree(NamedTuple):
    """A decision tree. Node i sends values <= its threshold to ``lefts[i]``, others to ``lefts[i] + 1``."""

    features: np.ndarray
    thresholds: np.ndarray  # Infinite for leaves, which point to themselves
    lefts: np.ndarray
    shares: np.ndarray  # Fraction of the node's samples in class 1

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the class 1 probability of the leaf that each sample reaches."""
        nodes = np.zeros(len(samples), np.int64)
        row_idx = np.arange(len(samples))
        while (self.lefts[nodes] != nodes).any():
            nodes = self.lefts[nodes] + (
                samples[row_idx, self.features[nodes]] > self.thresholds[nodes]
            )
        return self.shares[nodes]


class Forest(NamedTuple):
    """An ensemble of decision trees, each trained on a bootstrap sample."""

    trees: list[Tree]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's class 1 probability, averaged over all trees."""
        return sum(tree.probabilities(samples) for tree in self.trees) / len(self.trees)


def train_forest(
    spark: SparkSession,
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
) -> Forest:
    """Train the trees in parallel on a sample matrix of bounded size. The result is deterministic."""
    training_data = spark.sparkContext.broadcast((samples, labels))

    def train_batch(seeds: pa.Array) -> Columns:
        return [
            [
                pack(train_tree(*training_data.value, seed, max_depth))
                for seed in seeds.to_pylist()
            ]
        ]

    serialized_trees = map_slices(
        spark.range(num_trees), train_batch, "tree binary"
    ).collect()
    return Forest([Tree(*unpack(row.tree)) for row in serialized_trees])


def train_tree(
    samples: np.ndarray, labels: np.ndarray, seed: int, max_depth: int
) -> Tree:
    """Train a tree using Gini impurity, considering about sqrt(n_features) random features per node."""
    rng = np.random.default_rng(seed)
    nodes = []
    queue = [(rng.integers(len(samples), size=len(samples)), 0)]
    for node_id, (row_idx, depth) in enumerate(queue):
        positive_rate = labels[row_idx].mean()
        nonconstant_features = np.flatnonzero(np.ptp(samples[row_idx], axis=0))
        if (
            depth == max_depth
            or positive_rate in (0, 1)
            or not len(nonconstant_features)
        ):
            nodes.append((0, math.inf, node_id, positive_rate))
            continue
        feature_subset = rng.permutation(nonconstant_features)[
            : math.isqrt(samples.shape[1]) + 1
        ]
        column, threshold = _find_best_split(
            samples[np.ix_(row_idx, feature_subset)], labels[row_idx]
        )
        nodes.append((feature_subset[column], threshold, len(queue), positive_rate))
        right_mask = samples[row_idx, feature_subset[column]] > threshold
        queue += [(row_idx[~right_mask], depth + 1), (row_idx[right_mask], depth + 1)]
    return Tree(*map(np.array, zip(*nodes)))


def _find_best_split(samples: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    order = np.argsort(samples, axis=0)
    values = np.take_along_axis(samples, order, axis=0)
    left_positives = np.cumsum(labels[order], axis=0)[:-1]
    n_left = np.arange(1, len(samples))[:, None]
    purity = left_positives**2 / n_left + (labels.sum() - left_positives) ** 2 / (
        len(samples) - n_left
    )
    purity[values[1:] == values[:-1]] = -1
    split_idx, column = np.unravel_index(np.argmax(purity), purity.shape)
    low, high = values[split_idx : split_idx + 2, column]
    return column, min((low + high) / 2, np.nextafter(high, low))
