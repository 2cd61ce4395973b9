"""Score document quality by k-nearest-neighbour voting in a latent semantic space.

Features are counts of hashed words and hashed word shapes. A shape encodes how a word begins and
ends and whether it repeats the previous word, which separates all-caps text, symbol noise and
keyword stuffing from prose in any language. Subspace iteration over the labelled sample finds the
leading singular vectors of the TF-IDF matrix. The sample's embeddings are broadcast, and every
document is compared with all of them, one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paylens.llm.arrays import offsets_to_row_indices, pack, mark_run_starts, unpack
from paylens.llm.batches import (
    Columns,
    add_columns,
    flatten_list_array,
    map_partitions,
    map_slices,
)
from paylens.llm.corpus import sanitize_text
from paylens.llm.training import sample_labelled_documents
from paylens.llm.words import combine_hashes, split_words

THRESHOLD = 0.5
MAX_EXAMPLES = 8000

_WORD_BUCKETS, _FORM_BUCKETS = 1024, 1024
_BUCKETS = _WORD_BUCKETS + _FORM_BUCKETS
_POWER_STEPS, _SPARE_DIRECTIONS = 2, 16
# Maximum number of tasks that aggregate the sample. Each returns one small matrix.
_FITTING_TASKS = 16
_BLOCK_CELLS = 1 << 19
# Cosine similarities within this tolerance are tied, regardless of summation order.
_TIE = 1e-9


def _char_class(byte: int) -> int:
    """Map letters and digits to their character class, leaving ASCII punctuation unchanged."""
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_KINDS = np.array([_char_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class LatentSpace:
    """Inverse document frequencies and an orthonormal basis for projecting TF-IDF rows."""

    rarity: np.ndarray
    directions: np.ndarray

    def weighted(self, texts: pa.Array) -> np.ndarray:
        """Return sublinear TF-IDF rows, with word and shape features L2-normalized separately."""
        tfidf = np.sqrt(_count_terms(texts)) * self.rarity
        return np.hstack(
            [
                _normalize_rows(tfidf[:, :_WORD_BUCKETS]),
                _normalize_rows(tfidf[:, _WORD_BUCKETS:]),
            ]
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return unit-length embeddings, or a zero vector for a text with no words."""
        return _normalize_rows(self.weighted(texts) @ self.directions)

    def stretched(self, texts: pa.Array) -> np.ndarray:
        """Multiply this batch's contribution to the Gram matrix by the basis."""
        tfidf = self.weighted(texts)
        return tfidf.T @ (tfidf @ self.directions)


@dataclass(frozen=True)
class QualityModel:
    """A latent space, labelled embeddings, and the prior score for texts with no similar example."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def votes(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's nearest neighbours, including ties."""
        scores = np.full(len(texts), self.prior)
        if not len(self.labels):
            return scores
        queries = self.space.embed(texts)
        k = min(neighbours, len(self.labels))
        block_size = max(1, _BLOCK_CELLS // len(self.labels))
        for start in range(0, len(texts), block_size):
            similarities = queries[start : start + block_size] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            neighbour_indices = np.flatnonzero(
                similarities > np.maximum(kth_similarity - _TIE, _TIE)
            )
            rows, columns = np.divmod(neighbour_indices, len(self.labels))
            weights = similarities[rows, columns]
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[columns], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    dimensions: int = 48,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the latent space to at most ``max_examples`` labelled documents and embed them.

    The embeddings hold at most ``max_examples * dimensions`` values. Features come from text only.
    See ``sample_labelled_documents`` for how null and duplicate labels are handled.
    """
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    space = _fit_latent_space(
        sample.rows.select("text").coalesce(_FITTING_TASKS), sample.size, dimensions
    )

    def embed_batch(
        texts: pa.Array, batch_labels: pa.Array, doc_ids: pa.Array
    ) -> Columns:
        return list(space.embed(texts)), batch_labels, doc_ids

    schema = "vector array<double>, label int, doc_id long"
    examples = map_slices(sample.rows, embed_batch, schema).toArrow().sort_by("doc_id")
    vectors = flatten_list_array(examples["vector"])[0].reshape(sample.size, dimensions)
    return QualityModel(
        space, vectors, np.asarray(examples["label"], float), sample.prior
    )


def score(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 7,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Texts are read in full. Null or empty text scores the prior (the smoothed positive rate), as does
    all text if there were no training examples. Identical texts score the same, and identical
    examples with conflicting labels all vote. Existing columns with those two names are replaced,
    empty input gives empty output, and no shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return [broadcast_model.value.votes(texts, neighbours).round(9)]

    scored = add_columns(docs, score_batch, [sanitize_text()], "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit_latent_space(texts: DataFrame, size: int, dimensions: int) -> LatentSpace:
    doc_freq = _sum_over_texts(
        texts, lambda batch: np.count_nonzero(_count_terms(batch), axis=0), _BUCKETS
    )
    idf = 1 + np.log((1 + size) / (1 + doc_freq))
    basis = np.random.default_rng(0).normal(
        size=(_BUCKETS, dimensions + _SPARE_DIRECTIONS)
    )
    for _ in range(_POWER_STEPS):
        product = _sum_over_texts(texts, LatentSpace(idf, basis).stretched, basis.shape)
        basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
        # The rank of a small sample can be lower than the requested number of dimensions.
        basis *= singular_values > _TIE * singular_values[0]
    return LatentSpace(idf, basis[:, :dimensions].copy())


def _sum_over_texts(
    texts: DataFrame,
    batch_fn: Callable[[pa.Array], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    def sum_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        yield [[pack([sum((batch_fn(*batch) for batch in batches), np.zeros(shape))])]]

    partial_sums = map_partitions(texts, sum_partition, "total binary").collect()
    return sum((unpack(row.total)[0] for row in partial_sums), np.zeros(shape))


def _count_terms(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with hashed word counts followed by hashed word shape counts."""
    words = split_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    is_repeat = (~mark_run_starts(words.hashes, row_indices)).astype(np.uint64)
    penultimate_pos = np.maximum(words.ends - 2, words.starts)
    first, penultimate, last = _KINDS[
        words.data[np.stack([words.starts, penultimate_pos, words.ends - 1])]
    ]
    shape_hashes = combine_hashes(
        first << np.uint64(16) | penultimate << np.uint64(8) | last, is_repeat
    )
    flat_indices = [
        row_indices * _BUCKETS + (words.hashes.view(np.int64) & (_WORD_BUCKETS - 1)),
        row_indices * _BUCKETS
        + (shape_hashes.view(np.int64) & (_FORM_BUCKETS - 1))
        + _WORD_BUCKETS,
    ]
    counts = np.bincount(np.concatenate(flat_indices), minlength=len(texts) * _BUCKETS)
    return counts.reshape(len(texts), _BUCKETS)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows / np.where(norms > _TIE, norms, np.inf)
