"""Product quantization to one byte per subvector, with codebooks trained by dual-tree k-means.

Components are converted to integers, so codes and errors do not depend on partitioning. The
vectors are never shuffled: kd-trees are built once per batch, each Lloyd iteration broadcasts the
codebooks to those trees, and only per-centroid sums are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, size, struct, when

from paylens.llm.arrays import pack, unpack
from paylens.llm.batches import (
    Columns,
    add_columns,
    to_binary_array,
    flatten_string_array,
    flatten_list_array,
    map_partitions,
    map_slices,
)
from paylens.llm.corpus import broadcast_if_small
from paylens.llm.dual_tree import KDTree, assign_nearest
from paylens.llm.hot_keys import HotKeys
from paylens.runtime import pin, materialize_with_metrics, unique_name

# Size of a batch of vectors, at eight bytes per component. Each batch gets one tree per subspace.
BLOCK_BYTES = 8 << 20

_MAX_CODEBOOK_SIZE = 256
_IS_VALID_EMBEDDING = (
    "coalesce(forall(embedding, x -> abs(double(x)) < double('inf')), false)"
)


@dataclass(frozen=True)
class Codebooks:
    """Centroids ``entries[subspace, index]`` for vectors of dimension ``width``.

    Each component x is quantized as floor(scale * x). Vectors are zero-padded at the end if
    ``width`` is not divisible by the number of subspaces.
    """

    entries: np.ndarray
    width: int
    scale: int

    @cached_property
    def trees(self) -> list[KDTree]:
        """One kd-tree over the centroids of each subspace."""
        return [KDTree.of_entries(codebook) for codebook in self.entries]

    def parts_of(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split non-null vectors into integer subvectors, shaped (subspace, vector, component)."""
        parts, _, sub_dim = self.entries.shape
        count = len(vectors) - vectors.null_count
        padded = np.zeros((count, parts * sub_dim))
        padded[:, : self.width] = flatten_list_array(vectors)[0].reshape(
            count, self.width
        )
        padded = np.floor(padded * self.scale)
        if 2 * np.abs(padded).max(initial=0) >= math.sqrt(2**63 / padded.shape[1]):
            raise ValueError(
                f"At a scale of {self.scale}, squared distances exceed 64 bits."
            )
        return padded.astype(np.int64).reshape(count, parts, sub_dim).swapaxes(0, 1)


def train(
    vectors_df: DataFrame,
    parts: int = 4,
    num_centroids: int = 256,
    iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a codebook for each of ``parts`` subspaces on all of ``vectors_df(vec_id, embedding)``.

    Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by
    embedding). With fewer than ``num_centroids`` vectors, the codebooks are smaller. Each iteration
    sets a centroid to the floored mean of its assigned subvectors; empty clusters are unchanged.

    Duplicate rows are all counted. Vectors are ignored if they are null, contain a null or
    non-finite component, or differ from the most common dimension. If no valid vectors remain, the
    codebooks are empty.
    """
    if not 0 < num_centroids <= _MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"A byte can tell 1 to {_MAX_CODEBOOK_SIZE} entries apart, not {num_centroids}."
        )
    valid_df = vectors_df.select("embedding", "vec_id").filter(_IS_VALID_EMBEDDING)
    width_counts_df = valid_df.groupBy(size("embedding").alias("width")).count()
    most_common = width_counts_df.orderBy(desc("count"), desc("width")).first()
    width = most_common.width if most_common else 0
    shape = parts, 0, max(math.ceil(width / parts), 1)
    codebooks = Codebooks(np.empty(shape, np.int64), width, scale)
    if most_common is None:
        return codebooks

    training_df = valid_df.filter(size("embedding") == width)
    seeds = (
        training_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(num_centroids)
        .toArrow()
    )
    codebooks = replace(codebooks, entries=codebooks.parts_of(seeds["embedding"]))
    trees_df = pin(_build_subvector_trees(training_df.select("embedding"), codebooks))
    for _ in range(iterations):
        codebooks = _update_codebooks(codebooks, trees_df)
    return codebooks


def encode(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (nearest centroid, one byte per subspace) and ``error`` (squared distance).

    Ties go to the lower index, and existing columns with those names are replaced. Rows whose
    vector is null or contains a null or non-finite component are dropped. Rows whose dimension
    does not match the codebooks get nulls. Empty input gives empty output.
    """
    codebooks_bc = vectors_df.sparkSession.sparkContext.broadcast(codebooks)

    def encode_batch(batch: pa.Array) -> Columns:
        model = codebooks_bc.value
        is_valid = np.asarray(batch.is_valid())
        if not is_valid.any():
            return pa.nulls(len(batch)), pa.nulls(len(batch))
        subvectors = model.parts_of(batch)
        codes = np.array(
            [
                assign_nearest(KDTree.build(p), t).entries()
                for p, t in zip(subvectors, model.trees)
            ]
        )
        errors = ((subvectors - _lookup_centroids(model, codes)) ** 2).sum(axis=(0, 2))
        packed = to_binary_array(
            codes.T.ravel(), np.arange(len(errors) + 1) * len(subvectors), "u1"
        )
        row_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return packed.take(row_indices), pa.array(errors).take(row_indices)

    is_encodable = (size("embedding") == codebooks.width) & lit(
        codebooks.entries.size > 0
    )
    inputs = [when(is_encodable, col("embedding"))]
    schema = "code binary, error long"
    return add_columns(
        vectors_df.filter(_IS_VALID_EMBEDDING),
        encode_batch,
        inputs,
        schema,
        BLOCK_BYTES,
    )


def decode(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``decoded``, the vector reconstructed from ``code``. Null codes give null."""
    codebooks_bc = encoded_df.sparkSession.sparkContext.broadcast(codebooks)

    def decode_batch(batch: pa.Array) -> Columns:
        model = codebooks_bc.value
        is_valid = np.asarray(batch.is_valid())
        codes = flatten_string_array(batch)[0].reshape(-1, len(model.entries)).T
        vectors = (
            np.concatenate(_lookup_centroids(model, codes), axis=1)[:, : model.width]
            / model.scale
        )
        offsets = pa.array(np.r_[0, np.cumsum(is_valid)] * model.width, pa.int32())
        return [
            pa.ListArray.from_arrays(offsets, vectors.ravel(), mask=pa.array(~is_valid))
        ]

    return add_columns(encoded_df, decode_batch, [col("code")], "decoded array<double>")


def with_group_error(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``error`` per ``group_col``. Null keys form one group."""
    key_col = unique_name("group")
    total_col = unique_name("total")
    keyed_df, metrics = materialize_with_metrics(
        encoded_df.withColumn(key_col, struct(group_col)), most="count(*)"
    )
    totals_df = keyed_df.groupBy(key_col).agg(
        F.sum("error").alias(total_col), F.count("*").alias("count")
    )
    totals_df = broadcast_if_small(totals_df)
    joined_df = HotKeys(totals_df, key_col, **metrics).join(
        keyed_df, totals_df.drop("count")
    )
    return joined_df.withColumn(output_col, col(total_col)).drop(key_col, total_col)


def _lookup_centroids(codebooks: Codebooks, codes: np.ndarray) -> np.ndarray:
    return codebooks.entries[np.arange(len(codes))[:, None], codes]


def _build_subvector_trees(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return one row per batch and subspace, holding the serialized kd-tree of its subvectors."""

    def downcast(array: np.ndarray) -> np.ndarray:
        return array.astype(np.min_scalar_type(-int(np.abs(array).max()) - 1))

    def build_trees(batch: pa.Array) -> Columns:
        subvectors = codebooks.parts_of(batch)
        return [
            pack(map(downcast, KDTree.build(points))) for points in subvectors
        ], np.arange(len(subvectors))

    return map_slices(vectors_df, build_trees, "tree binary, part int", BLOCK_BYTES)


def _update_codebooks(codebooks: Codebooks, trees_df: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. Data collected to the driver is bounded by the codebook size."""
    codebooks_bc = trees_df.sparkSession.sparkContext.broadcast(codebooks)
    parts, num_centroids, sub_dim = codebooks.entries.shape
    shape = parts, num_centroids, sub_dim + 1

    def sum_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        totals = np.zeros(shape, np.int64)
        for packed_trees, part_ids in batches:
            for arrays, part in zip(
                map(unpack, packed_trees.to_pylist()), part_ids.to_pylist()
            ):
                tree = KDTree(*(array.astype(np.int64) for array in arrays))
                totals[part] += assign_nearest(
                    tree, codebooks_bc.value.trees[part]
                ).totals(num_centroids)
        flat_indices = np.flatnonzero(totals)
        yield flat_indices, totals.ravel()[flat_indices]

    partial_sums_df = map_partitions(trees_df, sum_partition, "cell int, total long")
    flat_indices, sums = partial_sums_df.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros(shape, np.int64)
    totals.flat[np.asarray(flat_indices)] = np.asarray(sums)
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = sums // np.maximum(counts, 1)
    return replace(codebooks, entries=np.where(counts > 0, means, codebooks.entries))
