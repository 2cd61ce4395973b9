"""Test dual-tree Lloyd's k-means against comparing every subvector with every centroid."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import queries, vector_codes
from paylens.llm.corpus import read
from paylens.llm.dual_tree import KDTree, assign_nearest
from tests.comparison import as_tuples, assert_same_rows
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def brute_force(rows) -> list[tuple]:
    non_null_rows = [row for row in rows if row[1] and None not in row[1]]
    valid_rows = [row for row in non_null_rows if all(map(math.isfinite, row[1]))]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    fixed_point = np.floor(
        np.array([row[1] for row in valid_rows], np.float32).astype(float) * 1024
    )
    codes, errors, codebook_values = [], 0, []
    for points in np.hsplit(fixed_point.astype(np.int64), 4):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    points[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codes.append(squared_distances(points, centroids).argmin(axis=1))
        errors += squared_distances(points, centroids).min(axis=1)
        codebook_values += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, np.transpose(codes).tolist(), errors)
    ]


def run_compression(spark, tmp_path, rows):
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    vectors.selectExpr("*", "0 code", "0 error").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    return queries.compressed_embeddings(spark, str(tmp_path))


@given(
    st.integers(1, 300),
    st.integers(1, 40),
    st.integers(1, 5),
    st.sampled_from([2, 9, 10**6]),
)
@settings(deadline=None)
def test_assigns_nearest_centroid_with_lowest_index_on_ties(
    num_points, num_centroids, dim, bound
):
    rng = np.random.default_rng(num_points)
    points, codebook = (
        rng.integers(-bound, bound, (n, dim)) for n in (num_points, num_centroids)
    )

    actual = assign_nearest(
        KDTree.build(points, leaf_points=4), KDTree.of_entries(codebook)
    )

    nearest = squared_distances(points, codebook).argmin(axis=1)
    membership = nearest == np.arange(num_centroids)[:, None]
    assert (actual.entries() == nearest).all()
    assert (
        actual.totals(num_centroids)
        == membership @ np.c_[points, np.ones(num_points, int)]
    ).all()


def test_clustered_points_are_mostly_assigned_at_node_level():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-1000, 1000, (16, 8))
    points = codebook[rng.integers(16, size=20_000)] + rng.integers(
        -20, 20, (20_000, 8)
    )
    actual = assign_nearest(KDTree.build(points), KDTree.of_entries(codebook))
    assert (
        len(actual.places) < len(points) / 10
        and actual.tree.sizes[actual.nodes].max() > 500
    )


def test_sample_vectors_match_brute_force(spark, sample):
    expected = brute_force(as_tuples(read(spark, sample, "embeddings")))
    assert_same_rows(queries.compressed_embeddings(spark, sample), expected)


@pytest.mark.parametrize("count", [3, 700])
def test_edge_case_rows_ties_and_duplicates_match_brute_force(
    spark, tmp_path, cluster_like, count
):
    coarse_vectors = np.random.default_rng(1).integers(-9, 9, (count, 8)) / 1500
    rows = [
        (n * 7 % 1000, vector, n % 3 or None)
        for n, vector in enumerate(coarse_vectors.tolist())
    ]
    invalid_vectors = [
        None,
        *([0.5] * 7 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        *((-1, vector, 1) for vector in invalid_vectors),
        *rows[:2],
        (None, [0.0] * 8, None),
    ]
    assert_same_rows(run_compression(spark, tmp_path, rows), brute_force(rows))


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_input_without_valid_vectors_returns_no_codes(spark, tmp_path, rows):
    assert run_compression(spark, tmp_path, rows).collect() == []


def test_codes_decode_to_centroids_and_dimension_mismatch_returns_null(spark):
    rows = [
        (1, [0.5, -0.25, 1.0], 0),
        (2, [1.0], 0),
        (3, [2.0, 0.0, -3.0], 0),
        (4, [], 0),
    ]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1)
    codebooks = vector_codes.train(vectors, parts=2)

    decoded = vector_codes.decode(vector_codes.encode(vectors, codebooks), codebooks)

    expected = [(0, rows[0][1]), (None, None), (0, rows[2][1]), (None, None)]
    assert as_tuples(decoded.select("error", "decoded")) == expected


def test_train_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="exceed 64 bits"):
        vector_codes.train(spark.createDataFrame([(1, [1e9] * 4, 0)], VECTOR_SCHEMA))
