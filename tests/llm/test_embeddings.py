"""Test embedding deduplication and HNSW recall against brute-force cosine similarity."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from paylens.llm import embeddings
from paylens.llm.hnsw import Graph
from paylens.llm.shard_links import INITIAL_EF_SEARCH, RangeSearch, normalize_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_near_duplicates(
    rng: np.random.Generator, vectors: np.ndarray, noise: float
) -> np.ndarray:
    return normalize_rows(
        vectors + noise * normalize_rows(rng.normal(size=vectors.shape))
    )


@pytest.mark.parametrize(
    "settings", [{}, {"min_recall": 1.0}, {"min_recall": 1.0, "shard_vectors": 300}]
)
def test_neighbour_counts_and_components_match_brute_force(spark, settings):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(600, 24)))
    batches = [
        base,
        make_near_duplicates(rng, base[:150], 0.38),
        make_near_duplicates(rng, base[[0] * 300], 0.1),
    ]
    vectors = np.vstack(
        [*batches, make_near_duplicates(rng, batches[1], 0.3), base[[1] * 60]]
    )
    labels = rng.random(len(vectors)) < 0.1
    ids = rng.permutation(len(vectors)).tolist()
    rows = zip(ids, (3 * vectors).tolist(), labels.astype(int).tolist())

    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = embeddings.near_duplicates(vectors_df, **settings)

    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (i, n - 1, component_ids[i], i == component_ids[i])
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert_same_rows(result_df.drop("beam", "recall"), expected)


def test_invalid_or_incomparable_vectors_have_no_matches(spark, cluster_like):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows] + [
        (None, 0, None, True)
    ]
    rows += [(None, [1.0, 0.0], 1), (5, [1e300, 0.0], 1), *[(6, [1e-300, 0.0], 1)] * 2]

    result_df = embeddings.near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )

    expected_duplicates = [(5, 2, 5, True), (6, 2, 5, False), (6, 2, 5, False)]
    assert_same_rows(
        result_df.drop("beam", "recall"), expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ef_search_increases_on_sparse_graph_until_recall_target_is_met():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(4000, 64)))
    queries = make_near_duplicates(rng, vectors[-1000:], 0.3)
    graph = Graph.build(vectors)
    sparse_graph = Graph(vectors, [layer[:, :8] for layer in graph.layers])
    assert [len(layer) for layer in graph.layers] == [15, 250, 4000]

    ef_values = []
    for search in (
        RangeSearch(index, vectors, 0.93) for index in (graph, sparse_graph)
    ):
        result = search.link(queries, np.ones(5000, np.int64), 0.99)
        assert result.recall >= 0.99 and result.counts[4000:].mean() >= 0.97
        ef_values.append(result.beam)
    assert ef_values[0] <= 4 * INITIAL_EF_SEARCH < ef_values[1]


@pytest.mark.parametrize("only_answer", [3, 290])
def test_pair_found_in_only_one_direction_is_counted_once(only_answer):
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(301, 64)))
    vectors[290] = vectors[3]
    graph = SimpleNamespace(
        search=lambda queries, beam: np.full((len(queries), 1), only_answer)
    )

    result = RangeSearch(graph, vectors, 0.93).link(vectors, np.ones(602, np.int64), 0)

    assert (
        np.flatnonzero(result.counts).tolist() == [3, 301 + 290]
        and result.roots[290] == 3
    )
