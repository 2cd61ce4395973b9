"""Test connected components against a pure-Python label propagation reference."""

import random
from itertools import pairwise

from paylens.llm.components import find_connected_components
from tests.llm.corpora import reference_connected_components


def test_labels_chains_stars_and_random_graphs_with_min_node_id(spark):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(100), 100)), *pairwise(range(100, 160))]
    edges += [(999, leaf) for leaf in range(200, 300)] + [(-5, 250), (7, 7)]
    edges += [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    ] * 2

    result_df = find_connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    )

    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_connected_components(spark.createDataFrame([], "a long, b long")).count()
        == 0
    )
