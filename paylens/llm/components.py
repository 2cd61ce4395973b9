"""Connected components of an edge list, computed using only joins."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from paylens.llm.hot_keys import HotKeys
from paylens.runtime import pin, scratch_folder
from paylens.sources.tables import write_and_reread

# Target edges per output file in each iteration. Smaller graphs use one file per core.
_EDGES_PER_FILE = 250_000


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to a smaller node by edges ``(a, b)``.

    The component id is the smallest reachable node. Each iteration hooks all of a node's smaller
    neighbours to the smallest of them and then shortcuts to the grandparent (pointer jumping),
    halving long chains. Neighbours are only aggregated to their minimum, never collected. Each
    iteration is written to shared storage to truncate lineage and give the planner accurate sizes.
    """
    with scratch_folder(input_edges.sparkSession, "components") as folder:
        oriented_edges = input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS lower"
        )
        input_metrics = Observation()
        edges = write_and_reread(
            oriented_edges.observe(input_metrics, expr("count(*) AS n")),
            f"{folder}/links",
        )
        num_cores = input_edges.sparkSession.sparkContext.defaultParallelism
        num_files = max(num_cores, math.ceil(input_metrics.get["n"] / _EDGES_PER_FILE))
        for iteration in count():
            edge_metrics, change_metrics = Observation(), Observation()
            min_neighbours = edges.groupBy("node").agg(
                expr("min(lower) parent"), expr("count(*) count")
            )
            min_neighbours = min_neighbours.observe(
                edge_metrics, expr("sum(count) AS n")
            )
            parents = write_and_reread(
                min_neighbours.coalesce(num_files), f"{folder}/parents_{iteration}"
            )
            updated_edges = _hook_and_shortcut(edges, parents, edge_metrics.get["n"])
            updated_edges = updated_edges.observe(
                change_metrics, expr("count_if(moved) AS n")
            )
            edges = write_and_reread(
                updated_edges.coalesce(num_files), f"{folder}/edges_{iteration}"
            ).drop("moved")
            if not change_metrics.get["n"]:
                return pin(parents.selectExpr("node", "parent AS component"))


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``, defaulting to the node's own id."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _hook_and_shortcut(
    edges: DataFrame, parents: DataFrame, edge_count: int | None
) -> DataFrame:
    parent_counts = parents.groupBy("parent").agg(F.sum("count").alias("count"))
    hot_nodes = HotKeys(parents, "node", most=edge_count)
    hot_parents = HotKeys(parent_counts, "parent", most=edge_count)
    parents = parents.drop("count")
    hooked_edges = hot_nodes.join(edges, parents).selectExpr(
        "if(lower = parent, node, lower) AS node", "parent", "lower != parent AS hooked"
    )
    with_grandparents = hot_parents.join(
        hooked_edges, parents.toDF("parent", "grandparent"), "left"
    )
    return with_grandparents.groupBy(
        "node", coalesce("grandparent", "parent").alias("lower")
    ).agg(expr("any(hooked OR grandparent IS NOT NULL) AS moved"))
