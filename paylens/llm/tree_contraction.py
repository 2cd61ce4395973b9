"""Compute subtree sums over a forest by parallel tree contraction (Miller and Reif, 1985).

Each round *rakes* all leaves into their parents and then *compresses* chains by splicing out about
a third of the single-child nodes. The forest shrinks by a constant fraction per round regardless of
its shape, so a chain of a million nodes takes a few dozen rounds.

Invariant: a node's subtree total is its partial sum (the ``held`` columns) plus the totals of its
remaining children. A raked leaf's total is therefore final, and a spliced node lacks only the total
of its single child. The expansion phase adds it by processing the rounds in reverse.

Each node stores only its child count and the XOR of its children's ids, which equals the child's id
once only one remains. Messages are aggregated before the join, so no task has to collect all the
children of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from paylens.operators.totals import union_by_name
from paylens.runtime import pin, scratch_folder
from paylens.sources.tables import write_and_reread


def sum_subtrees(nodes_df: DataFrame, **values: str) -> DataFrame:
    """Return ``(node, n_children, ...)`` with each of ``values`` summed over the node's subtree.

    ``nodes_df`` has a unique integer ``node`` and its ``parent``; a null or unknown parent marks a
    root. Each value is an integer SQL expression over the input columns and ``n_children``, with
    null treated as 0. A cycle raises ``ValueError``. Each round is checkpointed to shared storage
    to limit recomputation after an executor is lost.
    """
    held = [f"held_{i}" for i in range(len(values))]
    child_stats_df = nodes_df.groupBy(col("parent").alias("node")).agg(
        expr("count(*) AS n_children"), expr("bit_xor(bigint(node)) AS child")
    )
    forest_df = nodes_df.join(child_stats_df, "node", "left").fillna(
        0, ["n_children", "child"]
    )
    value_exprs = [
        f"coalesce(bigint({sql}), 0) AS {name}"
        for sql, name in zip(values.values(), held)
    ]
    with scratch_folder(nodes_df.sparkSession, "contraction") as folder:
        initial_df = forest_df.selectExpr(
            "bigint(node)", "bigint(parent)", "n_children", "child", *value_exprs
        )
        initial_df = write_and_reread(initial_df, f"{folder}/forest")
        totals_df = _expand(_contract(initial_df, held, folder), held).toDF(
            "node", *values
        )
        return pin(initial_df.select("node", "n_children").join(totals_df, "node"))


def _contract(
    active_df: DataFrame, held: Sequence[str], folder: str
) -> list[DataFrame]:
    """Return a snapshot of the nodes removed in each round. Raked nodes have a null ``child``."""
    rounds = []
    for round_number in count():
        leaves = active_df.filter("n_children = 0")
        raked_df = _rake(active_df.filter("n_children > 0"), leaves, held)
        flagged_df = raked_df.withColumn(
            "leaves_now", when(_is_spliced(round_number), True)
        )
        # Adjacent nodes are never both spliced, so a spliced node gets no message and is unchanged.
        compressed_df = _compress(flagged_df, flagged_df.filter("leaves_now"), held)
        round_df = union_by_name(
            [compressed_df, leaves.selectExpr("node", *held, "true AS leaves_now")]
        )
        observation = Observation()
        metric_exprs = (
            "count_if(leaves_now IS NULL) AS nodes",
            "count_if(node = parent) AS cycles",
        )
        round_df = write_and_reread(
            round_df.observe(observation, *map(expr, metric_exprs)),
            f"{folder}/{round_number}",
        )
        rounds.append(round_df.filter("leaves_now"))
        active_df = round_df.filter("leaves_now IS NULL").drop("leaves_now")
        if observation.get["cycles"]:
            raise ValueError("The nodes form a cycle, not a forest.")
        if not observation.get["nodes"]:
            return rounds


def _rake(inner: DataFrame, leaves: DataFrame, held: Sequence[str]) -> DataFrame:
    messages_df = leaves.selectExpr(
        "parent AS node",
        "1 AS lost",
        "node AS toggled",
        "bigint(NULL) AS adopter",
        *held,
    )
    return _apply_messages(inner, messages_df, held)


def _is_spliced(round_number: int) -> Column:
    """Return whether a non-root, single-child node hashes lower than both its parent and child.

    This ensures that adjacent nodes are never spliced in the same round.
    """
    node_hash, parent_hash, child_hash = (
        xxhash64(lit(round_number), name) for name in ("node", "parent", "child")
    )
    in_chain = (col("n_children") == 1) & col("parent").isNotNull()
    return in_chain & (node_hash < parent_hash) & (node_hash < child_hash)


def _compress(
    nodes_df: DataFrame, spliced_df: DataFrame, held: Sequence[str]
) -> DataFrame:
    """Add each spliced node's partial sums to its parent and attach its child to that parent."""
    messages_df = spliced_df.selectExpr(
        "*", "explode(array(true, false)) AS upwards"
    ).selectExpr(
        "IF(upwards, parent, child) AS node",
        "0 AS lost",
        "IF(upwards, node ^ child, 0) AS toggled",
        "IF(upwards, NULL, parent) AS adopter",
        *(f"IF(upwards, {name}, 0) AS {name}" for name in held),
    )
    return _apply_messages(nodes_df, messages_df, held)


def _apply_messages(
    nodes_df: DataFrame, messages_df: DataFrame, held: Sequence[str]
) -> DataFrame:
    aggregated_df = messages_df.groupBy("node").agg(
        expr("sum(lost) AS lost"),
        expr("bit_xor(toggled) AS toggled"),
        expr("max(adopter) AS adopter"),
        *(expr(f"sum({name}) AS more_{name}") for name in held),
    )
    update_exprs = {
        "parent": "coalesce(adopter, parent)",
        "n_children": "n_children - coalesce(lost, 0)",
        "child": "child ^ coalesce(toggled, 0)",
        **{name: f"{name} + coalesce(more_{name}, 0)" for name in held},
    }
    columns = (f"{update_exprs.get(name, name)} AS {name}" for name in nodes_df.columns)
    return nodes_df.join(aggregated_df, "node", "left").selectExpr(*columns)


def _expand(rounds: list[DataFrame], held: Sequence[str]) -> DataFrame:
    """Compute every node's subtree totals by processing the rounds in reverse.

    A node has at most one spliced parent per round, so the join does not duplicate rows.
    """
    totals_df = rounds[-1].filter("child IS NULL").select("node", *held)
    node_struct = f"struct(node, {', '.join(held)})"
    parent_struct = f"struct(above.node, {', '.join(f'above.{name} + {name} AS {name}' for name in held)})"
    for removed_df in reversed(rounds[:-1]):
        spliced_df = removed_df.filter("child IS NOT NULL").selectExpr(
            "child AS node", f"{node_struct} AS above"
        )
        totals_df = (
            totals_df.join(spliced_df, "node", "left")
            .selectExpr(f"inline(array({node_struct}, {parent_struct}))")
            .filter("node IS NOT NULL")
            .union(removed_df.filter("child IS NULL").select("node", *held))
        )
    return totals_df
