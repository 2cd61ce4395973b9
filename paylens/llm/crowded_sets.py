"""Exact candidate generation for sets dominated by high-frequency shingles.

These sets come from many copies of one text, or from short texts sharing a boilerplate passage, so
self-joining their posting lists would be quadratic. Prefix filtering orders each set by ascending
shingle frequency. Two similar sets must share a shingle early enough in that order for the rest of
each to reach the required overlap. This prunes sets that share only boilerplate. Copies pass the
filter, so they are first compared with one representative set (the hub) per posting list.

That leaves unresolved (open) lists, whose sets span several components, as with templated text.
Their sets are packed into full blocks. If a list spans many blocks, sets are first compared within
each block, which shuffles each set once and connects large groups of near-duplicates. Each pair of
blocks (a tile) that still shares an unresolved list is then compared in one task. Candidate pairs
are never materialized as rows, and a task only emits edges that merge components.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from paylens.llm.batches import map_groups, spread
from paylens.llm.components import find_connected_components, with_component
from paylens.llm.hot_keys import materialize_key_counts, filter_duplicate_keys
from paylens.llm.set_tiles import connecting_links
from paylens.operators.ranking import rank_all
from paylens.runtime import pin, materialize_with_metrics

# Approximate shingles per block, allocated in fixed-size units (shares), at least one per set.
BLOCK_SHINGLES = 1 << 20
_SHARE_SHINGLES = 256
# Up to this many blocks per unresolved list, comparing all block pairs directly is cheaper than
# running a within-block pass first.
_FEW_BLOCKS = 4
_TILE = ("low", "high")


class RarestFirstIndex:
    """Prefix-filter index of ``sets(doc_id, shingles)`` with similarity threshold ``percent``."""

    def __init__(self, sets: DataFrame, percent: int):
        self._percent = percent
        sets_with_size = sets.selectExpr(
            "*", "hash(shingles) AS version", "bigint(size(shingles)) AS size"
        )
        postings = sets_with_size.selectExpr(
            "doc_id", "version", "size", "explode(shingles) AS shingle"
        )
        doc_window = Window.partitionBy("doc_id", "version")
        ranked = filter_duplicate_keys(postings, "shingle").select(
            "shingle",
            "doc_id",
            "size",
            row_number()
            .over(doc_window.orderBy(desc("count"), "shingle"))
            .cast("long")
            .alias("rest"),
            (F.sum("count").over(doc_window) / col("size")).alias("typicality"),
        )
        self._postings = pin(ranked.filter(f"100 * rest >= {percent} * size"))
        list_stats = self._postings.groupBy("shingle").agg(
            expr("max(struct(typicality, doc_id, size, rest)) AS hub"),
            F.min("size").alias("least_size"),
            F.count("*").alias("count"),
        )
        self._lists, self._hot = materialize_key_counts(
            list_stats.selectExpr("*", "hub.doc_id hub_id"), "shingle"
        )

    def hub_pairs(self) -> DataFrame:
        """Pair each posting list's most typical set ``a`` with every other candidate ``b`` in it."""
        joined = self._hot.join(self._postings, self._lists).filter("doc_id != hub_id")
        candidates = joined.filter(
            self._may_link("least(rest, hub.rest)", "size + hub.size")
        )
        return candidates.selectExpr("hub_id AS a", "doc_id AS b")

    def open_links(self, components: DataFrame, sets: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` that connect similar sets still in different ``components``.

        Sets are randomly reassigned to blocks and compared within each block as long as that halves
        the number of components. The remainder are compared with every block they share a list with.
        """
        edges = components.limit(0).toDF("a", "b")
        prev_num_components = math.inf
        for iteration in count():
            members, num_components = self._open_members(components)
            if members is None:
                return edges
            assignments = _assign_blocks(members)
            spans, max_span = _get_block_spans(assignments)
            if max_span <= _FEW_BLOCKS or 2 * num_components > prev_num_components:
                return edges.union(
                    self._links_within(self._tiles(assignments, spans), sets)
                )
            random_assignments = _assign_blocks(
                members, order=f"xxhash64(doc_id, {iteration})"
            )
            diagonal_tiles = random_assignments.selectExpr(
                "* EXCEPT (lists)", "block AS low", "block AS high"
            )
            components = find_connected_components(
                self._links_within(diagonal_tiles, sets).union(components)
            )
            edges = components.toDF("a", "b")
            prev_num_components = num_components

    def open_tiles(self, components: DataFrame) -> DataFrame | None:
        """Return the sets needed by each tile ``(low, high)``, or None if all lists are resolved."""
        members, _ = self._open_members(components)
        if members is None:
            return None
        assignments = _assign_blocks(members)
        return self._tiles(assignments, _get_block_spans(assignments)[0])

    def _open_members(self, components: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the postings of any unresolved lists and the approximate stray component count.

        A posting is flagged ``stray`` if its set is outside the hub's component. Two similar sets
        in different components always share a list in which at least one of them is flagged.
        """
        postings = with_component(self._postings, components, "doc_id", "component")
        list_stats = with_component(self._lists, components, "hub_id", "hub_component")
        candidates = self._hot.join(postings, list_stats).filter(
            self._may_link("rest", "size + least_size")
        )
        members, metrics = materialize_with_metrics(
            candidates.selectExpr(
                "shingle",
                "doc_id",
                "size",
                "component",
                "hub",
                "component != hub_component stray",
            ),
            strays="count_if(stray)",
            apart="approx_count_distinct(IF(stray, component, NULL))",
        )
        if not metrics["strays"]:
            return None, 0
        unresolved_shingles = members.filter("stray").select("shingle").distinct()
        return self._hot.join(members, unresolved_shingles), max(1, metrics["apart"])

    def _tiles(self, assignments: DataFrame, spans: DataFrame) -> DataFrame:
        other_blocks_sql = "array_distinct(flatten(collect_set(IF(stray, of_all, of_strays)))) AS others"
        return (
            self._hot.join(
                assignments.selectExpr("* EXCEPT (lists)", "inline(lists)"), spans
            )
            .groupBy("doc_id", "component", "block")
            .agg(expr(other_blocks_sql))
            .selectExpr("* EXCEPT (others)", "explode(others) AS other")
            .selectExpr(
                "*", "least(block, other) AS low", "greatest(block, other) AS high"
            )
        )

    def _links_within(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        compare_tile = partial(connecting_links, percent=self._percent)
        members = spread(tiles.join(sets, "doc_id"), *_TILE)
        return map_groups(members, _TILE, compare_tile, "a long, b long")

    def _may_link(self, overlap_sql: str, total_size_sql: str) -> str:
        return f"{100 + self._percent} * {overlap_sql} >= {self._percent} * ({total_size_sql})"


def _assign_blocks(members: DataFrame, order: str = "stray") -> DataFrame:
    """Return one row per set, with its assigned ``block`` and its unresolved ``lists``.

    Sets with the same hub are co-located to reduce the number of block pairs, and sorted within
    that group by the SQL expression ``order``. Blocks are assigned by global rank, so they are
    filled regardless of how the input is partitioned.
    """
    # A set's rows come from one task per posting list, so repartition before aggregating.
    repartitioned = members.repartition("doc_id")
    sets, metrics = materialize_with_metrics(
        repartitioned.groupBy("doc_id", "component").agg(
            expr("collect_list(struct(shingle, stray)) AS lists"),
            expr("max(struct(hub.typicality, hub.doc_id)) AS home"),
            expr("any(stray) AS stray"),
            expr(f"ceil(max(size) / {_SHARE_SHINGLES}) AS shares"),
        ),
        shares="sum(shares)",
    )
    shares_per_block = math.ceil(BLOCK_SHINGLES / _SHARE_SHINGLES)
    if metrics["shares"] <= shares_per_block:
        return sets.selectExpr("doc_id", "component", "0 AS block", "lists")
    weighted = sets.selectExpr(
        "doc_id",
        "component",
        "lists",
        "home.typicality",
        "home.doc_id AS home",
        f"{order} AS place",
        "explode(sequence(1, shares)) AS share",
    ).withColumn("lists", expr("IF(share = 1, lists, NULL)"))
    ranked = rank_all(weighted, "typicality", ["home", "place", "doc_id", "share"])
    block_sql = f"int((position - 1) DIV {shares_per_block}) AS block"
    return pin(
        ranked.filter("share = 1").selectExpr("doc_id", "component", block_sql, "lists")
    )


def _get_block_spans(assignments: DataFrame) -> tuple[DataFrame, int]:
    """Return each posting list's blocks (``of_all``, ``of_strays``) and the maximum block count."""
    postings = assignments.selectExpr("block", "inline(lists)")
    shingle_blocks = postings.groupBy("shingle", "block").agg(
        expr("any(stray) AS stray")
    )
    spans, metrics = materialize_with_metrics(
        shingle_blocks.groupBy("shingle").agg(
            expr("sort_array(collect_list(block)) AS of_all"),
            expr("sort_array(collect_list(block) FILTER (WHERE stray)) AS of_strays"),
        ),
        widest="max(size(of_all))",
    )
    return spans, metrics["widest"]
