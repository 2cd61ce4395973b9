"""Near-duplicate embedding detection using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size regardless of
how many share a label. A graph is built for each shard. Every pair of shards within a label is then
searched, increasing the beam width until a recall check against brute force passes. Each task
returns link counts and a spanning forest instead of all pairs, and Spark merges the forests into
connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, monotonically_increasing_id

from paylens.llm.arrays import pack, unpack
from paylens.llm.batches import (
    Columns,
    flatten_list_array,
    map_groups,
    map_partitions,
    spread,
)
from paylens.llm.components import find_connected_components, with_component
from paylens.llm.corpus import broadcast_if_small
from paylens.llm.hnsw import Graph
from paylens.llm.hot_keys import HotKeys, materialize_key_counts
from paylens.llm.shard_links import RangeSearch, normalize_rows
from paylens.runtime import pin

SIMILARITY_THRESHOLD = 0.93
MIN_RECALL = 0.99
VECTORS_PER_SHARD = 16_384

# Cap the element count so that high-dimensional vectors get smaller shards.
_ELEMENTS_PER_SHARD = 1 << 21
_IS_VALID_EMBEDDING = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""
_TILE_KEYS = ("space", "indexed", "asking")


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    min_recall: float = MIN_RECALL,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, beam, recall)`` for each input row.

    Rows with the same ``label`` are linked if the search finds a cosine similarity of at least
    ``threshold``; pairs below it are never linked. ``component_id`` is the smallest reachable id,
    and that vector is marked ``kept``. ``beam`` and ``recall`` are the maximum beam width and the
    minimum measured recall within the label.

    A row has no links if its id, label or vector is null, or the vector is empty, zero or has a
    null or non-finite element. Vectors of different dimensions are not compared. Duplicate rows
    link like any identical vectors, and rows that share an id share a component. Other columns are
    ignored, and empty input returns no rows.
    """
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "cast(embedding AS array<double>) AS vector",
    )
    # Give each invalid row its own space so that invalid rows do not form a hot key.
    keyed = typed.selectExpr("*", f"{_IS_VALID_EMBEDDING} AS linkable").selectExpr(
        "* EXCEPT (label)",
        "if(linkable, xxhash64(label, size(vector)), xxhash64(vec_id, 'alone')) AS space",
        "array(xxhash64(0, vector), xxhash64(1, vector)) AS digest",
    )
    grouped = keyed.filter("linkable").groupBy("space", "digest")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first"),
        count("*").alias("count"),
        first("vector").alias("vector"),
    )
    with_slots = deduplicated.withColumn("slot", monotonically_increasing_id())
    unique_vectors, hot_vectors = materialize_key_counts(with_slots, "space", "digest")
    shard_counts, hot_spaces = _count_shards_per_space(unique_vectors, shard_vectors)

    compute_links = partial(
        _compute_tile_links, threshold=threshold, min_recall=min_recall
    )
    schema = (
        "space long, slot long, links long, a long, b long, beam int, recall double"
    )
    tile_links = pin(
        map_partitions(
            _tiles(_build_shard_graphs(hot_spaces.join(unique_vectors, shard_counts))),
            compute_links,
            schema,
        )
    )
    link_counts = tile_links.groupBy("slot").agg(F.sum("links").alias("links"))
    search_metrics = tile_links.groupBy("space").agg(
        expr("max(beam) beam"), expr("min(recall) recall")
    )
    with_link_counts = unique_vectors.drop("vector").join(link_counts, "slot", "left")
    rows = pin(
        hot_vectors.join(keyed.drop("vector", "linkable"), with_link_counts, "left")
    )

    components = find_connected_components(
        tile_links.select("a", "b").union(rows.select("first", "vec_id"))
    )
    with_metrics = hot_spaces.join(rows, broadcast_if_small(search_metrics), "left")
    return with_component(
        with_metrics, components, "vec_id", "component_id"
    ).selectExpr(
        "vec_id",
        "coalesce(count - 1, 0) + coalesce(links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
        "beam",
        "recall",
    )


def _count_shards_per_space(
    unique_vectors: DataFrame, shard_vectors: int
) -> tuple[DataFrame, HotKeys]:
    """Return the number of ``shards`` each space needs, and the spaces that are hot keys."""
    num_shards_sql = f"greatest(count(*) / {shard_vectors}, sum(size(vector)) / {_ELEMENTS_PER_SHARD})"
    aggregations = expr(f"int(ceil({num_shards_sql})) AS shards"), F.sum("count").alias(
        "count"
    )
    spaces, hot_spaces = materialize_key_counts(
        unique_vectors.groupBy("space").agg(*aggregations), "space"
    )
    return broadcast_if_small(spaces.drop("count")), hot_spaces


def _build_shard_graphs(unique_vectors: DataFrame) -> DataFrame:
    """Return one row per shard, with its serialized members and graph."""
    sharded = unique_vectors.selectExpr(
        "*", "int(pmod(digest[0], shards)) AS shard", "digest[1] AS lot"
    )
    schema = "space long, shard int, shards int, members binary, graph binary"
    return pin(
        map_groups(
            spread(sharded, "space", "shard"),
            ["space", "shard"],
            _build_shard_graph,
            schema,
        )
    )


def _build_shard_graph(shard: pa.Table) -> Columns:
    shard = shard.sort_by("lot")
    vectors = normalize_rows(
        flatten_list_array(shard["vector"])[0].reshape(len(shard), -1)
    )
    members = pack(
        [vectors, *(np.asarray(shard[name]) for name in ("slot", "first", "count"))]
    )
    shard_metadata = [
        shard[name][:1].to_pylist() for name in ("space", "shard", "shards")
    ]
    return *shard_metadata, [members], [pack(Graph.build(vectors).layers)]


def _tiles(graphs: DataFrame) -> DataFrame:
    """Pair each graph with queries from its own and every later shard, one unit of work per row."""
    index_shards = graphs.selectExpr(
        "*", "shard AS indexed", "explode(sequence(shard, shards - 1)) AS asking"
    )
    query_shards = graphs.selectExpr(
        "space",
        "explode(sequence(0, shard)) AS indexed",
        "shard AS asking",
        "members AS queries",
    )
    tiles = spread(index_shards, *_TILE_KEYS).join(
        spread(query_shards, *_TILE_KEYS), list(_TILE_KEYS)
    )
    return tiles.selectExpr(
        "members", "graph", "if(indexed = asking, NULL, queries)", "space"
    )


def _compute_tile_links(
    parts: Iterator[list[pa.Array]], threshold: float, min_recall: float
) -> Iterator[Columns]:
    """Emit a row per linked vector, and at least one per tile so that recall is always reported."""
    tiles = (
        tile
        for batch in parts
        for tile in zip(*(column.to_pylist() for column in batch))
    )
    for members, graph, queries, space in tiles:
        index_shard = unpack(members)
        query_shard = unpack(queries) if queries else index_shard
        slots, ids, row_counts = (
            np.concatenate(pair) for pair in zip(index_shard[1:], query_shard[1:])
        )
        search = RangeSearch(
            Graph(index_shard[0], unpack(graph)), index_shard[0], threshold
        )
        links = search.link(query_shard[0], row_counts, min_recall)
        indices = np.union1d([0], np.flatnonzero(links.counts))
        spaces, beams, recalls = (
            [value] * len(indices) for value in (space, links.beam, links.recall)
        )
        forest_edges = ids[indices], ids[links.roots[indices]]
        yield spaces, slots[indices], links.counts[
            indices
        ], *forest_edges, beams, recalls
