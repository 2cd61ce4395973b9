"""Build a trie of conversation prefixes and compute the savings from a shared prefix cache.

Texts are read once and reduced to a digest and a word count, so they are never shuffled. A prefix
is keyed by the XOR of 128-bit hashes of its turns and their positions, which lets all depths be
grouped in one shuffle. Subtree totals are then computed by tree contraction, in a number of rounds
logarithmic in the size of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sha2,
    struct,
    unhex,
)

from paylens.llm import hot_keys
from paylens.llm.arrays import mark_run_starts
from paylens.llm.batches import Columns, to_list_array, map_partitions, map_slices
from paylens.llm.corpus import sanitize_text
from paylens.llm.hot_keys import HotKeys
from paylens.llm.tree_contraction import sum_subtrees
from paylens.operators.ranking import rank_all
from paylens.operators.totals import union_by_name
from paylens.runtime import pin, materialize_with_metrics

_HASH_HALVES = ("low", "high")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DIGESTS_PER_BATCH = 10_000


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct conversation prefix in ``turns(conv_id, turn, role, text)``.

    The root is the empty prefix. A node's members are the conversations that start with its prefix.

    * ``conv_id`` and ``depth`` identify the node by its smallest member ID and its number of turns;
    * ``parent_conv_id`` is the ``conv_id`` of the parent node, or null for the root;
    * ``n_convs``, ``n_children`` and ``n_leaves`` count its members, its children and the
      leaves of its subtree;
    * ``saved_tokens`` sums, over the subtree, the word count of each node's last turn multiplied by
      ``n_convs - 1``;
    * ``ends_sha256`` hashes the IDs of the members that end at the node, ascending and comma-joined.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by the
    SHA-256 of role and text, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` and extra columns are ignored. ``conversations(conv_id)`` can add conversations that
    have no turns. If there are no conversations, the result is empty.
    """
    hashed = pin(_hash_turns(turns))
    ids = union_by_name(
        df.select("conv_id") for df in (hashed, conversations) if df is not None
    )
    prefixes = pin(
        _compute_prefix_hashes(hashed).unionByName(
            _build_root_rows(ids), allowMissingColumns=True
        )
    )
    prefix_stats = prefixes.groupBy("prefix", "shorter", "words").agg(
        expr("min(conv_id) AS conv_id"), expr("count(*) AS n_convs")
    )
    nodes = prefix_stats.withColumn("node", monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(nodes, most="count(*)")

    parents = nodes.selectExpr(
        "prefix AS shorter", "node AS parent", "conv_id AS parent_conv_id"
    )
    hot_parent_keys = HotKeys(nodes.groupBy("shorter").count(), "shorter", **metrics)
    trie = pin(hot_parent_keys.join(nodes, parents, "left").drop("shorter"))
    totals = sum_subtrees(
        trie, n_leaves="n_children = 0", saved_tokens="(n_convs - 1) * words"
    )

    # Aggregate each field separately, because max() on a struct would force a sort.
    hash_aggs = (
        max_by(f"prefix.{half}", "prefix.depth").alias(half) for half in _HASH_HALVES
    )
    longest_prefix = struct(F.max("prefix.depth").alias("depth"), *hash_aggs)
    terminal_prefixes = prefixes.groupBy("conv_id").agg(longest_prefix.alias("prefix"))
    return (
        trie.join(totals, "node")
        .join(_hash_conversation_ids(terminal_prefixes), "prefix", "left")
        .selectExpr(
            "conv_id",
            "prefix.depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "coalesce(digest, sha2('', 256)) AS ends_sha256",
        )
    )


def with_turn_position(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add each turn's 1-based ``position``, ordered by ``turn`` (nulls first), then ``tiebreakers``.

    Very long conversations are sorted across multiple tasks.
    """
    return _rank_turns(turns, _max_turn_count(turns), *tiebreakers)


def _max_turn_count(turns: DataFrame) -> int:
    return turns.groupBy("conv_id").count().selectExpr("max(count)").first()[0] or 0


def _rank_turns(turns: DataFrame, max_turns: int, *tiebreakers: str) -> DataFrame:
    regular, skewed = HotKeys(
        turns.groupBy("conv_id").count(), "conv_id", most=max_turns
    ).split(turns)
    turn_window = Window.partitionBy("conv_id").orderBy("turn", *tiebreakers)
    regular = regular.withColumn(
        "position", row_number().over(turn_window).cast("long")
    )
    if skewed is None:
        return regular
    with_sort_keys = skewed.selectExpr(
        "*", "int(turn IS NULL) _early", "monotonically_increasing_id() _n"
    )
    ranked = rank_all(
        pin(with_sort_keys), "_early", ["turn", *tiebreakers, "_n"], within=["conv_id"]
    )
    return regular.unionByName(ranked.select(*regular.columns))


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Replace each turn's role and text with a ``digest`` and a word count, ``words``."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    return turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        regexp_count(text, lit(_WORD_PATTERN)).alias("words"),
    )


def _compute_prefix_hashes(hashed_turns: DataFrame) -> DataFrame:
    """Return the ``prefix`` ending at each turn, its parent prefix ``shorter``, and ``words``."""
    max_turns = _max_turn_count(hashed_turns)
    hashes = _rank_turns(hashed_turns, max_turns, "digest").selectExpr(
        "conv_id",
        "words",
        "position AS depth",
        f"(position - 1) DIV {hot_keys.PART_ROWS} AS block",
        "xxhash64(position, substr(digest, 1, 16)) AS low",
        "xxhash64(position, substr(digest, 17)) AS high",
    )
    window_sql = "PARTITION BY conv_id, block ORDER BY depth ROWS UNBOUNDED PRECEDING"
    running = hashes.selectExpr(
        "*", *(f"bit_xor({h}) OVER ({window_sql}) all_{h}" for h in _HASH_HALVES)
    )
    if max_turns > hot_keys.PART_ROWS:
        running = running.join(
            _preceding_block_hashes(hashes), ["conv_id", "block"], "left"
        ).withColumns(
            {
                f"all_{h}": expr(f"all_{h} ^ coalesce(before_{h}, 0)")
                for h in _HASH_HALVES
            }
        )
    return running.selectExpr(
        "conv_id",
        "words",
        "struct(depth, all_low AS low, all_high AS high) AS prefix",
        "struct(depth - 1 AS depth, all_low ^ low AS low, all_high ^ high AS high) AS shorter",
    )


def _preceding_block_hashes(turn_hashes: DataFrame) -> DataFrame:
    """Return the XOR of all preceding full blocks, to combine with each block's own running XOR."""
    blocks = turn_hashes.groupBy("conv_id", "block").agg(
        count("*").alias("size"), *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    return blocks.filter(f"size = {hot_keys.PART_ROWS}").selectExpr(
        "conv_id",
        "block + 1 AS block",
        *(
            f"bit_xor({h}) OVER (PARTITION BY conv_id ORDER BY block) before_{h}"
            for h in _HASH_HALVES
        ),
    )


def _build_root_rows(ids: DataFrame) -> DataFrame:
    root = "struct(0L AS depth, 0L AS low, 0L AS high) AS prefix"
    return ids.dropna().distinct().selectExpr("bigint(conv_id)", "0 AS words", root)


def _hash_conversation_ids(terminal_prefixes: DataFrame) -> DataFrame:
    """Return the SHA-256 ``digest`` of the ascending ``conv_id`` list for each ``prefix``.

    Range partitioning lets many tasks sort and serialize the IDs of one hot prefix. SHA-256 itself
    is sequential, so the chunks are then streamed through a single hasher without being buffered.
    """
    prefix_type = terminal_prefixes.schema["prefix"].dataType.simpleString()
    sorted_ids = terminal_prefixes.orderBy("prefix.low", "prefix", "conv_id")
    chunks = map_slices(
        sorted_ids, _serialize_ids, f"text binary, prefix {prefix_type}, first long"
    )
    sorted_chunks = chunks.repartition("prefix").sortWithinPartitions(
        "prefix.low", "prefix", "first"
    )
    return map_partitions(
        sorted_chunks, _hash_serialized_ids, f"prefix {prefix_type}, digest string"
    )


def _serialize_ids(ids: pa.Array, prefixes: pa.Array) -> Columns:
    run_starts = np.flatnonzero(mark_run_starts(*map(np.asarray, prefixes.flatten())))
    id_lists = to_list_array(ids.cast(pa.string()), np.append(run_starts, len(ids)))
    return (
        pc.binary_join(id_lists, ","),
        prefixes.take(run_starts),
        ids.take(run_starts),
    )


def _hash_serialized_ids(slices: Iterator[list[pa.Array]]) -> Iterator[Columns]:
    def hash_chunks(chunks: Iterator[tuple[dict, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1])
        for _, text in chunks:
            hasher.update(b"," + text)
        return hasher.hexdigest()

    rows = (
        row
        for texts, prefixes, _ in slices
        for row in zip(prefixes.to_pylist(), texts.to_pylist())
    )
    digests = (
        (prefix, hash_chunks(chunks)) for prefix, chunks in groupby(rows, itemgetter(0))
    )
    for batch in batched(digests, _DIGESTS_PER_BATCH):
        yield list(map(list, zip(*batch)))
