"""Test the prefix trie and tree contraction against naive traversals. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from paylens.llm import hot_keys, queries, tree_contraction
from paylens.llm.corpus import read
from paylens.llm.prefix_trie import build_prefix_trie
from paylens.llm.tree_contraction import sum_subtrees
from tests.comparison import as_tuples, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows) -> dict[int, list[tuple]]:
    def sort_key(row):
        _, turn, role, text = row
        digest = hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()
        return turn is not None, turn, digest

    conversations = defaultdict(list)
    normalized = [
        (c, turn, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for conv_id, _, role, text in sorted(normalized, key=sort_key):
        conversations[conv_id].append((role, text))
    return conversations


def brute_force(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[node], None
        leaf_counts[node] += not children[node]
        if node:
            saved_tokens[node] += (len(ids) - 1) * len(
                re.findall(r"[^ \t-\r]+", node[-1][1])
            )
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]
            parent = ids_by_prefix[node[:-1]][0]
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(node)
        )
        totals = len(ids), len(children[node]), leaf_counts[node], saved_tokens[node]
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                *totals,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


def make_branching_conversations(stop_id: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn * 3,
            rng.choice(["user", "bot"]),
            rng.choice(["a b", "a\x0bb c\xa0d"]),
        )
        for conv_id in range(-5, stop_id)
        for turn in range(rng.randint(1, 7))
    ]


def test_sample_conversations_match_brute_force(spark, sample):
    rows = as_tuples(read(spark, sample, "conversations"))
    assert_same_rows(
        queries.conversation_prefixes(spark, sample),
        brute_force(group_turns_by_conversation(rows)),
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_branching_conversations(60, 1),
        *((100, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [
        (101, None, "user", "first"),
        (101, 0, "user", "x"),
        (101, 0, "user", "y"),
        *rows[:9],
    ]
    rows += [
        (102, 0, "ab", "c"),
        (103, 0, "a", "bc"),
        (104, 0, "", ""),
        (None, 0, "user", "lost"),
    ]
    rows.append((105, 0, "user", "word " * 400_000))
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    extra_ids = spark.createDataFrame([(-9,), (3,), (None,), (-9,)], "conv_id long")

    trie = build_prefix_trie(
        turns.selectExpr("*", "1 AS depth", "2 AS position", "3 AS words"), extra_ids
    )

    assert_same_rows(trie, brute_force({**group_turns_by_conversation(rows), -9: []}))


def test_trie_matches_brute_force_when_hot_keys_are_split(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(hot_keys, "PART_ROWS", 5)
    long_conversations = [
        (c, n // 2 or None, "user", f"t{n % 7}")
        for c in (70, 71)
        for n in range(c - 30)
    ]
    rows = [
        *make_branching_conversations(40, 2),
        *long_conversations,
        *[(72, 1, "bot", "again")] * 20,
    ]
    rows += [(conv_id, 0, "user", f"own {conv_id}") for conv_id in range(80, 100)]
    trie = build_prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA))
    assert_same_rows(trie, brute_force(group_turns_by_conversation(rows)))


def test_ids_of_identical_conversations_are_hashed_in_numeric_order(
    spark, cluster_like
):
    ids = range(-500, 30_000, 3)
    turns = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id", "0", "'user'", "'hi you'"
    )
    leaf = (
        build_prefix_trie(turns.toDF("conv_id", "turn", "role", "text"))
        .filter("depth = 1")
        .first()
    )
    assert (
        leaf.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    )
    assert leaf.saved_tokens == 2 * (len(ids) - 1)


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


def test_sum_subtrees_converges_in_few_rounds_on_deep_forest(spark, monkeypatch):
    rng, rake_calls = random.Random(3), []
    chain = {node: node - 1 for node in range(1, 600)}
    random_branches = {node: rng.randrange(node) for node in range(600, 700)}
    parents = {0: None, **chain, **random_branches, 700: 9999, 701: 700, 702: None}
    values = {node: rng.choice([None, -4, 9]) for node in parents}
    totals = defaultdict(int)
    child_counts = defaultdict(int)
    for node in sorted(parents, reverse=True):
        totals[node] += values[node] or 0
        totals[parents[node]] += totals[node]
        child_counts[parents[node]] += 1
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rake_calls.append(1) or original_rake(*args),
    )
    rows = [(node, parents[node], values[node]) for node in parents]

    actual = sum_subtrees(
        spark.createDataFrame(rows, "node int, parent int, v int"), total="v"
    )

    assert_same_rows(
        actual, [(node, child_counts[node], totals[node]) for node in parents]
    )
    assert len(rake_calls) <= 20


def test_sum_subtrees_raises_on_cycle(spark):
    cyclic_edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1)], "node long, parent long"
    )
    with pytest.raises(ValueError, match="cycle"):
        sum_subtrees(cyclic_edges, size="1")
