"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import time
from itertools import combinations
from pathlib import Path

import pytest

from paylens.llm import crowded_sets, hot_keys, minhash
from paylens.llm.batches import spread
from paylens.llm.components import find_connected_components
from paylens.llm.crowded_sets import RarestFirstIndex
from paylens.runtime import pin
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_connected_components,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows: list[tuple[int, str]]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 4 * n >= 3 * (len(sets[a]) + len(sets[b]) - n)
    ]
    component_ids = reference_connected_components(sets, edges)
    return [
        (doc, len(sets[doc]), component_ids[doc], doc == component_ids[doc])
        for doc in sets
    ]


def make_edge_case_corpus() -> list[tuple[int, str]]:
    gen = TextGenerator(5)
    texts = [*EDGE_CASE_TEXTS, "", "One", "one two", "ONE\ttwo", "É", "é"]
    hot_text = gen.text(150)
    passage = gen.text(60)
    long_text = gen.text(30_000)
    texts += [hot_text] * 40 + [
        gen.edited(hot_text, gen.randint(1, 7)) for _ in range(120)
    ]
    texts += [f"{passage} {gen.text(gen.randint(3, 40))}" for _ in range(80)]
    texts += [long_text, gen.edited(long_text, 500), gen.edited(long_text, 1500)]
    for length in (8, 30, 70, 400):
        variants = [gen.text(length) for _ in range(4)]
        for _ in range(5):
            texts += variants
            variants = [gen.edited(text, 1 + length // 40) for text in variants]
    # Subsets of 75 and 74 out of 100 shingles: exactly at the Jaccard threshold and just below it.
    for prefix_length in (79, 78):
        words = gen.words(104)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    return list(zip(gen.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize("settings", [{}, {"short_list": 1}, {"short_list": 1000}])
def test_clusters_match_brute_force_across_short_list_thresholds(spark, settings):
    rows = make_edge_case_corpus()
    actual = minhash.find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), **settings
    )
    assert_same_rows(actual, brute_force(rows))


def test_clusters_match_brute_force_when_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "PART_ROWS", 10)
    rows = make_edge_case_corpus()
    assert_same_rows(
        minhash.find_near_duplicates(documents(spark, rows)), brute_force(rows)
    )


def test_deduplication_handles_null_and_duplicate_ids(spark, cluster_like):
    first = TextGenerator(6).text(50)
    second = TextGenerator(7).text(50)
    rows = [
        (None, first),
        (1, first),
        (1, first),
        (5, first),
        (5, second),
        (9, f"{second} more"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), rows[:3])


def test_empty_input_returns_no_rows(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_and_boilerplate_avoid_all_pairs_comparison(spark):
    near_duplicates = [(doc, [*range(100), -doc]) for doc in range(1, 301)]
    boilerplate = [
        (n, [*range(200, 260), *range(n * 99, n * 99 + 15)]) for n in range(400, 700)
    ]
    sets = spark.createDataFrame(
        near_duplicates + boilerplate, "doc_id long, shingles array<long>"
    )
    index = RarestFirstIndex(sets, 75)
    assert index.hub_pairs().distinct().count() == 299
    assert index.open_tiles(find_connected_components(index.hub_pairs())) is None


def make_templated_corpus(num_docs: int, slots: int) -> list[tuple[int, str]]:
    """Generate 200-word documents that differ only in template slots, each with four possible values."""
    gen, rows = TextGenerator(8), []
    words = [f"{word}{i}" for i, word in enumerate(gen.words(200))]
    for doc_id in range(num_docs):
        words[5 : 10 * slots : 10] = gen.choices("abcd", k=slots)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("block_shingles", [crowded_sets.BLOCK_SHINGLES, 20_000])
def test_templated_documents_match_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(crowded_sets, "BLOCK_SHINGLES", block_shingles)
    rows = make_templated_corpus(500, slots=14)
    expected = brute_force(rows)

    assert 100 < sum(is_kept for *_, is_kept in expected) < 400
    assert_same_rows(minhash.find_near_duplicates(documents(spark, rows)), expected)


def test_templated_documents_are_shuffled_per_block_not_per_pair(spark, monkeypatch):
    monkeypatch.setattr(crowded_sets, "BLOCK_SHINGLES", 256 * 250)
    rows = [
        (doc_id, list(map(hash, shingles(text))))
        for doc_id, text in make_templated_corpus(1000, 20)
    ]
    index = RarestFirstIndex(
        spark.createDataFrame(rows, "doc_id long, shingles array<long>"), 75
    )
    assert (
        index.open_tiles(spark.createDataFrame([], "node long, component long")).count()
        <= 4000
    )


def test_large_near_duplicate_cluster_is_not_replicated_to_every_block(
    spark, monkeypatch
):
    def spread_spy(members, *keys):
        shuffled_counts.append(members.count())
        return spread(members, *keys)

    shuffled_counts = []
    corpus = make_templated_corpus(1200, slots=9)
    monkeypatch.setattr(crowded_sets, "BLOCK_SHINGLES", 256 * 60)
    monkeypatch.setattr(crowded_sets, "spread", spread_spy)
    rows = [(doc_id, list(map(hash, shingles(text)))) for doc_id, text in corpus]
    sets = pin(spark.createDataFrame(rows, "doc_id long, shingles array<long>"))
    empty_components = spark.createDataFrame([], "node long, component long")

    actual = find_connected_components(
        RarestFirstIndex(sets, 75).open_links(empty_components, sets)
    )

    assert_same_rows(
        actual,
        [
            (doc, component)
            for doc, _, component, is_kept in brute_force(corpus)
            if not is_kept
        ],
    )
    # Comparing against all 20 blocks would shuffle each set 20 times.
    assert sum(shuffled_counts) <= 5 * len(corpus)


def test_blocks_are_full_regardless_of_input_partitioning(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(crowded_sets, "BLOCK_SHINGLES", 256 * 2000)
    members = spark.range(2500).selectExpr(
        "id % 7 AS shingle",
        "id AS doc_id",
        "id AS component",
        "500L AS size",
        "named_struct('typicality', 1D, 'doc_id', id % 7) AS hub",
        "true AS stray",
    )
    block_sizes = crowded_sets._assign_blocks(members).groupBy("block").count()
    assert_same_rows(block_sizes, [(0, 1000), (1, 1000), (2, 500)])


def test_min_jaccard_estimate_increases_with_sketch_size():
    assert (
        0 == minhash.min_jaccard_estimate(75, 8) < minhash.min_jaccard_estimate(75, 64)
    )
    assert (
        minhash.min_jaccard_estimate(75, 64)
        < minhash.min_jaccard_estimate(75, 512)
        < 0.75
    )


def test_set_in_multiple_posting_lists_is_assigned_a_block_once(spark):
    members = spark.range(600).selectExpr(
        "id % 60 AS shingle",
        "id DIV 60 AS doc_id",
        "id DIV 60 AS component",
        "600L AS size",
        "named_struct('typicality', 1D, 'doc_id', 0L) AS hub",
        "id >= 60 AS stray",
    )
    assignments = crowded_sets._assign_blocks(members).selectExpr(
        "doc_id", "block", "size(lists)"
    )
    assert_same_rows(assignments, [(doc_id, 0, 60) for doc_id in range(10)])


def test_intermediate_shuffle_files_are_cleaned_up(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    text = TextGenerator(9).text(50)
    docs = pin(documents(spark, [(1, text), (2, f"{text} more")]))
    files_before = list_shuffle_files()
    actual = minhash.find_near_duplicates(docs)

    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert_same_rows(actual.select("doc_id", "component_id"), [(1, 1), (2, 1)])
