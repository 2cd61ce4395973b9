"""Test BM25 search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from paylens.llm.search import Index
from paylens.llm.wand import QueryBlock, Searcher, Shard
from tests.comparison import assert_same_rows
from tests.llm.corpora import TextGenerator, documents, with_conflicting_columns


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force(rows, queries, k: int) -> list[tuple]:
    docs = [(doc_id, terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for _, tf in docs) / len(docs)
    results = []
    for query_id, text in queries:
        query_tf, scores = terms(text), []
        for doc_id, tf in docs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            shared_terms = query_tf.keys() & tf.keys()
            term_scores = (
                query_tf[t] * idf[t] * 2.2 * tf[t] / (tf[t] + length_norm)
                for t in shared_terms
            )
            scores += [(-round(math.fsum(term_scores), 6), doc_id)] * bool(shared_terms)
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k]
    return results


def make_queries(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "query_id")
    )


@pytest.mark.parametrize(
    "shard_docs, block_terms, k", [(4096, 10**6, 10), (17, 2000, 3)]
)
def test_results_match_brute_force_across_shard_and_block_sizes(
    spark, shard_docs, block_terms, k
):
    gen = TextGenerator(10)
    texts = [gen.text(gen.choice([3, 30, 200])) for _ in range(900)]
    texts += [None, "", "...", gen.text(50_000), *[texts[0]] * 400, "ka " * 70_000]
    rows = list(zip(gen.sample(range(-9, 9999), len(texts)), texts))
    queries = [*rows[:40], *rows[900:904], (-20, "unheard"), (-21, "KA, ka")]

    index = Index.build(with_conflicting_columns(documents(spark, rows)), shard_docs)
    actual = index.search(make_queries(spark, queries), k, block_terms=block_terms)

    assert_same_rows(actual, brute_force(rows, queries, k))


def test_search_handles_null_and_duplicate_ids(spark, cluster_like):
    rows = [(1, "red fox"), (1, "red fox"), (2, "blue fox"), (3, "green")]
    index = Index.build(documents(spark, [*rows, (None, "red")]))
    actual = index.search(
        make_queries(spark, [(7, "fox red"), (7, "green"), (None, "fox")])
    )
    assert_same_rows(actual, brute_force(rows, [(7, "fox red")], 10))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_terms_returns_no_hits(spark, rows):
    assert (
        Index.build(documents(spark, rows))
        .search(make_queries(spark, [(1, "x")]))
        .collect()
        == []
    )


def test_windows_that_cannot_reach_the_threshold_are_skipped():
    lengths = np.array([9] * 10 + [2] * 1270)
    term_ids = np.array([*[1] * 90, *[1, 2] * 1270])
    block = QueryBlock(*map(np.array, ([0], [1], [1.0], [1], [0, 1], [0], [1])))
    searcher = Searcher(
        Shard.of(np.arange(1280), lengths, term_ids), block, 1.2, 0.75, lengths.mean()
    )

    ((_, doc_ids, _),) = searcher.top(np.zeros(1), 5)

    assert doc_ids.tolist() == [0, 1, 2, 3, 4]
    assert (searcher.windows_scored, searcher.windows_skipped) == (1, 9)
    assert searcher.postings_decoded == 128


def test_postings_in_pruned_windows_are_not_decoded():
    lengths = np.array([300] * 10 + [2] * 1270)
    shard = Shard.of(np.arange(1280), lengths, np.array([*[1] * 3000, *[1, 2] * 1270]))
    block = QueryBlock(*map(np.array, ([0], [1], [1.0], [1], [0, 1], [0], [1])))
    first_window_only = shard._replace(docs=shard.docs[:128], counts=shard.counts[:128])

    ((_, doc_ids, _),) = Searcher(first_window_only, block, 1.2, 0.75, 4.3).top(
        np.zeros(1), 5
    )

    assert doc_ids.tolist() == [0, 1, 2, 3, 4]
