"""Test passage deduplication against a brute-force index of every word window in the corpus."""

import re

import pyarrow as pa
import pytest

from paylens.llm.passages import remove_repeated_passages
from paylens.llm.suffixes import MinimizerWindows
from paylens.llm.words import split_words
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def brute_force(rows, min_words: int) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        leading_space, *spaced_words = re.split(
            r"(?<![^ \t-\r])(?=[^ \t-\r])", text or ""
        )
        words = [word.rstrip(" \t\n\v\f\r") for word in spaced_words]
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        repeat_starts = [
            i for i, window in enumerate(windows) if window in seen_windows
        ]
        removed = {i + offset for i in repeat_starts for offset in range(min_words)}
        seen_windows.update(windows)
        cleaned = leading_space + "".join(
            word for i, word in enumerate(spaced_words) if i not in removed
        )
        results.append((doc_id, text and cleaned, len(removed)))
    return results


def make_shared_passage_corpus(min_words: int) -> list[tuple[int, str]]:
    gen = TextGenerator(9)
    sources = [gen.words(4 * min_words) for _ in range(3)] + [
        ["ha", "ho"] * 2 * min_words
    ]
    hot_text = gen.text(min_words + 9)
    long_text = gen.text(40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        gen.edited(long_text, 400),
        *[gen.text(2 * min_words)] * 20,
    ]
    for _ in range(90):
        start = gen.randrange(2 * min_words)
        length = min_words + gen.choice([-1, 0, 1, 30])
        words = gen.choice(sources)[start : start + length]
        shared_passage = gen.choice([" ", "\n ", "\t"]).join(words)
        parts = [
            shared_passage,
            gen.text(gen.randrange(40)),
            gen.choice([hot_text, ""]),
        ]
        texts.append(" ".join(gen.sample(parts, 3)))
    texts.append(" ".join([gen.text(min_words + 5)] * 3))
    return list(zip(gen.sample(range(-9, 999), len(texts)), texts))


@pytest.mark.parametrize("min_words, group_size", [(50, 512), (50, 3), (7, 4)])
def test_removes_all_repeated_passages_regardless_of_group_size(
    spark, min_words, group_size
):
    rows = make_shared_passage_corpus(min_words)
    cleaned = remove_repeated_passages(documents(spark, rows), min_words, group_size)
    assert_same_rows(cleaned.drop("spans"), brute_force(rows, min_words))


def test_spans_record_source_document_with_null_and_duplicate_ids(spark, cluster_like):
    passage = TextGenerator(1).text(60)
    other = TextGenerator(2).text(50)
    rows = [
        (None, other),
        (3, passage),
        (3, passage),
        (4, f"one two {passage} three"),
        (4, other),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    cleaned = remove_repeated_passages(docs)

    assert cleaned.columns == [*docs.columns, "removed_words"]
    changed = (
        cleaned.filter("removed_words > 0").select("doc_id", "text", "spans").collect()
    )
    assert sorted(changed) == [
        (4, "", [(0, 50, None)]),
        (4, "one two three", [(2, 62, 3)]),
    ]
    assert cleaned.count() == len(rows)


def test_periodic_text_produces_few_anchors():
    words = split_words(pa.array(["ha " * 100_000, "ha ho hum " * 100_000]))
    assert len(MinimizerWindows(50).anchors(words).positions) <= 6


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
