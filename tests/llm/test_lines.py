"""Test line deduplication against brute-force pairwise edit distance."""

import pytest

from paylens.llm.lines import deduplicate_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch_pos = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_offsets = (1, 1), (0, 1), (1, 0)
    return mismatch_pos is None or any(
        within_edit_distance(
            left[mismatch_pos + a :], right[mismatch_pos + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force(rows, max_edits: int, min_length: int) -> list[tuple]:
    seen_lines, results = [], []
    for doc_id, text in sorted(rows):
        retained_lines = []
        lines = (text or "").split("\n")
        for raw_line in lines:
            line = raw_line.strip(" \t\r")
            edit_limits = (
                max_edits * (min(len(line), len(other)) >= min_length)
                for other in seen_lines
            )
            if not line or not any(
                within_edit_distance(line, *pair)
                for pair in zip(seen_lines, edit_limits)
            ):
                retained_lines.append(raw_line)
            seen_lines += [line] * bool(line)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def make_typo_corpus(lengths: list[int]) -> list[tuple[int, str]]:
    """Generate documents with up to three typos per line, often at the start or end of the line."""
    generator = TextGenerator(8)
    lines = ["A line that a third of all documents have."] * 40
    for length in lengths:
        original = generator.choice(
            [generator.text(length), "ab" * length, "a" * length]
        )[:length]
        for _ in range(8):
            line = original
            for _ in range(generator.choice([0, 1, 1, 1, 2, 3])):
                pos = generator.choice(
                    [
                        0,
                        len(line) - 1,
                        len(line),
                        *[generator.randint(0, len(line))] * 5,
                    ]
                )
                line = (
                    line[:pos]
                    + generator.choice(["", "a", "🙂"])
                    + line[pos + generator.randint(0, 1) :]
                )
            lines.append(
                generator.choice(["{}", "{}", " {}\r", "{}\n", "{}\n \t"]).format(line)
            )
    generator.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[pos : pos + 4]) for pos in range(0, len(lines), 4)),
    ]
    return list(zip(generator.sample(range(-9, 999), len(texts)), texts))


@pytest.mark.parametrize(
    "max_edits, min_length, lengths",
    [
        (0, 20, [5, 30]),
        (1, 20, [*range(17, 50), 63, 64, 65, 255, 256, 257, 264, 1000, 4104, 70_000]),
        (1, 1, [*range(1, 12)]),
    ],
)
def test_removes_lines_within_edit_distance_of_earlier_line(
    spark, max_edits, min_length, lengths
):
    rows = make_typo_corpus(lengths)
    deduplicated_df = deduplicate_lines(documents(spark, rows), max_edits, min_length)
    assert_same_rows(deduplicated_df, brute_force(rows, max_edits, min_length))


def test_edit_distance_of_two_matches_brute_force(spark):
    rows = [
        row for row in make_typo_corpus([*range(4, 30)]) if len(row[1] or "") < 1000
    ]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows), 2, 8), brute_force(rows, 2, 8)
    )


def test_transposition_counts_as_two_edits_despite_shared_variant(spark):
    rows = [(1, "The first of these lines: ab."), (2, "The first of these lines: ba.")]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)), [(*row, 0) for row in rows]
    )


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark, cluster_like):
    rows = [(None, "x\ny"), (1, "y\nz\nz"), (1, "y\nz\nz"), (2, "z"), (2, "w\nx")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = deduplicate_lines(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [(None, "x\ny", 0), (1, "z", 2), (1, "z", 2), (2, "", 1), (2, "w", 1)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "removed_lines"), expected
    )


def test_document_with_many_lines_can_be_deduplicated_then_filtered(spark):
    text = "\n".join(map(str, range(100_000)))
    deduplicated_df = deduplicate_lines(documents(spark, [(1, f"{text}\n7")]))
    assert deduplicated_df.filter("text LIKE '%99999'").collect() == [(1, text, 1)]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
