"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi né ru sa tö vi po da che un".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    " ",
    "日本語 🙂 é İß",
    "a\x00b",
    "x" * 5000,
]
# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    score predicted count key doc place line lines a b rank length bucket first sketch spans
    tokens row note numbers findings component_id kept vector space offset
""".split()


class TextGenerator(random.Random):
    """Generates random text in which short words repeat often and long words rarely do."""

    def words(self, num_words: int) -> list[str]:
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] += str(self.randrange(10**6))
        return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, all set to the literal "extra"."""
    return rows.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
