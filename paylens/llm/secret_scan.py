"""Credential detection and redaction, with a random forest to filter out false positives.

Regex patterns extract candidates. The forest classifies each one by its length, character
transitions, dictionary coverage, path and context words. Scanning and redaction run in a single
pass over the documents, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from paylens.llm.batches import Columns, add_columns, map_slices
from paylens.llm.corpus import sanitize_text
from paylens.llm.forest import Forest, train_forest
from paylens.llm.secret_candidates import (
    CANDIDATE_PREFILTER,
    Candidate,
    Lexicon,
    extract_candidates,
)
from paylens.runtime import unique_name

MASK = "[REDACTED]"
MAX_EXAMPLES = 20_000

_CANDIDATE_COLUMNS = ("rule", "value", "before", "after", "path")
_FINDING_SCHEMA = (
    "struct<start: int, end: int, rule: string, score: double, is_secret: boolean>"
)
_SCAN_BYTES = 8 << 20


@dataclass(frozen=True)
class SecretModel:
    """A lexicon and random forest trained on labelled findings."""

    lexicon: Lexicon
    forest: Forest

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Predict the probability that each candidate is a real secret."""
        return self.forest.probabilities(
            np.array(list(map(self.lexicon.features, candidates)))
        )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate with its context. Add ``is_secret`` labels for ``train``."""

    def extract_batch(texts: pa.Array, paths: pa.Array, doc_ids: pa.Array) -> Columns:
        row_indices, candidates = _extract_batch_candidates(texts, paths)
        columns = [
            [getattr(candidate, name) for candidate in candidates]
            for name in Candidate._fields
        ]
        return doc_ids.take(pa.array(row_indices, pa.int64())), *columns

    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in _CANDIDATE_COLUMNS), "start int"]
    )
    return map_slices(
        docs.select(*_input_columns(docs, path_col), "doc_id"),
        extract_batch,
        schema,
        _SCAN_BYTES,
    )


def train(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    tree_count: int = 48,
    max_depth: int = 14,
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Fit a model to at most ``max_examples`` distinct findings with a non-null ``is_secret``.

    ``dictionary`` extends the common words learned from the findings. Null strings are treated as
    empty. Both classes are required, since a model that misses every secret is an unsafe default.
    """
    candidate_cols = [sanitize_text(name).alias(name) for name in _CANDIDATE_COLUMNS]
    labelled = (
        findings.select(*candidate_cols, col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_examples).collect()
    candidates = [Candidate(*row[:-1]) for row in sample]
    labels = [row[-1] for row in sample]
    if len(set(labels)) < 2:
        raise ValueError("Training needs both real secrets and false positives.")
    lexicon = Lexicon.learn(candidates, labels, dictionary)
    examples = np.array(list(map(lexicon.features, candidates))), np.array(
        labels, float
    )
    return SecretModel(
        lexicon, train_forest(findings.sparkSession, *examples, tree_count, max_depth)
    )


def scan(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_col: str = "source",
) -> DataFrame:
    """Redact secrets in ``text``, and add ``findings`` and the secret count ``n_secrets``.

    ``findings`` lists every candidate with its character span in the original text, its rule, its
    score, and whether the score meets ``threshold``. It omits the matched values. The path is
    treated as unknown if ``path_col`` is missing, null or not a file path. All rows are preserved,
    so empty input gives empty output, and null or empty text is unchanged. Existing ``findings``
    and ``n_secrets`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array, paths: pa.Array) -> Columns:
        row_indices, candidates = _extract_batch_candidates(texts, paths)
        findings = [[] for _ in range(len(texts))]
        for row, candidate, score in zip(
            row_indices, candidates, broadcast_model.value.probabilities(candidates)
        ):
            findings[row].append(
                (
                    candidate.start,
                    candidate.end,
                    candidate.rule,
                    score,
                    score >= threshold,
                )
            )
        secret_spans = [
            [(start, end) for start, end, *_, is_secret in doc_findings if is_secret]
            for doc_findings in findings
        ]
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, secret_spans)
        ]
        return masked, findings, list(map(len, secret_spans))

    masked_col = unique_name("masked")
    schema = f"{masked_col} string, findings array<{_FINDING_SCHEMA}>, n_secrets int"
    scanned = add_columns(
        docs, scan_batch, _input_columns(docs, path_col), schema, _SCAN_BYTES
    )
    return scanned.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _input_columns(docs: DataFrame, path_col: str) -> list[Column]:
    paths = sanitize_text(path_col) if path_col in docs.columns else lit("")
    return [sanitize_text().alias("text"), paths.alias("path")]


def _extract_batch_candidates(
    texts: pa.Array, paths: pa.Array
) -> tuple[list[int], list[Candidate]]:
    """Return parallel lists of row indices and candidates for a batch of texts."""
    row_indices, candidates = [], []
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, CANDIDATE_PREFILTER)
    ).tolist():
        row_candidates = extract_candidates(texts[row].as_py(), paths[row].as_py())
        row_indices += [row] * len(row_candidates)
        candidates += row_candidates
    return row_indices, candidates


def _mask_spans(text: str, spans: list[tuple[int, int]]) -> str:
    starts, ends = zip(*spans)
    return MASK.join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
