"""Detect and redact PII using regex patterns and a semi-Markov CRF.

Email addresses, IP addresses, card numbers and international phone numbers are matched by
``pii_patterns``. In the remaining text, the CRF predicts the boundaries and types of entities that
depend on context, such as names, street addresses and dates of birth. Documents are never shuffled.
"""

from __future__ import annotations

from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, xxhash64

from paylens.llm.batches import Columns, add_columns
from paylens.llm.corpus import sanitize_text
from paylens.llm.pii_patterns import find_pattern_spans
from paylens.llm.span_model import Span, SpanModel, fit
from paylens.runtime import unique_name

MAX_EXAMPLES = 10_000
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

_SCAN_BYTES = 1 << 18


def train(
    examples: DataFrame, epochs: int = 2, max_examples: int = MAX_EXAMPLES
) -> SpanModel:
    """Fit the CRF to at most ``max_examples`` distinct rows of ``examples(text, spans)``.

    ``spans`` lists ``(kind, start, end)`` in code points, and all other text is treated as non-PII.
    Null ``text`` or ``spans`` is treated as empty. Spans with null fields or out-of-bounds offsets
    are ignored. At least one span is required, as a model that detects nothing is an unsafe default.
    """
    is_valid = "s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end AND s.end <= length(text)"
    spans_sql = f"transform(filter(spans, s -> {is_valid}), s -> struct(s.kind, s.start, s.end))"
    distinct_df = examples.select(
        sanitize_text().alias("text"), expr(spans_sql).alias("spans")
    ).distinct()
    sample = (
        distinct_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    labelled_spans = [[Span(*span) for span in row.spans or ()] for row in sample]
    if not any(labelled_spans):
        raise ValueError("Training needs at least one marked span.")
    return fit([row.text for row in sample], labelled_spans, epochs)


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans`` with the ``kind``, ``start`` and ``end`` of each PII entity.

    Offsets are in code points, and ``end`` is exclusive. Pattern spans (``by_pattern``) precede
    model spans, each sorted by kind and start. Pattern spans may overlap each other, but model spans
    never overlap any span. Texts are scanned in full and all rows are preserved, including
    duplicates. Null or empty text has no spans, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> Columns:
        return [_detect_spans(texts, broadcast_model.value)]

    return add_columns(
        docs, detect_batch, [sanitize_text()], f"spans {SPANS_SCHEMA}", _SCAN_BYTES
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` as in ``find`` and replace each in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans use the first span's placeholder. Text without spans is unchanged, even if null.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    masked_col = unique_name("masked")

    def redact_batch(texts: pa.Array) -> Columns:
        detected = _detect_spans(texts, broadcast_model.value)
        return detected, [
            _mask_spans(t.as_py(), spans) if spans else None
            for t, spans in zip(texts, detected)
        ]

    schema = f"spans {SPANS_SCHEMA}, {masked_col} string"
    annotated = add_columns(docs, redact_batch, [sanitize_text()], schema, _SCAN_BYTES)
    return annotated.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _detect_spans(texts: pa.Array, model: SpanModel) -> list[list[tuple]]:
    pattern_spans = find_pattern_spans(texts)
    return [
        [(*span, True) for span in matched]
        + [(*span, False) for span in sorted(predicted)]
        for matched, predicted in zip(
            pattern_spans, model.entities(texts.to_pylist(), pattern_spans)
        )
    ]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=itemgetter(1)):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
