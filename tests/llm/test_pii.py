"""Test PII patterns against reference regexes, and the CRF against exhaustive segmentation.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import pii, queries, span_model
from paylens.llm.corpus import read
from paylens.llm.pii_examples import generate_synthetic_examples
from paylens.llm.pii_patterns import find_pattern_spans
from paylens.llm.semi_crf import (
    Entity,
    viterbi_decode,
    forward_backward,
    pruning_thresholds,
)
from paylens.llm.span_features import MAX_SPAN_TOKENS, tokenize
from tests.comparison import as_tuples, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Handwritten separately from the synthetic training set. PII is annotated as [kind|text].
HELD_OUT = """
Hello, my name is [name|Priya Raman] and I need help with my booking.
Yesterday Dr. [name|Alan Whitfield] reviewed the scans.
The form was signed by [name|Maria J. Lopez] in the morning.
Dear [name|Tom Becker], thank you for writing.
Guten Tag, ich heiße [name|Jürgen Maier] und komme morgen.
Bonjour, je m'appelle [name|Élodie Martin] et je cherche un livre.
Please send it to [address|742 Evergreen Terrace, Springfield, OR 97477] by Friday.
We moved to [address|19 Harbour Road, Leeds] last spring.
Adresse: [address|Gartenstraße 12, 70173 Stuttgart]
She was born on [birth_date|14 March 1987] in a small town.
DOB: [birth_date|1990-11-02], no allergies.
You can call me at [local_phone|(415) 555-0132] after six.
Phone: [local_phone|020 7946 0018]
His SSN is on file. SSN: [id_number|078-05-1120].
Her passport number [id_number|X12345678] expired.
Wire the rent, IBAN [bank_account|DE44 5001 0517 5407 3249 31] please.
The library was released on 14 March 2019 under the Apache License, Version 2.0.
Your order number 112-4456789-1234567 has shipped.
The World Health Organization met in Geneva on 2021-05-04.
Chapter 7: The Long Winter
The file name is report_final and it has 3400 rows.
Dear all, the office is closed on Monday.
""".strip().splitlines()


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        is_card = 13 <= len(digits) <= 19 and luhn % 10 == 0
        is_phone = 9 <= len(digits) <= 15
        return {"email": True, "card": is_card, "phone": is_phone}[kind]

    matches = (
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_segmentations(scores, transitions, start=0, prev_kind=None):
    """Yield (score, entities) for every segmentation of the tokens from ``start`` onward."""
    if start == len(scores):
        yield 0.0, []
        return
    yield from enumerate_segmentations(scores, transitions, start + 1)
    for (length_idx, kind), score in np.ndenumerate(
        scores[start, : len(scores) - start]
    ):
        score += 0 if prev_kind is None else transitions[prev_kind, kind]
        for suffix_score, entities in enumerate_segmentations(
            scores, transitions, start + length_idx + 1, kind
        ):
            yield score + suffix_score, [
                Entity(start, start + length_idx + 1, kind),
                *entities,
            ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(generate_synthetic_examples(spark))


@given(
    st.lists(
        st.sampled_from([*"a_@.+-( 0é", "b.c", "1.", "256", "4242", "4242 4242"]),
        max_size=30,
    )
)
@settings(max_examples=500, deadline=None)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert find_pattern_spans(pa.array([text])) == [reference_spans(text)]


def test_invalid_pattern_matches_are_rejected_without_retry():
    text = (
        "a@b.c_d@e.f 🙂 1.2.3.256 001.2.3.0004 "
        "4242-4242-4242-4242, 4242424242424242 1 +1 (017) 555-7713"
    )
    actual = find_pattern_spans(pa.array([text]))[0]
    assert actual == reference_spans(text)
    assert [span.kind for span in actual] == ["email", "email", "ip", "phone"]


@pytest.mark.parametrize("seed", range(8))
def test_forward_backward_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1.5, (6, 3, 2))
    transitions = rng.normal(0, 1, (2, 2))
    segmentations = list(enumerate_segmentations(scores, transitions))
    span_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    normalizer = sum(np.exp(score) for score, _ in segmentations)
    for score, entities in segmentations:
        for entity, next_entity in zip(entities, [*entities[1:], None]):
            span_idx = entity.start, entity.end - entity.start - 1, entity.kind
            span_marginals[span_idx] += np.exp(score) / normalizer
            if next_entity and next_entity.start == entity.end:
                transition_counts[entity.kind, next_entity.kind] += (
                    np.exp(score) / normalizer
                )
    candidates = [
        (Entity(start, start + length_idx + 1, kind), score)
        for (start, length_idx, kind), score in np.ndenumerate(scores)
        if start + length_idx < len(scores)
        and score > pruning_thresholds(transitions)[kind]
    ]

    actual = forward_backward(scores[None], transitions)

    assert np.allclose(actual[0][0], span_marginals) and np.allclose(
        actual[1], transition_counts
    )
    assert viterbi_decode(candidates, transitions) == max(segmentations)[1]


def test_pruning_keeps_all_spans_above_threshold(model, monkeypatch):
    monkeypatch.setattr(span_model, "_STARTS_AT_ONCE", 7)
    tokens, expected = tokenize(HELD_OUT), {}
    start_features, end_features, inside_features = model.space.of_tokens(tokens)
    for start in range(len(tokens.starts)):
        span_features = model.space.of_spans(tokens, np.array([start]))[:, 0]
        for end in range(start + 1, start + MAX_SPAN_TOKENS + 1):
            if tokens.is_border[start:end].any():
                break
            boundary_features = start_features[:, start], end_features[:, end - 1]
            features = (
                *boundary_features,
                inside_features[:, start:end],
                span_features[:, end - start - 1],
            )
            scores = model.weights[np.concatenate(features, axis=None)].sum(axis=0)
            for kind in np.flatnonzero(scores > pruning_thresholds(model.transitions)):
                expected[start, end, kind] = scores[kind]

    assert dict(model.useful_spans(tokens, tokens.is_border)) == pytest.approx(
        expected, abs=1e-3
    )


def test_precision_and_recall_on_held_out_sentences(spark, model):
    label_pattern = re.compile(r"\[(\w+)\|(.*?)]")
    expected = {
        (n, *label)
        for n, line in enumerate(HELD_OUT)
        for label in label_pattern.findall(line)
    }
    docs = documents(
        spark, enumerate(label_pattern.sub(r"\2", line) for line in HELD_OUT)
    )

    spans = (
        pii.find(docs, model).selectExpr("doc_id", "text", "inline(spans)").collect()
    )

    actual = {(row.doc_id, row.kind, row.text[row.start : row.end]) for row in spans}
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected)), (
        actual ^ expected
    )


def test_model_preserves_base_spans_and_rarely_adds_more_on_sample(spark, sample):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    texts = dict(read(spark, sample, "documents").select("doc_id", "text").collect())
    rows = queries.personal_data(spark, sample).collect()
    num_with_extra_spans = 0
    for row in rows:
        base_spans = reference_spans(texts[row.doc_id])
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(serialize_spans(base_spans))
        num_with_extra_spans += row.spans != serialize_spans(base_spans)
    assert len(rows) == len(texts) and num_with_extra_spans < len(rows) / 100


def test_redact_masks_pii_and_preserves_edge_case_rows(spark, model):
    pii_text = "🙂 My name is Ada Quill, see 10.0.0.1@mail.example.com now"
    masked_text = "🙂 My name is [NAME], see [EMAIL] now"
    long_texts = [TextGenerator(1).text(200_000), "x" * 1_000_000, "7" * 1_000_000]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, pii_text), (9, pii_text), (9, pii_text)]
    rows += [(10, f"{text}.\n{pii_text}") for text in long_texts]

    redacted = pii.redact(with_conflicting_columns(documents(spark, rows)), model)

    expected = [
        (doc_id, text and text.replace(pii_text, masked_text), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(redacted.select("doc_id", "text", "score"), expected)
    assert pii.find(documents(spark, []), model).collect() == []


def test_trains_custom_entity_types_despite_malformed_annotations(spark):
    gen = TextGenerator(2)
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [(f"badge {n:04} {gen.text(4)}", [("badge", 6, 10)]) for n in range(300)]
    rows += [(f"room {n:04} {gen.text(4)}", None) for n in range(300)]
    rows += [(None, [("badge", 0, 3)]), ("a b", [None, (None, 0, 1), ("badge", 2, 1)])]

    model = pii.train(spark.createDataFrame(rows, schema))

    actual = pii.find(documents(spark, [(1, "room 1234 mi badge 9876 sa")]), model)
    assert as_tuples(actual.selectExpr("inline(spans)")) == [("badge", 19, 23, False)]
    with pytest.raises(ValueError, match="at least one"):
        pii.train(spark.createDataFrame([], schema))
