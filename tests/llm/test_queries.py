"""Integration tests for the queries and the pipeline on a realistic corpus."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from paylens.llm import queries
from paylens.llm.bpe import resolve_tokenizer_path
from paylens.llm.corpus import read
from tests.comparison import assert_same_rows
from tests.llm import test_classifiers, test_minhash, test_passages, test_search
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    reference_connected_components,
    with_conflicting_columns,
)

CREDENTIAL_PATTERN = r'AKIA[A-Z0-9]{16}|password=[0-9a-f]{18}|token = "[0-9a-f]{40}'


@pytest.fixture(scope="module")
def rows(spark, sample):
    return read(spark, sample, "documents").select("doc_id", "text").collect()


def write_corpus(corpus_dir, docs, labels) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_near_duplicates_match_brute_force(spark, sample, rows):
    clusters = queries.near_duplicate_documents(spark, sample)
    assert_same_rows(clusters, test_minhash.brute_force(rows))


def test_repeated_passages_match_brute_force(spark, sample, rows):
    cleaned = queries.documents_without_repeated_passages(spark, sample)
    assert_same_rows(cleaned.drop("spans"), test_passages.brute_force(rows, 50))


def test_search_matches_brute_force(spark, sample, rows):
    expected = test_search.brute_force(
        rows, [row for row in rows if row.doc_id % 20 == 0], 10
    )
    assert_same_rows(queries.similar_documents(spark, sample), expected)


def test_redacted_secret_counts_match_credential_pattern(spark, sample, rows):
    actual = queries.redacted_documents(spark, sample).select("doc_id", "n_secrets")
    assert_same_rows(
        actual,
        [(doc_id, len(re.findall(CREDENTIAL_PATTERN, text))) for doc_id, text in rows],
    )


def test_token_digests_match_reference_tokenizer(spark, sample, rows):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_TOKENIZER)))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        values = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(value).hexdigest() for value in values))
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample), expected)


@pytest.mark.parametrize(
    "query, label, fold",
    [
        (queries.toxicity_scores, "toxic", (4, 2)),
        (queries.quality_scores, "quality", (3, 1)),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, sample, tmp_path, query, label, fold
):
    scores = query(spark, sample)
    labels = read(spark, sample, "labels")
    held_out = [row.doc_id for row in scores.filter("held_out").collect()]
    assert set(held_out) == {
        n for n in range(1000) if zlib.crc32(b"%d" % n) % fold[0] == fold[1]
    }
    labeled_scores = scores.filter("held_out").join(labels, "doc_id")
    assert labeled_scores.selectExpr(f"avg(int(predicted = {label}))").first()[0] > 0.92

    flipped = when(col("doc_id").isin(held_out), 1 - col(label)).otherwise(col(label))
    docs = read(spark, sample, "documents").withColumns(
        {"lang": lit("x"), "source": lit("x")}
    )
    flipped_corpus_dir = write_corpus(tmp_path, docs, labels.withColumn(label, flipped))
    assert_same_rows(query(spark, flipped_corpus_dir), scores)


def test_each_stage_consumes_previous_stage_output(spark, sample, rows, tmp_path):
    chunks = corpus_pipeline.run(spark, sample, str(tmp_path)).collect()

    tables = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table in tables:
        assert table.dtypes == read(spark, sample, "documents").dtypes
        assert table.filter("n_chars != length(text)").count() == 0
    stage_texts = (dict(table.select("doc_id", "text").collect()) for table in tables)
    non_toxic, line_deduped, doc_deduped, redacted = stage_texts
    scores = queries.toxicity_scores(spark, sample).collect()
    toxic_ids = {row.doc_id for row in scores if row.predicted}
    assert toxic_ids and non_toxic == {
        doc_id: text for doc_id, text in rows if doc_id not in toxic_ids
    }
    lines = [line for text in line_deduped.values() for line in text.split("\n")]
    assert all(lines) and len(set(lines)) == len(lines)
    clusters = [
        test_minhash.brute_force(list(texts.items()))
        for texts in (line_deduped, non_toxic)
    ]
    component_ids = reference_connected_components(
        non_toxic, [(row[0], row[2]) for rows in clusters for row in rows]
    )
    assert doc_deduped == {
        doc: text for doc, text in line_deduped.items() if component_ids[doc] == doc
    }
    assert len(doc_deduped) < sum(is_kept for *_, is_kept in clusters[0])
    ids_with_secrets = {
        doc_id
        for doc_id, text in doc_deduped.items()
        if re.search(CREDENTIAL_PATTERN, text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc for doc in doc_deduped if redacted[doc] != doc_deduped[doc]
    }

    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    token_ids = {
        doc: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc, text in redacted.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    text = TextGenerator(13).text(100)
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, text),
        (20, text),
        (21, text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*edge_cases, (22, f"{text} and more")])
    )
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, toxic int")

    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, labels), str(tmp_path)
    )

    redacted = spark.read.parquet(str(tmp_path / "secret_scan"))
    assert_same_rows(redacted, docs.filter("doc_id IS NULL OR doc_id <= 20"))
    assert chunks.filter("piece = 0").count() == redacted.count()


def test_pipeline_handles_long_texts_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    # The toxic text and the password are synthetic test data.
    gen = TextGenerator(14)
    examples = test_classifiers.make_toxicity_corpus(300)
    long_text, other_text = (
        "\n".join(f"w{n} x{n} {c}{n}z{c}" for n in range(30_000)) for c in "ab"
    )
    edge_cases = [
        *EDGE_CASE_TEXTS,
        f"{long_text}\npassword=9f3a61c07be24d58a1",
        f"{long_text}\n{gen.text(9)}",
    ]
    texts = [*(text for text, _ in examples), *edge_cases, f"{other_text} zorg"]
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    corpus_dir = write_corpus(tmp_path, documents(spark, enumerate(texts)), labels)
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], lambda *_: 1 / 0)]
        )
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    completed_stages = [(name, None) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[3:]])
    chunks = corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
    corpus_pipeline.write_sequences(spark, output_dir)

    redacted = spark.read.parquet(f"{output_dir}/secret_scan").filter(
        f"doc_id >= {len(examples)}"
    )
    assert_same_rows(
        redacted.select("text"),
        list(zip([*EDGE_CASE_TEXTS, f"{long_text}\npassword=[REDACTED]"])),
    )
    sequences = spark.read.parquet(f"{output_dir}/sequences")
    tokens = dict(sequences.select("sequence_id", "tokens").collect())
    for chunk in chunks:
        token_bytes = tokens[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
        assert zlib.crc32(token_bytes) == chunk.ids_crc32


def test_empty_corpus_returns_no_sequences(spark, sample, tmp_path):
    tables = (read(spark, sample, name).limit(0) for name in ("documents", "labels"))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, *tables)).collect() == []
