"""Queries that apply each operator to the tables in a corpus folder with production settings.

The folder contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality,
toxic)`` for a subset of the documents, ``embeddings(vec_id, embedding, label)`` and
``conversations(conv_id, turn, role, text)``. Two tables are optional: ``findings``, the output of
``secret_scan.find_candidates`` with an ``is_secret`` label, and ``pii_examples``, annotated texts
for ``pii.train``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, sha2

from paylens.llm import (
    bpe,
    embeddings,
    lines,
    minhash,
    packing,
    passages,
    pii,
    quality,
    secret_scan,
    toxicity,
    vector_codes,
)
from paylens.llm.corpus import read
from paylens.llm.pii_examples import generate_synthetic_examples
from paylens.llm.pii_patterns import PII_PATTERNS
from paylens.llm.prefix_trie import build_prefix_trie
from paylens.llm.search import Index
from paylens.llm.secret_examples import generate_synthetic_findings
from paylens.llm.training import in_fold
from paylens.sources.warehouse import has_table

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# (number of folds, fold held out to evaluate the classifier)
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (3, 1)

# Documents whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 20


def train_secret_model(spark: SparkSession, folder: str) -> secret_scan.SecretModel:
    """Train the secret model on the folder's labelled findings, falling back to synthetic data."""
    if has_table(spark, folder, "findings"):
        return secret_scan.train(read(spark, folder, "findings"))
    return secret_scan.train(generate_synthetic_findings(spark))


def redacted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its secrets redacted and a prediction for every candidate."""
    scanned = secret_scan.scan(
        read(spark, folder, "documents"), train_secret_model(spark, folder)
    )
    return scanned.select("doc_id", "n_secrets", "findings", "text")


def train_pii_model(spark: SparkSession, folder: str) -> pii.SpanModel:
    """Train the PII model on the folder's annotated texts, falling back to synthetic data."""
    if has_table(spark, folder, "pii_examples"):
        return pii.train(read(spark, folder, "pii_examples"))
    return pii.train(generate_synthetic_examples(spark))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII as ``spans``, a comma-separated list of ``kind:start:end``.

    Pattern-matched spans are also counted by kind and hashed into ``base_sha256``.
    """
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    detected = pii.find(_read_texts(spark, folder), train_pii_model(spark, folder))
    return detected.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_PATTERNS
        ),
        f"sha2({spans_sql('base')}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return four-byte codes in hex, per-vector and per-label errors, and the codebook hash."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.train(vectors)
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    encoded = vector_codes.encode(vectors, codebooks).drop("embedding")
    return vector_codes.with_group_error(encoded, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a trie of shared conversation prefixes, with the number of words saved per subtree."""
    return build_prefix_trie(read(spark, folder, "conversations"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 20th document as a query."""
    docs = _read_texts(spark, folder)
    queries = docs.filter(col("doc_id") % QUERY_STRIDE == 0).toDF("query_id", "text")
    return Index.build(docs).search(queries)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return minhash.find_near_duplicates(_read_texts(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links, its near-duplicate cluster and whether it is retained."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return lines.deduplicate_lines(_read_texts(spark, folder))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return passages.remove_repeated_passages(_read_texts(spark, folder))


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the held-out fold."""
    labels = read(spark, folder, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return toxicity.train(read(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, flagging the held-out fold."""
    scored = toxicity.score(
        _read_texts(spark, folder), train_toxicity_model(spark, folder)
    )
    return _select_predictions(scored, in_fold(*TOXICITY_FOLD))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, flagging the held-out fold."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(*QUALITY_FOLD)
    model = quality.train(docs, read(spark, folder, "labels").filter(~held_out))
    return _select_predictions(quality.score(docs, model), held_out)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, folder), bpe.resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(_read_texts(spark, folder))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, with each chunk's tokens replaced by their CRC-32."""
    return packing.pack_sequences(
        _tokenize_and_chunk(docs)
        .withColumn("ids_crc32", crc32("tokens"))
        .drop("tokens")
    )


def token_sequences(docs: DataFrame) -> DataFrame:
    """Build the training sequences described by ``packing_manifest(docs)``."""
    return packing.sequences(packing.pack_sequences(_tokenize_and_chunk(docs)))


def _tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    return packing.chunk_documents(
        docs, bpe.resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
