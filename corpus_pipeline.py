"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus folder. Its output is
checkpointed to shared storage, so losing an executor recomputes at most one stage's tasks. Every
stage processes the full text and returns an empty result for empty input. All stages except the
last preserve every input column, regardless of its name, including null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from paylens.llm import lines, minhash, queries, secret_scan, toxicity
from paylens.llm.corpus import read
from paylens.runtime import new_work_folder
from paylens.sources.files import read_text, write_text
from paylens.sources.overlap import require_no_overlap
from paylens.sources.tables import write_table
from paylens.sources.warehouse import fingerprint_table, has_table

_INPUTS = ("documents", "labels", "findings")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``folder``.

    Null or empty text is treated as non-toxic. Identical texts and duplicate rows get the same
    prediction.
    """
    scored = toxicity.score(
        _wrap_rows(docs), queries.train_toxicity_model(spark, folder)
    )
    return scored.filter("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate lines and drop documents that become blank as a result.

    Each line is kept in the document with the lowest ID. Documents whose text was already null or
    blank are preserved, as are duplicate rows.
    """
    cleaned = lines.deduplicate_lines(_wrap_rows(docs))
    return _apply_text_updates(
        cleaned.filter((col("removed_lines") == 0) | col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Line deduplication removes the shared lines that identify near-duplicates, so the original
    documents in ``folder`` are also compared. Rows with no words or no ID are preserved, and rows
    with the same ID are kept or dropped together.
    """
    originals = lines.find_original_versions(docs, read(spark, folder, "documents"))
    return minhash.drop_near_duplicates(docs, originals)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact credentials, preserving all rows, including duplicates and null or empty text."""
    return _apply_text_updates(
        secret_scan.scan(_wrap_rows(docs), queries.train_secret_model(spark, folder))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise documents and return a manifest of chunk positions in the training sequences.

    Null or empty text produces only the end token. Duplicate rows are packed separately.
    """
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the corpus in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table with its own name under ``target``, which defaults to a new
    folder on shared storage. Rerunning with the same target skips completed stages unless the
    input tables have changed.
    """
    target = target or new_work_folder(spark, "corpus")
    inputs = {
        name: read(spark, sf_dir, name)
        for name in _INPUTS
        if has_table(spark, sf_dir, name)
    }
    require_no_overlap(spark, [f"{target}/{name}" for name, _ in STAGES], inputs)
    fingerprint = " ".join(fingerprint_table(spark, sf_dir, name) for name in inputs)
    docs = read(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        resuming = (
            resuming and read_text(spark, f"{target}/{name}/_basis") == fingerprint
        )
        if not resuming:
            write_table(stage(spark, docs, sf_dir), f"{target}/{name}")
            write_text(spark, f"{target}/{name}/_basis", fingerprint)
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


def write_sequences(spark: SparkSession, target: str) -> None:
    """Write the token ``sequences`` table alongside the manifest of a completed ``run``."""
    docs = spark.read.parquet(f"{target}/{STAGES[-2][0]}")
    write_table(queries.token_sequences(docs), f"{target}/sequences")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs plus a ``row`` struct that protects columns from being overwritten."""
    input_cols = [name for name in ("doc_id", "text", "source") if name in docs.columns]
    return docs.select(*input_cols, struct("*").alias("row"))


def _apply_text_updates(wrapped: DataFrame) -> DataFrame:
    """Unwrap rows with their updated text, recomputing ``n_chars`` where the text changed."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in wrapped.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", expr("if(text <=> row.text, row.n_chars, length(text))")
        )
    return wrapped.select(row.alias("row")).select("row.*")
