"""Helpers for reading corpus tables and joining per-document results to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from paylens.runtime import materialize_with_metrics, unique_name
from paylens.sources.warehouse import table_path

# Maximum size to broadcast to avoid shuffling document text. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 80


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder, such as ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(table_path(folder, name))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a sortable document key that handles null ids and duplicate ids with different text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def broadcast_if_small(rows: DataFrame, array_bytes_sql: str = "0") -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its measured size is small enough.

    ``array_bytes_sql`` is a SQL expression for the size of a row's arrays in bytes.
    """
    materialized, metrics = materialize_with_metrics(
        rows, bytes=f"sum({_ROW_BYTES}L + {array_bytes_sql})"
    )
    return (
        broadcast(materialized)
        if (metrics["bytes"] or 0) <= BROADCAST_BYTES
        else materialized
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, array_bytes_sql: str
) -> tuple[DataFrame, str]:
    """Left join ``docs`` to ``annotations_df``, whose ``doc`` column holds the document key.

    The annotation is added as a single struct column, null for unmatched documents, with a name
    that does not collide with any column of ``docs``. Returns the joined DataFrame and that name.
    """
    struct_col = unique_name("note")
    annotation_structs = broadcast_if_small(annotations_df, array_bytes_sql).select(
        struct("*").alias(struct_col)
    )
    return (
        docs.join(annotation_structs, document_key() == col(struct_col)["doc"], "left"),
        struct_col,
    )
