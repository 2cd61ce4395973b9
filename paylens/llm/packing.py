"""Pack tokenised documents into as few fixed-length training sequences as possible.

Spark builds a histogram of chunk lengths, ``packing_plan`` computes a plan from it, and Spark ranks
the chunks within each length to assign them to the plan's slots. Packing is global across the
corpus and independent of partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paylens.llm import packing_plan
from paylens.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from paylens.llm.batches import Columns, to_binary_array, map_slices
from paylens.llm.bpe import ENCODE_BYTES, Encoder
from paylens.llm.corpus import sanitize_text
from paylens.runtime import pin

SEQUENCE_LENGTH = 1024
# Minimum bucket count and approximate maximum rows per bucket when ranking chunks of one length.
_BUCKETS, _BUCKET_ROWS = 64, 1_000_000


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | os.PathLike,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` and return ``(doc_id, piece, start, length, tokens)`` chunks.

    Only documents longer than ``capacity`` are split, and only the first chunk may be shorter than
    ``capacity``. ``tokens`` holds little-endian uint32 token ids. Null or empty text yields just
    ``eos_id``. Each row is chunked independently, even if its id is null or duplicated. Other
    columns are dropped.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def chunk_batch(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        token_ids, offsets = encoder.value.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_idx = offsets_to_row_indices(chunk_offsets)
        chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
        ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
        starts = np.maximum(ends - capacity, 0)
        tokens = to_binary_array(
            np.insert(token_ids, offsets[1:], eos_id), lengths_to_offsets(ends - starts)
        )
        return doc_ids.take(doc_idx), chunk_idx, starts, ends - starts, tokens

    texts = docs.select(sanitize_text().alias("text"), "doc_id")
    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return map_slices(texts, chunk_batch, schema, ENCODE_BYTES)


def pack_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. The ``order_by`` columns determine the
    placement of equal-length chunks; duplicate rows get separate slots. Empty input gives empty
    output. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    materialized = pin(
        chunks.select(col("length").cast("long"), struct("*").alias("piece"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    ranked = _rank_within_length(
        materialized, order_by, max(histogram.values(), default=0)
    )
    slots = np.array(
        list(packing_plan.assign_slots(packing_plan.plan_packing(histogram, capacity))),
        np.int64,
    )
    slot_columns = packing_plan.SlotRange._fields
    slot_table = pa.table(list(slots.reshape(-1, len(slot_columns)).T), slot_columns)
    # Safe to broadcast: the plan has a few patterns per length, so the capacity bounds its size.
    joined = ranked.join(
        broadcast(chunks.sparkSession.createDataFrame(slot_table)), "length"
    )
    assigned = joined.filter("rank >= first_rank AND rank < end_rank")
    passthrough_columns = chunks.drop("sequence_id", "offset").columns
    return assigned.select(
        *(col("piece")[name].alias(name) for name in passthrough_columns),
        expr("first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"),
        expr("first_offset + (rank - first_rank) % per_sequence * length AS offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with its ``tokens``, document ids and chunk offsets."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.tokens, X'', (joined, tokens) -> joined || tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(
    chunks: DataFrame, order_by: Sequence[str], max_count: int
) -> DataFrame:
    """Rank the chunks of each length from 0, using hash buckets to spread each length across tasks."""
    sort_keys = [col("piece")[name] for name in order_by]
    num_buckets = max(_BUCKETS, max_count // _BUCKET_ROWS)
    bucketed = chunks.withColumn("bucket", pmod(xxhash64(*sort_keys), num_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    counts = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = counts.select(
        "length", "bucket", (running_total - col("count")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy(*sort_keys)
    )
    joined = bucketed.join(bucket_offsets, ["length", "bucket"])
    return joined.select(
        "length", "piece", (col("earlier") + row_number - 1).alias("rank")
    )
