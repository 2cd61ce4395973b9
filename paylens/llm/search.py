"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within the input partitions, so no text is shuffled. Document frequencies and mean
document length are corpus-wide, which makes scores comparable and the merge exact. Query blocks are
cross-joined with the shards in waves that grow by a factor of 8. Each wave uses every query's
current k-th best score as its initial threshold, so it prunes from the first window and returns
only a few hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    desc,
    expr,
    row_number,
    spark_partition_id,
    struct,
)

from paylens.llm.arrays import narrowed, lengths_to_offsets, pack, unpack
from paylens.llm.batches import Columns, map_partitions, map_slices
from paylens.llm.corpus import sanitize_text
from paylens.llm.hot_keys import HotKeys
from paylens.llm.wand import QueryBlock, Searcher, Shard
from paylens.llm.words import split_terms
from paylens.runtime import pin, materialize_with_metrics

SHARD_DOCS = 4096
BLOCK_TERMS = 1_000_000

_SHARD_WORDS = 2_500_000
_SHARDS_PER_TASK = 3
_LOW_32_MASK = (1 << 32) - 1
_WAVE_FRACTIONS = [8.0**-power for power in range(8, -1, -1)]
_HITS_SCHEMA = "query_id long, doc_id long, score double, block int"


@dataclass(frozen=True)
class Index:
    """Serialized index shards on shared storage, with corpus-wide statistics."""

    shards: DataFrame
    documents: int
    words: int
    shard_count: int
    wave_ends: list[int]

    @classmethod
    def build(cls, docs: DataFrame, shard_docs: int = SHARD_DOCS) -> Index:
        """Index the full text of each document by its lowercased alphanumeric tokens.

        Null or empty text counts as a document of length 0. Rows with a null id are dropped.
        Duplicate rows are indexed and returned as separate documents. Other columns are ignored,
        and an empty index returns no results.
        """
        texts = docs.select(
            sanitize_text().alias("text"), col("doc_id").cast("long")
        ).dropna()
        schema = "shard binary, documents long, words long"
        shards = map_partitions(
            texts, partial(_build_shards, shard_docs=shard_docs), schema
        )
        shards, metrics = materialize_with_metrics(
            shards.withColumn("lot", crc32("shard")),
            documents="coalesce(sum(documents), 0)",
            words="coalesce(sum(words), 0)",
            shard_count="count(*)",
            wave_ends=f"approx_percentile(lot, array({', '.join(map(repr, _WAVE_FRACTIONS))}))",
        )
        return cls(shards, **metrics)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top ``k`` ``(query_id, rank, doc_id, score)`` rows per ``(query_id, text)``.

        A term's weight is its count in the query times ``ln(1 + (N - df + 0.5) / (df + 0.5))``.
        Scores have six decimal places, and ties are broken by ascending id. Only documents that
        share a term with the query are returned, so null or empty queries return no rows. Queries
        with a null id are dropped. For duplicate ids, the lexicographically smallest text is used.
        """
        weights, metrics = materialize_with_metrics(
            self._weights(queries), terms="count(*)"
        )
        top_k = queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int")
        block_count = max(1, math.ceil(metrics["terms"] / block_terms))
        # Queries with the same most frequent term (e.g. in one language) share most posting lists.
        partitioned = weights.repartitionByRange(block_count, "topic", "query_id").drop(
            "topic"
        )
        with_block_id = partitioned.withColumn("block", spark_partition_id())
        blocks = pin(map_partitions(with_block_id, _block, "block int, queries binary"))
        search_fn = partial(
            _search_shards,
            k=k,
            k1=k1,
            b=b,
            mean_length=self.words / max(self.documents, 1),
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")

        for wave in self._waves() if metrics["terms"] else ():
            kth_hits = top_k.filter(col("rank") == k).groupBy("block")
            thresholds = kth_hits.agg(
                collect_list(struct("query_id", "score")).alias("floors")
            )
            query_blocks = blocks.join(thresholds, "block", "left").repartitionById(
                block_count, "block"
            )
            # Cross join shards with query blocks without broadcasting either side.
            tiles = wave.join(query_blocks.hint("shuffle_replicate_nl"))
            hits = map_partitions(tiles, search_fn, _HITS_SCHEMA).union(
                top_k.drop("rank")
            )
            top_k = pin(
                hits.withColumn("rank", row_number().over(rank_window)).filter(
                    f"rank <= {k}"
                )
            )
        return top_k.select("query_id", "rank", "doc_id", "score")

    def _weights(self, queries: DataFrame) -> DataFrame:
        valid_queries = queries.select(
            col("query_id").cast("long"), sanitize_text().alias("text")
        ).dropna()
        deduplicated = valid_queries.groupBy("query_id").agg(
            F.min("text").alias("text")
        )
        texts = deduplicated.select("text", "query_id")
        query_terms = map_slices(
            texts,
            _extract_query_terms,
            "query_id long, term long, count int, topic long",
        )
        shard_terms = map_slices(
            self.shards.select("shard"), _extract_vocabulary, "term long, holders long"
        )
        doc_freqs = pin(shard_terms.groupBy("term").agg(F.sum("holders").alias("df")))
        idf_sql = f"ln(1 + ({self.documents} - df + 0.5D) / (df + 0.5D))"
        hot_terms = HotKeys(
            query_terms.groupBy("term").count(), "term", most=queries.count()
        )
        joined = hot_terms.join(query_terms, doc_freqs)
        return joined.selectExpr(
            "query_id", "term", "count", f"{idf_sql} AS rarity", "topic"
        )

    def _waves(self) -> Iterator[DataFrame]:
        fraction_by_end = dict(zip(self.wave_ends, _WAVE_FRACTIONS))
        for (prev_end, prev_fraction), (end, fraction) in pairwise(
            [(-1, 0), *fraction_by_end.items()]
        ):
            task_count = math.ceil(
                (fraction - prev_fraction) * self.shard_count / _SHARDS_PER_TASK
            )
            wave = self.shards.filter(f"lot > {prev_end} AND lot <= {end}")
            yield wave.repartitionById(
                task_count, expr(f"int(lot % {task_count})")
            ).select("shard")


def _build_shards(
    parts: Iterator[list[pa.Array]], shard_docs: int
) -> Iterator[Columns]:
    for batches in _batch_by_shard(parts, shard_docs):
        shard = Shard.of(*map(np.concatenate, zip(*batches)))
        yield [pack(shard)], [len(shard.doc_ids)], [shard.lengths.sum()]


def _batch_by_shard(
    parts: Iterator[list[pa.Array]], shard_docs: int
) -> Iterator[list[tuple]]:
    """Buffer tokenized documents, flushing at a shard's document or word limit."""
    buffer, doc_count, word_count = [], 0, 0
    for texts, doc_ids in parts:
        while len(texts):
            capacity = shard_docs - doc_count
            buffer.append(_tokenize_documents(texts[:capacity], doc_ids[:capacity]))
            texts = texts[capacity:]
            doc_ids = doc_ids[capacity:]
            doc_count = doc_count + len(buffer[-1][0])
            word_count = word_count + len(buffer[-1][2])
            if doc_count == shard_docs or word_count >= _SHARD_WORDS:
                yield buffer
                buffer, doc_count, word_count = [], 0, 0
    if buffer:
        yield buffer


def _tokenize_documents(
    texts: pa.Array, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = split_terms(texts)
    return np.array(ids), np.diff(tokens.offsets), tokens.hashes.view(np.int64)


def _extract_vocabulary(packed: pa.Array) -> Columns:
    shards = [Shard(*unpack(shard)) for shard in packed.to_pylist()]
    doc_freqs = [np.diff(shard.offsets.astype(np.int64)) for shard in shards]
    return np.concatenate([shard.terms for shard in shards]), np.concatenate(doc_freqs)


def _extract_query_terms(texts: pa.Array, query_ids: pa.Array) -> Columns:
    query_index = Shard.of(*_tokenize_documents(texts, query_ids))
    terms = np.repeat(query_index.terms, np.diff(query_index.offsets))
    most_frequent = np.zeros(len(texts), np.int64)
    sort_keys = query_index.counts.astype(np.int64) << 32 | terms & _LOW_32_MASK
    np.maximum.at(most_frequent, query_index.docs, sort_keys)
    topics = most_frequent[query_index.docs] & _LOW_32_MASK
    return query_index.doc_ids[query_index.docs], terms, query_index.counts, topics


def _block(parts: Iterator[list[pa.Array]]) -> Iterator[Columns]:
    """Serialize a partition as one query block. An empty partition yields nothing."""
    if columns := [np.concatenate(chunks) for chunks in zip(*parts)]:
        row_query_ids, row_terms, counts, idfs, block_ids = columns
        order = np.argsort(row_query_ids)
        query_ids, query_sizes = np.unique(row_query_ids, return_counts=True)
        terms, first_indices, term_indices, query_freqs = np.unique(
            row_terms, True, True, True
        )
        entries = (
            lengths_to_offsets(query_sizes),
            narrowed(term_indices)[order],
            narrowed(counts)[order],
        )
        block = QueryBlock(
            query_ids, terms, idfs[first_indices], narrowed(query_freqs), *entries
        )
        yield block_ids[:1], [pack(block)]


def _search_shards(
    parts: Iterator[list[pa.Array]], k: int, **scoring: float
) -> Iterator[Columns]:
    for shard, block_id, queries, kth_scores in (
        tile for part in parts for tile in zip(*part)
    ):
        block = QueryBlock(*unpack(queries.as_py()))
        thresholds = np.zeros(len(block.query_ids))
        if kth_scores.is_valid:
            query_ids, scores = map(np.asarray, kth_scores.values.flatten())
            thresholds[np.searchsorted(block.query_ids, query_ids)] = scores
        for hits in Searcher(Shard(*unpack(shard.as_py())), block, **scoring).top(
            thresholds, k
        ):
            yield *hits, np.full(len(hits[0]), block_id.as_py())
