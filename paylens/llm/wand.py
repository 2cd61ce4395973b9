"""Per-shard inverted index and block-max WAND search for a batch of queries.

WAND scores a document only if the sum of its terms' upper bounds reaches the k-th best score so
far. Block-max WAND (Ding and Suel, 2011) takes those bounds from the posting list block that
contains the document. This implementation vectorizes the check over a window of documents and many
queries instead of advancing cursors one posting at a time. Short posting lists are read in full,
since their exact scores are the tightest bounds. For long lists the index stores block maxima and
skip pointers, and a window's postings are decoded only once a query containing the term passes the
check for that window. Documents are numbered by descending length, which tightens the block bounds
and raises the thresholds early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import (
    find,
    narrowed,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    mark_run_starts,
)

# Scores are rounded so that identical documents tie regardless of summation order.
SCORE_DECIMALS = 6

# Documents in a window are assigned to its blocks round-robin.
_BLOCKS, _BLOCK_DOCS = 32, 4
_WINDOW_DOCS = _BLOCKS * _BLOCK_DOCS
# A posting list is long if reading it would touch more than this fraction of query-document pairs.
_LONG_LIST_FRACTION = 2e-3
_MAX_LONG_LISTS = 1024
# Block maxima (one byte each) are stored only for terms found in at least 1 in this many documents.
_FREQUENT_TERM_THRESHOLD = 48
_SATURATED_COUNT = 255
_ROW_POSTINGS = 8
_QUERIES_PER_STEP = 768
# Single-precision sums are scaled up by more than their worst-case rounding error.
_APPROX_SCORE_MARGIN = 1.0001
_TIE_TOLERANCE = 10.0**-SCORE_DECIMALS


class Shard(NamedTuple):
    """Inverted index over one shard of the corpus.

    Term i occurs ``counts[j]`` times in document ``docs[j]``, for j in
    ``offsets[i]:offsets[i + 1]``. For the term ``frequent[f]``, window w starts at offset
    ``skips[w, f]`` of its posting list, and ``peaks[w, b, f]`` is its maximum term frequency in
    block b, capped at ``_SATURATED_COUNT``.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    skips: np.ndarray
    peaks: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray
    ) -> Shard:
        """Build the index from the concatenated ``word_hashes`` of all documents."""
        order = np.lexsort((doc_ids, -lengths))
        encoded = pa.array(word_hashes).dictionary_encode()
        hash_order = np.argsort(np.asarray(encoded.dictionary))
        keys = (np.argsort(hash_order) * len(order))[np.asarray(encoded.indices)]
        keys += np.repeat(np.argsort(order), lengths)
        keys.sort()
        run_starts = np.flatnonzero(mark_run_starts(keys))
        terms, docs = np.divmod(keys[run_starts], len(order))
        offsets = lengths_to_offsets(np.bincount(terms))
        postings = offsets, docs, np.diff(run_starts, append=len(keys))
        index_arrays = map(
            narrowed, (*postings, *_build_block_max_index(*postings, len(order)))
        )
        return cls(
            doc_ids[order],
            lengths[order],
            np.asarray(encoded.dictionary)[hash_order],
            *index_arrays,
        )


class QueryBlock(NamedTuple):
    """A batch of queries in compressed sparse row layout.

    Term ``terms[places[j]]`` occurs ``counts[j]`` times in query i, for j in
    ``offsets[i]:offsets[i + 1]``.
    """

    query_ids: np.ndarray
    terms: np.ndarray
    rarities: np.ndarray  # corpus-wide inverse document frequency of each term
    askers: np.ndarray  # number of queries in the batch that contain each term
    offsets: np.ndarray
    places: np.ndarray
    counts: np.ndarray


class Searcher:
    """Searches one shard for a batch of queries, decoding posting lists on demand."""

    def __init__(
        self, shard: Shard, queries: QueryBlock, k1: float, b: float, mean_length: float
    ):
        self._shard = shard
        self._block = queries
        self._k1 = k1
        self._windows = len(shard.peaks)
        self._damping = k1 * (1 - b + b * shard.lengths / mean_length)
        self.windows_scored = self.windows_skipped = self.postings_decoded = 0
        matched, shard_terms = find(shard.terms, queries.terms)
        starts, sizes = np.zeros((2, len(queries.terms)), np.int64)
        starts[matched], sizes[matched] = (
            shard.offsets[shard_terms],
            np.diff(shard.offsets)[shard_terms],
        )

        candidates, frequent_indices = find(shard.frequent, shard_terms)
        fractions = (
            (sizes * queries.askers)[matched[candidates]]
            / len(shard.doc_ids)
            / len(queries.query_ids)
        )
        selected = np.argsort(-fractions)[
            : min(np.count_nonzero(fractions > _LONG_LIST_FRACTION), _MAX_LONG_LISTS)
        ]
        long_lists = matched[candidates[selected]]
        frequent_indices = frequent_indices[selected]
        self._skips = starts[long_lists] + shard.skips[:, frequent_indices]
        self._block_maxima = self._greatest_impacts(
            shard.peaks.take(frequent_indices, axis=2)
        )
        self._table = np.zeros((self._windows, _WINDOW_DOCS, len(long_lists)))
        self._rough_table = np.zeros(self._table.shape, np.float32)
        self._is_decoded = np.zeros((self._windows, len(long_lists)), bool)

        # Short lists are padded to whole rows, because NumPy gathers rows faster than scalars.
        sizes[long_lists] = 0
        row_offsets = lengths_to_offsets(-(-sizes // _ROW_POSTINGS))
        self._docs = np.zeros((row_offsets[-1], _ROW_POSTINGS), shard.docs.dtype)
        self._impacts = np.zeros(self._docs.shape)
        slots = ranges(row_offsets[:-1] * _ROW_POSTINGS, sizes)
        self._docs.ravel()[slots], self._impacts.ravel()[slots] = self._decode(
            starts, sizes
        )

        columns = np.full(len(sizes), -1)
        columns[long_lists] = np.arange(len(long_lists))
        self._lists = np.column_stack(
            [columns, row_offsets[:-1], np.diff(row_offsets)]
        ).astype(np.int32)

    def top(self, min_scores: np.ndarray, k: int) -> Iterator[list[np.ndarray]]:
        """Yield query ids, doc ids and scores of each query's top ``k`` reaching its minimum."""
        queries = self._block
        for start in range(0, len(min_scores), _QUERIES_PER_STEP):
            offsets = queries.offsets[start : start + _QUERIES_PER_STEP + 1]
            term_indices = queries.places[offsets[0] : offsets[-1]].astype(np.int64)
            weights = (
                queries.rarities[term_indices]
                * queries.counts[offsets[0] : offsets[-1]]
            )
            columns, row_starts, row_counts = self._lists.take(term_indices, axis=0).T
            # Terms without a long list map to the extra last column, which is discarded.
            long_weights = np.zeros((len(offsets) - 1, self._table.shape[2] + 1))
            long_weights[offsets_to_row_indices(offsets), columns] = weights
            short_scores = self._read_short_lists(
                row_starts, row_counts, weights, offsets - offsets[0]
            )
            rows, docs, scores = self._walk(
                long_weights[:, :-1],
                short_scores,
                min_scores[start:][: len(long_weights)],
                k,
            )
            yield _top_k_per_query(
                queries.query_ids[start + rows], self._shard.doc_ids[docs], scores, k
            )

    def _greatest_impacts(self, max_tf: np.ndarray) -> np.ndarray:
        """Bound each long list's impact per block, using max term frequency and min doc length."""
        padded = np.pad(self._damping, (0, -len(self._damping) % _WINDOW_DOCS), "edge")
        min_norm = -_block_maxima(
            -padded.astype(np.float32).reshape(self._windows, -1, 1)
        )
        saturation = np.where(
            max_tf == _SATURATED_COUNT, 1, max_tf / np.maximum(max_tf + min_norm, 1)
        )
        return np.concatenate(saturation * np.float32(self._k1 + 1))

    def _decode(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and BM25 impacts for the given posting ranges."""
        indices = ranges(starts, sizes)
        self.postings_decoded += len(indices)
        docs = self._shard.docs[indices]
        counts = self._shard.counts[indices]
        return docs, counts / (counts + self._damping.take(docs)) * (self._k1 + 1)

    def _decode_window(self, window: int, weights: np.ndarray) -> None:
        """Decode this window of each long list used by ``weights``, unless already cached."""
        lists = np.flatnonzero(~self._is_decoded[window] & (weights.sum(axis=0) > 0))
        starts, ends = self._skips[window : window + 2, lists]
        docs, impacts = self._decode(starts, ends - starts)
        rows = (docs % _WINDOW_DOCS).astype(np.int64)
        indices = rows * weights.shape[1] + np.repeat(lists, ends - starts)
        self._table[window].ravel()[indices] = self._rough_table[window].ravel()[
            indices
        ] = impacts
        self._is_decoded[window, lists] = True

    def _read_short_lists(
        self,
        row_starts: np.ndarray,
        row_counts: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the partial scores from short lists, shaped (query, window, document)."""
        rows = ranges(row_starts, row_counts)
        row_weights = np.repeat(weights, row_counts)
        scores = np.empty((len(offsets) - 1, self._windows * _WINDOW_DOCS))
        for query_scores, (start, end) in zip(
            scores, pairwise(lengths_to_offsets(row_counts)[offsets].tolist())
        ):
            products = self._impacts.take(rows[start:end], axis=0).ravel()
            products *= row_weights[start:end].repeat(_ROW_POSTINGS)
            docs = self._docs.take(rows[start:end], axis=0).ravel()
            query_scores[:] = np.bincount(docs, products, len(query_scores))
        return scores.reshape(len(scores), self._windows, _WINDOW_DOCS)

    def _walk(
        self,
        weights: np.ndarray,
        short_scores: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan the windows, scoring those whose upper bound reaches a query's threshold.

        Windows are scored in single precision, then rescored exactly if they may reach it.
        """
        approx_weights = weights.astype(np.float32)
        bounds = (approx_weights @ self._block_maxima.T).reshape(-1, _BLOCKS)
        bounds += _block_maxima(short_scores.reshape(-1, _WINDOW_DOCS))
        bounds = (
            bounds.max(axis=1).reshape(len(weights), self._windows)
            * _APPROX_SCORE_MARGIN
        )

        top_scores = np.zeros((len(weights), k))
        thresholds = np.maximum(min_scores - _TIE_TOLERANCE, np.finfo(float).tiny)
        hits = []
        for window in range(self._windows):
            active = np.flatnonzero(bounds[:, window] >= thresholds)
            self.windows_scored += len(active)
            self.windows_skipped += len(weights) - len(active)
            active_weights = approx_weights[active]
            self._decode_window(window, active_weights)
            approx_scores = (
                active_weights @ self._rough_table[window].T
                + short_scores[active, window]
            )
            active = active[
                approx_scores.max(axis=1) * _APPROX_SCORE_MARGIN >= thresholds[active]
            ]
            scores = (
                weights[active] @ self._table[window].T + short_scores[active, window]
            )
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k, axis=1
            )[:, -k:]
            thresholds = np.maximum(thresholds, top_scores[:, 0] - _TIE_TOLERANCE)
            rows, columns = np.nonzero(scores >= thresholds[active, None])
            hits.append(
                (active[rows], window * _WINDOW_DOCS + columns, scores[rows, columns])
            )
        rows, docs, scores = map(np.concatenate, zip(*hits))
        meets_threshold = scores >= thresholds[rows]
        return (
            rows[meets_threshold],
            docs[meets_threshold],
            scores[meets_threshold].round(SCORE_DECIMALS),
        )


def _build_block_max_index(
    offsets: np.ndarray, docs: np.ndarray, counts: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's frequent terms with their skip pointers and block maxima."""
    sizes = np.diff(offsets)
    num_windows = -(-num_docs // _WINDOW_DOCS)
    frequent = np.flatnonzero(
        (sizes * _FREQUENT_TERM_THRESHOLD >= num_docs) & (sizes > 1)
    )
    indices = ranges(offsets[frequent], sizes[frequent])
    term_offsets = lengths_to_offsets(sizes[frequent])
    term_freqs = np.zeros((num_windows * _WINDOW_DOCS, len(frequent)), np.uint8)
    term_freqs[docs[indices], offsets_to_row_indices(term_offsets)] = np.minimum(
        counts[indices], _SATURATED_COUNT
    )
    term_freqs = term_freqs.reshape(num_windows, _WINDOW_DOCS, len(frequent))
    skips = np.pad(
        np.count_nonzero(term_freqs, axis=1).cumsum(axis=0), ((1, 0), (0, 0))
    )
    return frequent, skips, _block_maxima(term_freqs)


def _block_maxima(windows: np.ndarray) -> np.ndarray:
    """Reduce axis 1 from per-document values to per-block maxima."""
    return reduce(np.maximum, np.split(windows, _BLOCK_DOCS, axis=1))


def _top_k_per_query(
    query_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((doc_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[ranks < k]] for column in (query_ids, doc_ids, scores)]
