"""Remove passages duplicated across documents using a word-level sparse suffix array.

Only suffixes at minimizer positions are retained, about one in sixteen. Spark sorts those whose
leading words occur in another document, each with its surrounding words. Adjacent suffixes are then
compared and their matches extended left and right. The result equals that of a full suffix array.

Suffixes with very common leading words are salted into buckets. Duplicates within a bucket are
resolved there. The rest are sorted again under a longer key, until no group needs to be split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paylens.llm.arrays import distinct, find, mark_run_starts
from paylens.llm.batches import (
    Columns,
    add_columns,
    flatten_list_array,
    to_list_array,
    map_partitions,
    map_slices,
    spread,
)
from paylens.llm.corpus import (
    join_annotations,
    broadcast_if_small,
    document_key,
    sanitize_text,
)
from paylens.llm.hot_keys import materialize_key_counts
from paylens.llm.suffixes import Anchors, MinimizerWindows
from paylens.llm.words import split_words
from paylens.runtime import pin, materialize_with_metrics

MIN_WORDS = 50
GROUP_SIZE = 512

_DOC_FIELD = "doc struct<doc_id: long, version: long>"
_SUFFIX_SCHEMA = f"key long, {_DOC_FIELD}, position int, extent int, owned long, before binary, after binary"
_SUFFIX_COLUMNS = ("key", "doc", "position", "extent", "owned", "before", "after")
# Number of windows per key in the first key extension. Later rounds use one key per window.
_WINDOWS_PER_KEY = 8
_COMPARE_BYTES = 4 << 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, with trailing whitespace, from ``text``.

    Adds ``spans``, a sorted array of ``(first_word, end_word, source_id)``, and ``removed_words``,
    replacing existing columns with those names. All rows are preserved, and empty input gives empty
    output. Null text stays null, and fully duplicated text becomes an empty string.
    """
    span = struct("first_word", "end_word", "source_id")
    spans_by_doc = find_repeated_spans(docs, min_words, group_size).groupBy("doc")
    doc_spans = spans_by_doc.agg(sort_array(collect_list(span)).alias("spans"))
    annotated, temp_col = join_annotations(docs, doc_spans, "40 * size(spans)")
    spans = col("spans")
    df = annotated.withColumn("spans", coalesce(col(temp_col)["spans"], array())).drop(
        temp_col
    )
    inputs = [
        when(size(spans) > 0, sanitize_text()),
        spans["first_word"],
        spans["end_word"],
    ]
    outputs = {
        "text": coalesce(temp_col, "text"),
        "removed_words": expr(
            "aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)"
        ),
    }
    return (
        add_columns(df, _remove_spans, inputs, f"{temp_col} string")
        .withColumns(outputs)
        .drop(temp_col)
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Find maximal spans covered by runs of ``min_words`` words that occur in an earlier document.

    Returns the document key ``doc``, ``first_word``, the exclusive ``end_word``, and ``source_id``,
    an earlier document containing part of the span. Words are split on ASCII whitespace and compared
    exactly. Earlier means a smaller ``doc_id``, nulls first, so the first occurrence is kept.
    Null and short texts have no spans, and exact duplicate rows count as one document.
    ``group_size``, the suffix count above which a group is split, does not affect the spans.
    """
    windows = MinimizerWindows(min_words)
    texts = docs.select(sanitize_text().alias("text"), document_key().alias("doc"))
    anchor_keys = pin(
        map_slices(texts, partial(_keys, windows), f"{_DOC_FIELD}, keys array<long>")
    )
    anchors = anchor_keys.select("doc", explode("keys").alias("key"))
    in_multiple_docs = F.min(xxhash64("doc")) < F.max(xxhash64("doc"))
    aggs = count("*").alias("count"), in_multiple_docs.alias("shared")
    key_counts, hot_keys = materialize_key_counts(
        anchors.groupBy("key").agg(*aggs).filter("shared"), "key"
    )
    shared_by_doc = hot_keys.join(anchors, key_counts, "left_semi").groupBy("doc")
    shared_keys = shared_by_doc.agg(collect_set("key").alias("keys"))
    df, temp_col = join_annotations(
        docs.select("doc_id", "text"), shared_keys, "8 * size(keys)"
    )
    candidates = df.filter(col(temp_col).isNotNull()).select(
        sanitize_text().alias("text"), f"{temp_col}.*"
    )
    suffixes = map_slices(
        candidates, partial(_extract_suffixes, windows), _SUFFIX_SCHEMA
    )
    bucket_counts = key_counts.selectExpr("key", f"ceil(count / {group_size}) AS parts")
    return _merged(
        reduce(
            DataFrame.union, _find_matches(suffixes, bucket_counts, windows, group_size)
        )
    )


def _find_matches(
    suffixes: DataFrame, parts: DataFrame, windows: MinimizerWindows, group_size: int
) -> Iterator[DataFrame]:
    """Yield matches from each sort-and-compare round until no split group has unresolved windows."""
    schema = f"{_SUFFIX_SCHEMA}, repeats boolean, first_word int, end_word int, source_id long"
    for stride in chain([_WINDOWS_PER_KEY], repeat(1)):
        skewed_keys = broadcast_if_small(parts.filter("parts > 1"))
        salted = suffixes.join(skewed_keys, "key", "left").selectExpr(
            "xxhash64(key, pmod(xxhash64(doc, key), parts)) AS group",
            "parts IS NOT NULL AS split",
            *_SUFFIX_COLUMNS,
        )
        ordered = spread(salted, "group").sortWithinPartitions("group", "after")
        compared = map_partitions(
            ordered, partial(_compare_suffixes, windows), schema, _COMPARE_BYTES
        )
        compared, metrics = materialize_with_metrics(
            compared, unsettled="count_if(owned != 0)"
        )
        yield compared.filter("repeats").select(
            "doc", "first_word", "end_word", "source_id"
        )
        if not metrics["unsettled"]:
            return
        suffixes = _with_longer_keys(
            compared.filter("owned != 0"), windows.slack, stride
        )
        # At most one document per bucket advances, so fewer buckets than documents ensures termination.
        bucket_count_sql = (
            f"ceil(least(count(*) / {group_size}, count(DISTINCT doc) / 2)) AS parts"
        )
        parts = suffixes.groupBy("key").agg(expr(bucket_count_sql))


def _with_longer_keys(suffixes: DataFrame, slack: int, stride: int) -> DataFrame:
    """Return one row per ``stride`` adjacent windows, keyed by all the words they share."""
    window_mask = f"owned & shiftleft({(1 << stride) - 1}L, reach)"
    offsets = f"explode(filter(sequence(0, {slack}, {stride}), reach -> ({window_mask}) != 0)) AS reach"
    before = "substring(before, 1, 4 * reach)"
    after = f"substring(after, 1, 4 * ({slack - stride + 1} - reach))"
    updates = {
        "key": expr(f"xxhash64(key, reach, {before}, {after})"),
        "owned": expr(window_mask),
    }
    return (
        suffixes.selectExpr("*", offsets).withColumns(updates).select(*_SUFFIX_COLUMNS)
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy("doc").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", col("first_word") > prev_max_end)
    with_span_ids = flagged.withColumn("span", count_if("opens").over(doc_window))
    aggs = (
        "min(first_word) first_word",
        "max(end_word) end_word",
        "min(source_id) source_id",
    )
    return with_span_ids.groupBy("doc", "span").agg(*map(expr, aggs)).drop("span")


def _keys(windows: MinimizerWindows, texts: pa.Array, docs: pa.Array) -> Columns:
    words = split_words(texts)
    anchors = windows.anchors(words)
    return docs, to_list_array(
        anchors.keys, np.searchsorted(anchors.positions, words.offsets)
    )


def _extract_suffixes(
    windows: MinimizerWindows, texts: pa.Array, docs: pa.Array, keys: pa.Array
) -> Columns:
    words = split_words(texts)
    anchors = windows.anchors(words)
    selected, _ = find(distinct(flatten_list_array(keys)[0]), anchors.keys)
    anchors = Anchors(*(column[selected] for column in anchors))
    row_indices = np.searchsorted(words.offsets, anchors.positions, "right") - 1
    window_masks = (2 << anchors.most_left) - (1 << anchors.least_left)
    positions = anchors.positions - words.offsets[row_indices]
    context = windows.flanks(words, anchors)
    return (
        anchors.keys,
        docs.take(row_indices),
        positions,
        anchors.extents,
        window_masks,
        *context,
    )


def _compare_suffixes(
    windows: MinimizerWindows, parts: Iterator[list[pa.Array]]
) -> Iterator[Columns]:
    """Yield suffixes with their matches and, for split groups, their unresolved windows."""
    for (
        groups,
        is_split,
        keys,
        docs,
        positions,
        extents,
        masks,
        before,
        after,
    ) in _rebatch_by_key(parts):
        doc_ids = docs.field("doc_id")
        sort_keys = np.asarray(docs.field("version")), np.asarray(
            doc_ids.fill_null(-(2**63))
        )
        order = np.lexsort(sort_keys)
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(
            mark_run_starts(*(column[order] for column in sort_keys))
        )

        result = windows.compare(
            np.asarray(groups), ranks, np.asarray(masks), before, after
        )
        unresolved = np.where(is_split, np.asarray(masks) & ~result.repeated, 0)
        unresolved_indices = pa.array(np.arange(len(ranks)), mask=unresolved == 0)
        starts = np.asarray(positions)
        ends = np.add(positions, extents)
        context = before.take(unresolved_indices), after.take(unresolved_indices)
        match = starts - result.left, ends + result.right, doc_ids.take(result.source)
        yield keys, docs, positions, extents, unresolved, *context, result.repeated != 0, *match


def _rebatch_by_key(parts: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
    """Rebatch so that consecutive rows with the same first-column value stay in one batch."""
    buffered: list[list[pa.Array]] = []
    for batch in parts:
        last_run_start = int(np.flatnonzero(mark_run_starts(np.asarray(batch[0])))[-1])
        if last_run_start:
            buffered.append([column[:last_run_start] for column in batch])
            yield [pa.concat_arrays(chunks) for chunks in zip(*buffered)]
            buffered = []
        buffered.append([column[last_run_start:] for column in batch])
    if buffered:
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffered)]


def _remove_spans(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> Columns:
    words = split_words(texts)
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        data = texts[row].as_buffer().to_pybytes()
        starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - words.origins[row]
        )
        offsets = np.append(starts, len(data))
        retained_ranges = zip(
            [0, *offsets[ends[row].as_py()]], [*offsets[firsts[row].as_py()], len(data)]
        )
        cleaned_texts[row] = b"".join(data[start:end] for start, end in retained_ranges)
    return [cleaned_texts]
