"""Exact and fuzzy line deduplication using a deletion-neighbourhood join, in pure Spark SQL.

Two lines within ``max_edits`` edits become equal when up to that many characters are deleted from
each. Deletion variants are therefore hashed and joined on the hash, and the resulting candidates
are verified by edit distance.

For the default of one edit, the same idea is first applied to blocks as a prefilter: two such lines
are equal once the block containing the edit is deleted from both. A block is pruned if no other
line shares its context (the text outside the block), since none of its variants could match. Blocks
are subdivided until they are a few characters long, which limits the number of variants and the
cost of very long lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    left,
    length,
    levenshtein,
    lit,
    md5,
    posexplode_outer,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from paylens.llm.corpus import join_annotations, broadcast_if_small, document_key
from paylens.llm.hot_keys import HotKeys, filter_duplicate_keys
from paylens.runtime import pin, materialize_with_metrics

_TRIM_CHARS = " \t\r"
_BLOCKS, _BLOCK_CHARS = 16, 16
# Round lengths down to a multiple of this so that most near-duplicates get the same block boundaries.
_LENGTH_BUCKET_SIZE = 8


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Remove lines found by ``find_duplicate_lines`` from ``text`` and add a ``removed_lines`` count.

    All rows are preserved, and empty input gives empty output. Null text stays null, and text with
    every line removed becomes an empty string. An existing ``removed_lines`` column is overwritten;
    all other columns are preserved.
    """
    annotated, annotation_col = _with_line_numbers(
        docs, find_duplicate_lines(docs, max_edits, min_length)
    )
    removed_numbers = col(annotation_col)["numbers"]

    def rebuild_text(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(
            transform(retained_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the split to a lambda argument so it runs once wherever the optimiser inlines the expression.
    deduplicated_text = transform(array(split("text", "\n")), rebuild_text)[0]
    output_columns = {
        "text": when(removed_numbers.isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "removed_lines": coalesce(array_size(removed_numbers), lit(0)),
    }
    return annotated.withColumns(output_columns).drop(annotation_col)


def find_original_versions(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the ``originals`` that appear in ``docs`` with lines removed.

    A document with the same id does not match if it has any line absent from the original. Only
    line hashes are shuffled.
    """
    line_hashes = transform(split("text", "\n"), lambda line: F.hash(line))
    current_hashes = docs.select(col("doc_id").cast("long"), line_hashes.alias("left"))
    original_hashes = originals.select(
        document_key().alias("doc"), line_hashes.alias("whole")
    )
    joined = original_hashes.join(current_hashes, col("doc.doc_id") == col("doc_id"))
    shortened = joined.filter(
        "size(left) < size(whole) AND size(array_except(left, whole)) = 0"
    )
    matched_keys = broadcast_if_small(shortened.select("doc"))
    texts = originals.select("doc_id", "text")
    return texts.join(matched_keys, document_key() == col("doc"), "left_semi")


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Return the location of every line within ``max_edits`` character edits of an earlier line.

    The location, ``place``, is a document key and a zero-based line number. Lines are ordered by
    ``doc_id`` (nulls first), then line number; the earlier line may itself be a duplicate. Leading
    and trailing spaces, tabs and carriage returns are ignored, and blank lines are skipped. Lines
    shorter than ``min_length`` require an exact match. Identical rows count as one document.

    With more than one edit, a line has roughly ``length ** max_edits`` variants, which is only
    practical for short lines.
    """
    line = col("line")
    half_hashes = when(length(line) >= min_length, _half_context_hashes(line))
    digest = unhex(md5(line)).alias("digest")
    fingerprints = pin(
        _explode_lines(docs).select("place", digest, half_hashes.alias("halves"))
    )
    earliest = fingerprints.groupBy("digest").agg(
        F.min(struct("place", "halves")).alias("first")
    )
    unique_lines = pin(earliest.select("first.*"))
    exact_duplicates = fingerprints.select("place").join(
        unique_lines.select("place"), "place", "left_anti"
    )
    if max_edits == 0:
        return exact_duplicates
    if max_edits == 1:
        candidates = _filter_shared_contexts(
            unique_lines.select("place", explode("halves").alias("context"))
        )
        segments = _find_candidate_segments(_get_lines_at(docs, candidates))
    else:
        eligible_lines = _get_lines_at(docs, unique_lines.filter("halves IS NOT NULL"))
        segments = pin(
            eligible_lines.selectExpr("place", "0L AS context", "line AS segment")
        )
    return exact_duplicates.union(
        _find_near_duplicate_segments(segments, max_edits)
    ).distinct()


def _explode_lines(docs: DataFrame) -> DataFrame:
    doc_lines = docs.select(
        document_key().alias("doc"), split("text", "\n").alias("lines")
    )
    return _normalize_lines(
        doc_lines.select("doc", posexplode_outer("lines").alias("number", "line"))
    )


def _get_lines_at(docs: DataFrame, locations: DataFrame) -> DataFrame:
    annotated, annotation_col = _with_line_numbers(
        docs.select("doc_id", "text"), locations
    )
    matched_docs = annotated.filter(col(annotation_col).isNotNull())
    doc_lines = matched_docs.select(
        f"{annotation_col}.*", split("text", "\n").alias("lines")
    )
    extract_lines_expr = (
        "inline(transform(numbers, n -> struct(n AS number, lines[n] AS line)))"
    )
    return _normalize_lines(doc_lines.selectExpr("doc", extract_lines_expr))


def _normalize_lines(lines: DataFrame) -> DataFrame:
    location = struct("doc", "number")
    trimmed = btrim("line", lit(_TRIM_CHARS))
    non_blank = lines.filter(col("line").rlike(f"[^{_TRIM_CHARS}]"))
    return non_blank.select(location.alias("place"), trimmed.alias("line"))


def _with_line_numbers(docs: DataFrame, locations: DataFrame) -> tuple[DataFrame, str]:
    line_numbers = (
        locations.select("place.*")
        .groupBy("doc")
        .agg(collect_set("number").alias("numbers"))
    )
    return join_annotations(docs, line_numbers, "4 * size(numbers)")


def _length_buckets(line: Column) -> Column:
    """Return the possible length buckets of a pair's shorter line: this line's length or one less."""
    lengths = length(line), length(line) - 1
    return array_distinct(
        array(*((n - n % _LENGTH_BUCKET_SIZE).cast("long") for n in lengths))
    )


def _split_around_block(
    segment: Column, span: Column, block_idx: Column, num_blocks: Column
) -> list[Column]:
    """Return the prefix and suffix around a block, measured from each end to tolerate an insertion."""
    prefix_length = floor(span * block_idx / num_blocks)
    suffix_length = span - floor(span * (block_idx + 1) / num_blocks)
    return [
        left(segment, prefix_length.cast("int")),
        right(segment, suffix_length.cast("int")),
    ]


def _half_context_hashes(line: Column) -> Column:
    def hash_contexts(span: Column) -> Column:
        contexts = [
            _split_around_block(line, span, lit(half), lit(2)) for half in (0, 1)
        ]
        return array(
            *(
                xxhash64(span, lit(half), *context)
                for half, context in enumerate(contexts)
            )
        )

    return flatten(transform(_length_buckets(line), hash_contexts))


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    return filter_duplicate_keys(df, "context", "left_semi")


def _find_candidate_segments(lines: DataFrame) -> DataFrame:
    """Return short segments whose surrounding context matches another line's, with the context hash."""
    bucketed = lines.withColumn("span", explode(_length_buckets(col("line"))))
    segments = bucketed.selectExpr(
        "place", "span AS context", "span", "line AS segment"
    )
    while True:
        segments, metrics = materialize_with_metrics(segments, span="max(span)")
        if (metrics["span"] or 0) <= _BLOCK_CHARS:
            return segments
        num_blocks = expr(f"greatest(1, least({_BLOCKS}, ceil(span / {_BLOCK_CHARS})))")
        blocks = segments.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        prefix, suffix = _split_around_block(
            col("segment"), col("span"), col("block"), num_blocks
        )
        context_length = "length(head) + length(tail)"
        segments = _filter_shared_contexts(
            blocks.withColumns({"head": prefix, "tail": suffix}).selectExpr(
                "place",
                "xxhash64(context, block, head, tail) AS context",
                f"span - ({context_length}) AS span",
                f"substring(segment, length(head) + 1, length(segment) - ({context_length})) AS segment",
            )
        )


def _find_near_duplicate_segments(segments: DataFrame, max_edits: int) -> DataFrame:
    """Return the locations of segments within ``max_edits`` of an earlier one with the same context.

    Segments that produce the same variant from the same deletion positions align identically with
    any third segment, so only the earliest is joined. This bounds the join fan-out for any group.
    """
    variants = segments.selectExpr(
        "*", "segment AS variant", "array(length(segment)) AS deletions", "1 AS at"
    )
    for _ in range(max_edits):
        # Deleting at the position past the end is a no-op.
        positions = variants.withColumn(
            "at", expr("explode(sequence(at, length(variant) + 1))")
        )
        variants = positions.withColumns(
            {
                "variant": expr("left(variant, at - 1) || substring(variant, at + 1)"),
                "deletions": expr("array_append(deletions, at)"),
            }
        )
    keyed = variants.selectExpr(
        "xxhash64(context, variant) key", "deletions", "place", "segment"
    )
    earliest = keyed.groupBy("key", "deletions").agg(
        expr("min(struct(place, segment)) AS other"), count("*").alias("count")
    )
    earliest, metrics = materialize_with_metrics(
        earliest.drop("deletions"), most="sum(count)"
    )
    hot_keys = HotKeys(
        earliest.groupBy("key").agg(F.sum("count").alias("count")), "key", **metrics
    )
    joined = hot_keys.join(keyed, earliest.drop("count")).filter("other.place < place")
    return joined.filter(
        levenshtein("segment", "other.segment", max_edits) >= 0
    ).select("place")
