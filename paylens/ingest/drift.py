"""Detect schema drift by tracking which JSON paths and types appear in deliveries, and when.

A load ignores new fields and reads a renamed measure as 0, so neither is visible in the facts. Here
each appears as a path and type with a late ``first_seen`` or an early ``last_seen``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, to_json

from paylens.ingest.documents import (
    filter_sections,
    map_files,
    split_by_parser,
    with_path_keys,
)
from paylens.ingest.json_cursor import Cursor, replace_lone_surrogates
from paylens.ingest.large_files import index_file
from paylens.operators.skew import repartition_with_skew_split
from paylens.operators.totals import union_by_name, sum_by
from paylens.runtime import pin
from paylens.sources.warehouse import Source, read_table

# Number of payload levels unnested in the JVM, one more than any section uses.
LEVELS = 6
# Target input bytes per task, regardless of the size of the delivery log.
TASK_BYTES = 32 << 20

# Minimum size assumed per file, which also bounds the number of small files per task.
_FILE_BYTES = 1024
# This object's keys are district names, which are data rather than schema.
_DISTRICTS = "$.hoverData"
_DELIVERY = ("delivery_id", "section", "modified_at")
_SHAPES = "array<struct<member_path: string, json_type: string, occurrences: bigint>>"
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# A non-empty array or object can be identified from its exploded children.
_TYPE_OF_PARENT = """IF(pos IS NOT NULL, IF(key IS NULL, 'array', 'object'),
    CASE left(schema_of_variant(parent), 4)
    WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
    WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END)"""


def payload_shapes(deliveries: DataFrame) -> DataFrame:
    """Return one row per section, ``member_path`` and ``json_type`` found in any usable delivery.

    A path is ``$`` followed by ``.name`` for each member and ``[]`` for each array element, with
    ``*`` replacing district names. ``occurrences`` counts the values and ``deliveries`` counts the
    deliveries containing them. Superseded deliveries are included and duplicates count once.
    ``first_seen`` and ``last_seen`` are their minimum and maximum ``modified_at``.

    Each task holds the counts for all its deliveries. These compress too well for Spark to size
    partitions from them, so the task count is derived from the input file sizes instead.
    """
    files = with_path_keys(filter_sections(deliveries)).select(*_DELIVERY, "content")
    num_tasks = _estimate_task_count(files)
    jvm_dfs = [
        split_by_parser(df)[0]
        for df in repartition_with_skew_split(files, ["delivery_id"], num_tasks)
    ]
    fallback_shapes = map_files(
        split_by_parser(files)[1], _infer_file_shapes, f"shapes {_SHAPES}"
    )
    shapes = union_by_name(
        [
            *map(_count_variant_shapes, jvm_dfs),
            fallback_shapes.selectExpr(*_DELIVERY, "inline(shapes)"),
        ]
    )

    # Count duplicate deliveries and divide them out, to avoid sorting file contents to deduplicate.
    duplicate_counts = (
        files.groupBy("delivery_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    group_keys = [*_DELIVERY, "member_path", "json_type"]
    return (
        sum_by(shapes.repartition(num_tasks, "delivery_id"), group_keys, "occurrences")
        .join(duplicate_counts, "delivery_id", "left")
        .groupBy("section", "member_path", "json_type")
        .agg(
            expr("sum(occurrences DIV coalesce(copies, 1)) AS occurrences"),
            expr("count(*) AS deliveries"),
            expr("min(modified_at) AS first_seen"),
            expr("max(modified_at) AS last_seen"),
        )
    )


def payload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ``payload_shapes`` for the warehouse's delivery log."""
    return payload_shapes(read_table(spark, source, "raw_files"))


def _estimate_task_count(files: DataFrame) -> int:
    (total_bytes,) = files.selectExpr(
        f"sum(greatest(length(content), {_FILE_BYTES}))"
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil((total_bytes or 0) / TASK_BYTES))


def _count_variant_shapes(documents: DataFrame) -> DataFrame:
    """Count the values in variant payloads by path and type.

    Unnesting produces one row per leaf, with its ancestors' paths and types. Each ancestor is
    counted once, on its first leaf. Values nested deeper than ``LEVELS`` are traversed as JSON text.
    """
    df = documents.selectExpr(*_DELIVERY, "payload AS value", "1 AS counts_from")
    level_columns = []
    for level in range(1, LEVELS + 1):
        parent_path = f"path_{level - 1}" if level_columns else "'$'"
        children = documents.sparkSession.tvf.variant_explode_outer(
            col("parent").outer()
        )
        path = f"""CASE WHEN pos IS NULL THEN NULL WHEN key IS NULL THEN {parent_path} || '[]'
                        WHEN {parent_path} = '{_DISTRICTS}' THEN {parent_path} || '.*'
                        ELSE {parent_path} || '.' || key END"""
        df = df.withColumnRenamed("value", "parent").lateralJoin(children)
        df = df.selectExpr(
            *_DELIVERY,
            *level_columns,
            f"{path} AS path_{level}",
            f"{_TYPE_OF_PARENT} AS type_{level - 1}",
            f"IF(pos > 0, {level}, counts_from) AS counts_from",
            "value",
        )
        level_columns += [f"path_{level}", f"type_{level - 1}"]
    remaining_json = to_json("value").alias("rest")
    leaves = pin(
        df.groupBy(*_DELIVERY, *level_columns, "counts_from", remaining_json).count()
    )

    stack_args = ", ".join(
        f"{level}, path_{level}, type_{level}" for level in range(1, LEVELS)
    )
    shallow_shapes = leaves.selectExpr(
        "*", f"stack({LEVELS - 1}, {stack_args}) (level, member_path, json_type)"
    )
    shallow_shapes = shallow_shapes.filter(
        "level >= counts_from AND member_path IS NOT NULL"
    )
    inferred_shapes = arrow_udf(_infer_value_shapes, _SHAPES)("rest", f"path_{LEVELS}")
    deep_shapes = leaves.filter("rest IS NOT NULL").select("*", inline(inferred_shapes))
    return union_by_name(
        shapes.selectExpr(
            *_DELIVERY, "member_path", "json_type", f"{occurrences} AS occurrences"
        )
        for shapes, occurrences in (
            (shallow_shapes, "count"),
            (deep_shapes, "count * occurrences"),
        )
    )


def _infer_file_shapes(text: str, section: str) -> Iterator[tuple]:
    index = index_file(text)
    if index.status == "ok":
        yield (_walk(Cursor(text, index.start), "$")[1:],)


def _infer_value_shapes(texts: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array(map(_walk, map(Cursor, texts.to_pylist()), paths.to_pylist()))


def _walk(cursor: Cursor, path: str) -> list[dict]:
    """Count the value at ``path`` and its descendants by path and type, listing the root first."""
    counts, paths = Counter(), [path]
    for depth, name, first_char in cursor.descendants():
        if depth:
            parent_path = paths[depth - 1]
            suffix = (
                "[]"
                if name is None
                else (
                    ".*"
                    if parent_path == _DISTRICTS
                    else f".{replace_lone_surrogates(name)}"
                )
            )
            paths[depth:] = [parent_path + suffix]
        counts[paths[-1], _TYPES.get(first_char, "number")] += 1
    return [
        {"member_path": path, "json_type": json_type, "occurrences": count}
        for (path, json_type), count in counts.items()
    ]
