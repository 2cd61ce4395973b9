"""Safety checks that every writer runs before an overwrite, since Spark empties the folder first.

The two checks are complementary. One compares the output path with the input paths. The other
inspects the folder's contents, which also protects inputs outside the query plan, such as a tree of
JSON files.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from paylens.schema import RAW_FILES, TABLES
from paylens.sources.files import count_matches, is_file, qualify_path, get_input_paths
from paylens.sources.warehouse import Source, table_path

# A job input: either a warehouse, including all of its tables, or a single DataFrame.
Input = Source | DataFrame

# Entries Spark writes to a table folder: part files, partition folders and hidden metadata files.
_TABLE_ENTRY_GLOBS = "part-*,*=*,_*,.*"


def require_writable(spark: SparkSession, path: str, *inputs: Input) -> None:
    """Raise ``ValueError`` if ``path`` overlaps an input or contains anything but a table."""
    require_no_overlap(spark, [path], *inputs)
    # A .parquet path may have been written by another tool, possibly as a single file.
    has_parquet_suffix = path.rstrip("/").endswith(".parquet")
    allowed_glob = f"{{{_TABLE_ENTRY_GLOBS}{',*.parquet' * has_parquet_suffix}}}"
    has_unexpected_entries = count_matches(spark, path, "*") > count_matches(
        spark, path, allowed_glob
    )
    if has_unexpected_entries or (is_file(spark, path) and not has_parquet_suffix):
        raise ValueError(f"The target must be new, empty or a table: {path}")


def require_warehouse_writable(
    spark: SparkSession, folder: str, *inputs: Input
) -> None:
    """Check all table paths for overlap up front, so a job fails before overwriting any table."""
    require_no_overlap(spark, [table_path(folder, name) for name in TABLES], *inputs)


def require_no_overlap(
    spark: SparkSession, paths: Iterable[str], *inputs: Input
) -> None:
    """Raise ``ValueError`` if any of ``paths`` equals, contains or is inside an input path."""
    source_paths = {
        source_path for source in inputs for source_path in _get_source_paths(source)
    }
    input_paths = [
        _canonicalize_path(spark, source_path) for source_path in sorted(source_paths)
    ]
    for path in paths:
        output_path = _canonicalize_path(spark, path)
        for input_path in input_paths:
            if input_path.startswith(output_path) or output_path.startswith(input_path):
                raise ValueError(
                    f"The target must differ from what is read: {path} meets {input_path}"
                )


def _get_source_paths(source: Input) -> list[str]:
    if isinstance(source, DataFrame):
        return get_input_paths(source)
    if isinstance(source, Mapping):
        return [path for df in source.values() for path in get_input_paths(df)]
    return [table_path(source, name) for name in (*TABLES, RAW_FILES.name)]


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with local symlinks resolved and a trailing slash."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    return f"{scheme}:{(os.path.realpath(location) if scheme == 'file' else location).rstrip('/')}/"
