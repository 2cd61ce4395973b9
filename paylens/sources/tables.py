"""Parquet table writers. Tables with a row per state and period are partitioned by year.

Writers refuse to overwrite a folder that overlaps the DataFrame's own input, overlaps an additional
input passed as ``reads``, or contains anything but a table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, expr, struct, to_json

from paylens.sources.overlap import Input, require_writable

_PARTS_PER_YEAR = 32


def rebalance_by_year(rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows for writing to a year-partitioned table.

    The year key is salted because the data is skewed toward the latest year. The rebalance merges
    small partitions and splits large ones, producing evenly sized files. Sorting by quarter and
    state lets filters on either skip row groups.
    """
    sort_cols = [
        column for column in ("year", "quarter", "state") if column in rows.columns
    ]
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(sort_cols)}), {_PARTS_PER_YEAR}) AS _part"
    )
    return (
        salted_df.hint("rebalance", "year", "_part")
        .drop("_part")
        .sortWithinPartitions(*sort_cols)
    )


def write_by_year(rows: DataFrame, path: str, *reads: Input) -> None:
    """Overwrite the whole table at ``path``, partitioned by year. Empty input empties the table.

    There is no shuffle, so rows copied from a stored table keep their existing layout.
    """
    require_writable(rows.sparkSession, path, rows, *reads)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="year")


def replace_partitions(
    rows: DataFrame, path: str, keys: Sequence[str], partitions: Iterable[Sequence] = ()
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others in ``partitions``.

    The remaining partitions are untouched. New files are swapped in when the job commits, so a
    failed task leaves the table unchanged. The operation is idempotent.
    """
    observation = Observation()
    partition_json = to_json(struct(*keys), {"ignoreNullFields": "false"})
    observed_df = rows.observe(
        observation, collect_set(partition_json).alias("partitions")
    )
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(keys))
    written_partitions = {
        tuple(json.loads(values).values()) for values in observation.get["partitions"]
    }
    for values in set(map(tuple, partitions)) - written_partitions:
        folder = "/".join(f"{key}={value}" for key, value in zip(keys, values))
        rows.drop(*keys).limit(0).write.parquet(f"{path}/{folder}", mode="overwrite")


def in_partitions(keys: Sequence[str], partitions: Iterable[Sequence]) -> Column:
    """Build a predicate for rows in ``partitions``. Enables partition pruning on stored tables."""
    in_list = ", ".join(f"'{'/'.join(map(str, values))}'" for values in partitions)
    return expr(
        f"concat_ws('/', {', '.join(keys)}) IN ({in_list})" if in_list else "false"
    )


def collect_years(rows: DataFrame) -> list[int]:
    """Collect the distinct years in ``rows``. The result is small regardless of data volume."""
    return [row.year for row in rows.select("year").distinct().collect()]


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema of ``rows``, even if the table is empty."""
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def write_table(rows: DataFrame, path: str, *reads: Input) -> None:
    """Overwrite the unpartitioned table at ``path``."""
    require_writable(rows.sparkSession, path, rows, *reads)
    rows.write.parquet(path, mode="overwrite")


def write_and_reread(rows: DataFrame, path: str, *reads: Input) -> DataFrame:
    """Write ``rows`` with ``write_table`` and read the stored table back."""
    write_table(rows, path, *reads)
    return read_with_schema_of(rows, path)
