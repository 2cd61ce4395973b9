"""Warehouse table readers.

A warehouse is either a folder with one ``<table>.parquet`` file or directory per table, or a
mapping from table name to DataFrame. Every analysis accepts both, so the same code runs on files,
catalog tables, a JDBC database or DataFrames built in a notebook.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paylens.schema import RAW_FILES, TABLES
from paylens.sources.files import exists

Source = str | os.PathLike | Mapping[str, DataFrame]

_READABLE_TABLES = {**TABLES, RAW_FILES.name: RAW_FILES}


def table_path(folder: str | os.PathLike, name: str) -> str:
    """Return the path of the table ``name`` in a warehouse folder."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema-inference job."""
    if isinstance(source, Mapping):
        return source[name]
    table = _READABLE_TABLES[name]
    df = spark.read.schema(table.ddl).parquet(table_path(source, name))
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df if tuple(df.columns) == table.columns else df.select(*table.columns)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, source, name) for name in names]


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the table ``name`` exists in the warehouse."""
    if isinstance(source, Mapping):
        return name in source
    return exists(spark, table_path(source, name))


def fingerprint_table(spark: SparkSession, source: Source, name: str) -> str:
    """Return a fingerprint for change detection. For stored tables, reads only the file listing."""
    if isinstance(source, Mapping):
        df = source[name]
    else:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        df = reader.load(table_path(source, name)).drop("content")
    return "{}:{}".format(*df.selectExpr("count(*)", "sum(xxhash64(*) * 1BD)").first())


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV table with a header row, failing on a mismatched header or malformed row."""
    return spark.read.csv(
        path,
        TABLES[name].ddl,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
