"""Create, read and overwrite warehouse tables in the Spark catalog."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from paylens.runtime import get_shared_folder, unique_name
from paylens.schema import COLUMN_TYPES, FACTS, TABLES, Table
from paylens.sources.files import make_folder, qualify_path
from paylens.sources.overlap import require_writable
from paylens.sources.tables import rebalance_by_year
from paylens.sources.warehouse import table_path


@dataclass(frozen=True)
class Target:
    """A warehouse load destination: the data ``folder`` and its catalog ``database``."""

    folder: str
    database: str = "paylens"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.database):
            raise ValueError(f"{self.database!r} is not a valid database name.")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Target:
        """Return a uniquely named target on shared storage."""
        name = unique_name("warehouse")
        return cls(f"{get_shared_folder(spark)}/{name}", name)

    def table(self, name: str) -> str:
        """Return the database-qualified name of a warehouse table."""
        return f"`{self.database}`.{name}"


def ensure_schema(spark: SparkSession, target: Target) -> None:
    """Create the database and its twelve tables if they do not exist. Idempotent.

    Tables with schema drift are dropped and recreated. They are external, so no files are deleted.
    """
    folder = qualify_path(spark, target.folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.database}` LOCATION ?", [folder])
    location = unquote(spark.catalog.getDatabase(target.database).locationUri)
    if qualify_path(spark, location) != folder:
        raise ValueError(
            f"Database {target.database} lies at {location}, not at {folder}."
        )

    for name, table in TABLES.items():
        if _has_schema_drift(spark, target, table):
            spark.sql(f"DROP TABLE {target.table(name)}")
        make_folder(spark, table_path(folder, name))
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {target.table(name)} ({table.ddl})
                USING parquet OPTIONS (partitionOverwriteMode 'static')
                {"PARTITIONED BY (year)" if name in FACTS else ""} LOCATION ?""",
            [table_path(folder, name)],
        )


def replace_table(df: DataFrame, target: Target, name: str) -> None:
    """Overwrite the entire table with ``df``. An empty DataFrame truncates the table."""
    require_writable(df.sparkSession, table_path(target.folder, name), df)
    output_df = rebalance_by_year(df) if name in FACTS else df
    target_columns = df.sparkSession.table(target.table(name)).columns
    output_df.selectExpr(*target_columns).write.insertInto(
        target.table(name), overwrite=True
    )


def read_catalog_tables(spark: SparkSession, target: Target) -> dict[str, DataFrame]:
    """Return the twelve warehouse tables by name, usable as a source for any analysis."""
    return {
        name: spark.table(target.table(name)).selectExpr(*table.columns)
        for name, table in TABLES.items()
    }


def _has_schema_drift(spark: SparkSession, target: Target, table: Table) -> bool:
    name = target.table(table.name)
    expected_types = {column: COLUMN_TYPES[column] for column in table.columns}
    return (
        spark.catalog.tableExists(name)
        and dict(spark.table(name).dtypes) != expected_types
    )
