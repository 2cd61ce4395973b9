"""Read and write warehouse tables in a relational database through Spark's JDBC source.

Executors load a staging table, which is then indexed and swapped with the live table in one
transaction. If a load fails at any point, readers see either the old or the new tables and views.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, pmod
from pyspark.sql.types import StringType, StructField, StructType

from paylens.runtime import (
    is_single_process,
    materialize_with_metrics,
    run_concurrently,
    unique_name,
)
from paylens.schema import FACTS, PERIOD, TABLES
from paylens.sources.database_schema import (
    INDEXES,
    KEY_BYTES,
    KEY_COLUMNS,
    VIEW_TABLES,
    VIEWS,
    dialect_of,
    view_definitions,
)

# Tables stored in the database. The calendar is derived from them.
STORED_TABLES = (*FACTS, "dim_state")

# Bucket column and bucket count. Rows are hashed evenly into buckets for parallel reads.
_LOT, _LOTS = "row_lot", 1 << 20
_STAGING = "{}_staging".format
_RETIRED = "{}_retired".format
_MAX_LOAD_ATTEMPTS = 3
_SETTING_PREFIX = "spark.paylens.jdbc."
_ENV_VAR_PREFIX = "PAYLENS_JDBC_"
_ROWS_PER_ROUND_TRIP = "10000"
# The embedded database is temporary, so it need not sync or rotate its log eagerly.
_EMBEDDED_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.logSwitchInterval": str(2**27),
    "derby.storage.checkpointInterval": str(2**27),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` caps the number of concurrent connections per table."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(self, df: DataFrame, name: str) -> None:
        """Atomically overwrite the table ``name`` with ``df``."""
        self.replace_all(df.sparkSession, {name: df})

    def replace_all(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Atomically create or replace several tables, with their indexes and views.

        Staging tables left by an interrupted load are overwritten. Only one load may run at a time.
        """
        run_concurrently(spark, lambda name: self.stage(tables[name], name), tables)
        self.swap_in(spark, tables)

    def stage(self, df: DataFrame, name: str) -> None:
        """Load and index the staging table for ``name`` without affecting readers.

        String columns are stored as ``VARCHAR`` unless a value is too long to index. In that case
        the column gets the database's unbounded type, and indexes and views use ``<column>_key``
        instead, where oversized values are truncated and suffixed with their SHA-256 hash.
        """
        spark = df.sparkSession
        dialect = dialect_of(self.url)
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        bucketed_df, metrics = materialize_with_metrics(
            df.withColumn(_LOT, pmod(F.hash(monotonically_increasing_id()), _LOTS)),
            size="count(*)",
            nulls=f"collect_set({_null_columns(string_cols)})",
            **{
                column: f"any(octet_length({column}) > {KEY_BYTES})"
                for column in string_cols
            },
        )
        short_keys = {
            f"{column}_key": _shorten_key(column)
            for column in KEY_COLUMNS
            if metrics.get(column)
        }
        keyed_df = bucketed_df.withColumns(short_keys)
        varchar_cols = [
            column for column in (*string_cols, *short_keys) if not metrics.get(column)
        ]
        column_types = ", ".join(
            f"{column} VARCHAR({KEY_BYTES})" for column in varchar_cols
        )
        dfs = (
            [keyed_df]
            if dialect.takes_null_texts
            else _split_by_null_columns(keyed_df, string_cols, metrics["nulls"])
        )
        self._fill(dfs, _STAGING(name), metrics["size"], column_types)

        bucket_index_cols = (
            _LOT,
            *(column for column in PERIOD if column in df.columns),
        )
        for columns in (bucket_index_cols, *INDEXES.get(name, ())):
            index = unique_name(f"ix_{name}_{columns[0]}")
            keys = ", ".join(
                dialect.key(column, keyed_df.columns) for column in columns
            )
            self.execute(spark, [f"CREATE INDEX {index} ON {_STAGING(name)} ({keys})"])

    def swap_in(self, spark: SparkSession, names: Collection[str]) -> None:
        """Replace the live tables with their staging tables and recreate the views."""
        dialect = dialect_of(self.url)
        existing = self.objects(spark)
        replaced = [name for name in names if name in existing]
        staging_renames = [(_STAGING(name), name) for name in names]
        if dialect.rolls_back_definitions:
            statements = [f"DROP VIEW {view}" for view in VIEWS if view in existing]
            statements += [f"DROP TABLE {name}" for name in replaced]
            statements += [dialect.rename.format(*rename) for rename in staging_renames]
        else:
            # Without transactional DDL, use an atomic multi-table rename. Views resolve by name.
            renames = [*((name, _RETIRED(name)) for name in replaced), *staging_renames]
            drop_retired = f"DROP TABLE IF EXISTS {', '.join(map(_RETIRED, names))}"
            statements = [
                drop_retired,
                f"RENAME TABLE {', '.join(map(' TO '.join, renames))}",
                drop_retired,
            ]
        if existing.union(names).issuperset(VIEW_TABLES):
            statements += self._view_statements(spark, names)
        self.execute(spark, statements)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table or view, cast to its declared schema.

        Each connection reads one range of the bucket index, so the table is scanned once and split
        evenly regardless of data skew. An externally loaded fact table is partitioned by its count
        column modulo the number of connections. Numeric filters, such as a period, are pushed down.
        """
        read_jdbc = partial(spark.read.jdbc, self.url, properties=self._read_options)
        df, dialect, num_partitions = (
            read_jdbc(name),
            dialect_of(self.url),
            self.connections,
        )
        if index := _LOT in df.columns and self._lot_index(spark, name):
            # Spark's built-in range partitioning also matches nulls, forcing one full index scan.
            bucket_col = dialect.quoted(_LOT)
            bounds = [_LOTS * n // num_partitions for n in range(num_partitions + 1)]
            predicates = [
                f"{bucket_col} >= {start} AND {bucket_col} < {end}"
                for start, end in pairwise(bounds)
            ]
            subquery = f"(SELECT * FROM {name} {dialect.index_hint.format(index)}) lots"
            df = read_jdbc(subquery, predicates=predicates)
        elif name in FACTS:
            (count_col,) = (
                column for column in df.columns if column.lower() == FACTS[name].count
            )
            partition_expr = (
                f"COALESCE(ABS(MOD({dialect.quoted(count_col)}, {num_partitions})), 0)"
            )
            df = read_jdbc(
                name,
                predicates=[f"{partition_expr} = {n}" for n in range(num_partitions)],
            )
        schema = StructType.fromDDL(VIEWS.get(name) or TABLES[name].ddl)
        return df.selectExpr(*map(_cast_to_declared_type, schema))

    def warehouse(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the stored tables as a read-only source for any analysis, report or check."""
        return {name: self.read(spark, name) for name in STORED_TABLES}

    def objects(self, spark: SparkSession) -> set[str]:
        """Return the lowercase names of the database's tables and views."""
        with self._connection(spark) as connection:
            namespace = connection.getCatalog(), connection.getSchema()
            result_set = connection.getMetaData().getTables(*namespace, "%", None)
            return {
                name.lower() for (name,) in _iter_result_rows(result_set, "TABLE_NAME")
            }

    def indexes(self, spark: SparkSession, name: str) -> dict[str, list[str]]:
        """Return the columns of each index on a table, keyed by index name."""
        columns_by_index = {}
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            namespace = (connection.getCatalog(), None)
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            result_set = metadata.getIndexInfo(*namespace, stored_name, False, True)
            for index, column in _iter_result_rows(
                result_set, "INDEX_NAME", "COLUMN_NAME"
            ):
                columns_by_index.setdefault(index, []).append(column)
        return columns_by_index

    def has_lots(self, spark: SparkSession, name: str) -> bool:
        """Return whether a table has the bucket index needed for a single-pass parallel read."""
        return self._lot_index(spark, name) is not None

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Run statements in one transaction."""
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)
            connection.commit()

    def _fill(
        self, dfs: list[DataFrame], table: str, size: int, column_types: str
    ) -> None:
        """Load ``dfs`` into ``table``, retrying if the row count does not match ``size``.

        Spark reruns a task that is lost after its commit, which can insert duplicate rows.
        """
        options = {
            **self.options,
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "numPartitions": str(self.connections),
            "createTableOptions": dialect_of(self.url).table_options,
            **({"createTableColumnTypes": column_types} if column_types else {}),
        }
        count_query = f"(SELECT COUNT(*) AS arrived FROM {table}) counted"
        for _ in range(_MAX_LOAD_ATTEMPTS):
            for i, df in enumerate(dfs):
                writer = df.sortWithinPartitions(_LOT).write
                writer.jdbc(self.url, table, "append" if i else "overwrite", options)
            count_df = df.sparkSession.read.jdbc(
                self.url, count_query, properties=self._read_options
            )
            if count_df.first()[0] == size:
                return
        raise RuntimeError(
            f"{table} never held exactly the {size} rows that were sent."
        )

    def _view_statements(
        self, spark: SparkSession, staged_names: Collection[str]
    ) -> Iterator[str]:
        dialect = dialect_of(self.url)
        read_jdbc = partial(spark.read.jdbc, self.url, properties=self._read_options)
        tables = {
            name: read_jdbc(_STAGING(name) if name in staged_names else name)
            for name in VIEW_TABLES
        }
        queries = view_definitions(
            dialect, {name: df.columns for name, df in tables.items()}
        )
        create_clause = (
            "CREATE VIEW"
            if dialect.rolls_back_definitions
            else "CREATE OR REPLACE VIEW"
        )
        for view, ddl in VIEWS.items():
            columns = ", ".join(map(dialect.quoted, StructType.fromDDL(ddl).names))
            yield f"{create_clause} {view} ({columns}) AS {queries[view]}"

    def _lot_index(self, spark: SparkSession, name: str) -> str | None:
        indexes = self.indexes(spark, name).items()
        return next((index for index, columns in indexes if columns[0] == _LOT), None)

    @property
    def _read_options(self) -> dict[str, str]:
        return {**self.options, "fetchsize": _ROWS_PER_ROUND_TRIP}

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a connection from Spark's connection factory. Uncommitted work is rolled back."""
        sql = spark._jvm.org.apache.spark.sql
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def read_jdbc_warehouse(spark: SparkSession) -> dict[str, DataFrame]:
    """Read the configured database as a warehouse, using only its connection settings."""
    return require_database(spark).warehouse(spark)


def require_database(spark: SparkSession) -> Database:
    """Return the configured database, or raise ``RuntimeError`` if there is none."""
    database = get_configured_database(spark)
    if database is None:
        raise RuntimeError(
            f"Set {_SETTING_PREFIX}url or {_ENV_VAR_PREFIX}URL to name a database."
        )
    return database


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.paylens.jdbc.*`` or ``PAYLENS_JDBC_*``, if any.

    ``url`` is required, ``connections`` is optional, and all others, such as ``user`` and
    ``password``, are passed through as JDBC options. Session settings override environment
    variables and preserve key case, since some databases have case-sensitive option names.
    """
    env_options = _extract_prefixed_options(os.environ, _ENV_VAR_PREFIX)
    options = {name.lower(): value for name, value in env_options.items()}
    options.update(_extract_prefixed_options(spark.conf.getAll, _SETTING_PREFIX))
    if "url" not in options:
        return None
    url = options.pop("url")
    connections = options.pop("connections", Database.connections)
    return Database(url, options, int(connections))


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, or an embedded Derby database that is deleted on exit.

    An embedded database starts no server, so only a local session's own tasks can reach it.
    """
    database = get_configured_database(spark)
    if database:
        yield database
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {_SETTING_PREFIX}url to a database that all executors can reach."
        )

    folder = tempfile.mkdtemp(prefix="paylens-database-")
    url = f"jdbc:derby:{folder}/warehouse"
    java = spark._jvm.java
    settings = {**_EMBEDDED_SETTINGS, "derby.stream.error.file": f"{folder}/derby.log"}
    for name, value in settings.items():
        java.lang.System.setProperty(name, value)
    try:
        yield Database(f"{url};create=true")
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        shutil.rmtree(folder)


def _extract_prefixed_options(
    settings: Mapping[str, str], prefix: str
) -> dict[str, str]:
    return {
        name.removeprefix(prefix): settings[name]
        for name in settings
        if name.startswith(prefix)
    }


def _shorten_key(column: str) -> Column:
    # A character takes at most four bytes, and the hex digest takes 64.
    shortened_expr = f"left({column}, {(KEY_BYTES - 64) // 4}) || sha2({column}, 256)"
    return expr(f"IF(octet_length({column}) > {KEY_BYTES}, {shortened_expr}, {column})")


def _null_columns(columns: Iterable[str]) -> str:
    """Build a SQL expression that lists which of ``columns`` are null in a row."""
    name_exprs = [f"IF({column} IS NULL, '{column}', NULL)" for column in columns]
    return f"concat_ws({', '.join([repr(' '), *name_exprs])})"


def _split_by_null_columns(
    df: DataFrame, string_cols: Iterable[str], null_patterns: Iterable[str]
) -> list[DataFrame]:
    """Split ``df`` by which string columns are null, dropping those columns from each split.

    The split with no null strings comes first.
    """
    return [
        df.filter(f"{_null_columns(string_cols)} = '{pattern}'").drop(
            *(
                f"{column}{suffix}"
                for column in pattern.split()
                for suffix in ("", "_key")
            )
        )
        for pattern in sorted({"", *null_patterns})
    ]


def _cast_to_declared_type(column: StructField) -> str:
    """Build a SQL expression that casts a column to its declared type.

    A database collation may ignore case, accents or trailing spaces. String columns are therefore
    wrapped in a no-op function that prevents predicate pushdown, so Spark evaluates their filters.
    """
    if column.dataType == StringType():
        return f"substring({column.name}, 1) AS {column.name}"
    return f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"


def _iter_result_rows(result_set: JavaObject, *columns: str) -> Iterator[list[str]]:
    with closing(result_set):
        while result_set.next():
            yield [result_set.getString(column) for column in columns]
