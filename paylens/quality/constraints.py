"""Validate the warehouse's declared constraints after writing, since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paylens.ingest.dimensions import read_star_schema
from paylens.operators.periods import VALID_QUARTER
from paylens.operators.skew import filter_by_keys
from paylens.operators.totals import union_by_name, sum_by
from paylens.schema import DIM_DATE, DIM_STATE, FACTS, TABLES, Table
from paylens.sources.warehouse import Source

FOREIGN_KEYS = (
    *((fact, DIM_STATE) for fact in FACTS),
    *((fact, DIM_DATE) for fact in ("agg_transaction", "agg_user", "agg_insurance")),
)

# Maximum length of each text column, in characters.
TEXT_WIDTHS = {
    "state": 64,
    "state_display": 96,
    "region": 24,
    "zone": 24,
    "quarter_label": 12,
    "period_months": 12,
    "category": 48,
    "brand": 32,
    "district": 96,
    "pincode": 12,
}

_ALL_KEY_COLUMNS = sorted({column for table in TABLES.values() for column in table.key})
_ALL_VALUE_COLUMNS = sorted(
    {column for table in TABLES.values() for column in table.values}
)


def key_uniqueness_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys in each table, using null-safe comparison.

    ``surplus_rows`` counts rows beyond the first for each key. ``exact_repeats`` counts the subset
    that are exact duplicates, which suggests a double load rather than measures split across rows.

    Most keys are unique, so a first pass shuffles only key hashes, and only rows with a duplicate
    hash are compared in full. A hash collision adds a candidate but cannot affect the counts.
    """
    tables = read_star_schema(spark, source)
    combined_df = union_by_name(
        _to_common_schema(tables[name], table) for name, table in TABLES.items()
    )
    duplicate_hashes = (
        combined_df.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    duplicate_counts = (
        filter_by_keys(combined_df, duplicate_hashes, "left_semi")
        .groupBy("table_name", *_ALL_KEY_COLUMNS, *_ALL_VALUE_COLUMNS)
        .count()
        .groupBy("table_name", *_ALL_KEY_COLUMNS)
        .agg(
            expr("bigint(sum(count) > 1) AS repeated_keys"),
            expr("sum(count) - 1 AS surplus_rows"),
            expr("sum(count - 1) AS exact_repeats"),
        )
    )
    row_counts = [
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in TABLES
    ]
    count_cols = ("row_count", "repeated_keys", "surplus_rows", "exact_repeats")
    checks = sum_by(
        union_by_name([duplicate_counts, *row_counts]), ["table_name"], *count_cols
    ).fillna(0)
    return checks.selectExpr("*", "repeated_keys = 0 AS passed")


def _to_common_schema(df: DataFrame, table: Table) -> DataFrame:
    """Add ``table_name`` and ``key_hash`` so all tables can be unioned and checked in one job."""
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"xxhash64('{table.name}', {', '.join(table.key)}) AS key_hash",
        "*",
    )


def foreign_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows and distinct orphan keys for each fact-to-dimension foreign key.

    Null keys count as orphans. Facts are pre-aggregated by key, so only distinct keys are joined.
    """
    tables = read_star_schema(spark, source)
    return union_by_name(
        tables[fact]
        .groupBy(*parent.key)
        .count()
        .join(tables[parent.name], list(parent.key), "left_anti")
        .selectExpr(
            f"'{fact}' AS table_name",
            f"'{parent.name}' AS parent",
            "coalesce(sum(count), 0) AS orphan_rows",
            "count(*) AS orphan_keys",
            "count(*) = 0 AS passed",
        )
        for fact, parent in FOREIGN_KEYS
    )


def column_constraint_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count constraint violations per table, column and rule. Each table is scanned once."""
    tables = read_star_schema(spark, source)
    checks = union_by_name(
        _count_violations(tables[name], table) for name, table in TABLES.items()
    )
    return checks.selectExpr("*", "violations = 0 AS passed")


def _count_violations(df: DataFrame, table: Table) -> DataFrame:
    counts_sql = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule, count_if({predicate}) AS violations)"
        for column, rule, predicate in _column_rules(table)
    )
    return df.selectExpr(f"array({counts_sql}) AS checks").selectExpr(
        f"'{table.name}' AS table_name", "inline(checks)"
    )


def _column_rules(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield (column, rule name, SQL predicate matching violations) for each rule of a table."""
    for column in table.columns:
        yield column, "not_null", f"{column} IS NULL"
        if column in TEXT_WIDTHS:
            yield column, "max_length", f"length({column}) > {TEXT_WIDTHS[column]}"
    if table is DIM_DATE:
        yield "quarter", "quarter_range", f"NOT {VALID_QUARTER}"
    if table.name == "agg_transaction":
        for column in table.values:
            yield column, "non_negative", f"{column} < 0"
