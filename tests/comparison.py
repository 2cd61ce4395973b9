"""Compare a DataFrame with DuckDB query results or expected rows, ignoring row order by default."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paylens.functions.arithmetic import RoundingMode
from paylens.schema import RAW_FILES, TABLES


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL over the tables of a warehouse folder."""
    with duckdb.connect() as connection:
        for table in (*TABLES.values(), RAW_FILES):
            path = Path(folder, f"{table.name}.parquet")
            if path.exists():
                files = path / "**/*.parquet" if path.is_dir() else path
                columns = ", ".join(table.columns)
                connection.sql(
                    f"CREATE VIEW {table.name} AS SELECT {columns} FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert rows to plain tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, without engine-specific precision and time zone."""
    return [
        (field.name, re.sub(r"\(\d+|\[.*", "", str(field.type)))
        for field in table.schema
    ]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual = as_tuples(actual)
    expected = as_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the columns and rows match the result of ``sql`` on the warehouse in ``folder``."""
    expected = run_sql(sql, folder)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def round_exact(
    value: Fraction, places: int, mode: RoundingMode = RoundingMode.AWAY
) -> float:
    """Round a fraction to ``places`` decimal places using exact arithmetic."""
    scaled = abs(value) * 10**places
    rounded = (
        round(scaled)
        if mode is RoundingMode.EVEN
        else math.floor(scaled + Fraction(1, 2))
    )
    return (rounded if value >= 0 else -rounded) / 10**places


def _sort_key(row: tuple) -> list:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in row]
    return [
        null_mask,
        exact_values,
        [value for value in row if isinstance(value, float)],
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
