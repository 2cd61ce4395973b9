"""Exact grouped sums and helpers for combining results without a cross join."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from paylens.schema import MONEY_TOTAL


def sums(rows: DataFrame, *measures: str, **aliases: str) -> list[Column]:
    """Build sum expressions for ``measures``, which keep their names, and ``alias=column`` pairs.

    Monetary sums are cast to ``decimal(30,2)``, so repeated aggregation does not widen the type.
    """
    dtypes = dict(rows.dtypes)

    def build_sum_sql(measure: str) -> str:
        is_money = dtypes[measure].startswith("decimal")
        return (
            f"CAST(sum({measure}) AS {MONEY_TOTAL})" if is_money else f"sum({measure})"
        )

    outputs = {**{measure: measure for measure in measures}, **aliases}
    return [
        expr(f"{build_sum_sql(measure)} AS {name}") for name, measure in outputs.items()
    ]


def sum_by(
    rows: DataFrame, keys: Sequence[str], *measures: str, **aliases: str
) -> DataFrame:
    """Group by ``keys`` and aggregate with ``sums``. Empty ``keys`` produce a single row."""
    return rows.groupBy(*keys).agg(*sums(rows, *measures, **aliases))


def scalar_aggregate(rows: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate over ``rows`` as a scalar subquery for use in another DataFrame."""
    return rows.selectExpr(agg_expr).scalar()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row."""
    unioned = union_by_name(dfs)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())
