"""Time-based operators: period filters, latest-period lookups and lagged values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit

from paylens.operators.totals import scalar_aggregate, sum_by, sums
from paylens.schema import PERIOD

# Columns identifying the period filter that a result row belongs to. Null means "all".
FILTER_COLUMNS = ("filter_year", "filter_quarter")

VALID_QUARTER = "quarter BETWEEN 1 AND 4"


@dataclass(frozen=True)
class PeriodFilter:
    """A filter on year and quarter. Both are optional; a quarter alone matches across all years."""

    year: int | None = None
    quarter: int | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Return matching rows. The predicate is pushed down to the scan and prunes partitions."""
        for column, value in zip(PERIOD, (self.year, self.quarter)):
            if value is not None:
                df = df.filter(col(column) == value)
        return df

    def columns(self) -> dict[str, Column]:
        """Return this filter's values as literals keyed by ``FILTER_COLUMNS``."""
        values = (self.year, self.quarter)
        return {
            name: lit(value).cast("int") for name, value in zip(FILTER_COLUMNS, values)
        }


def sum_per_filter(
    df: DataFrame, period: PeriodFilter | None, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Sum ``measures`` by period filter and ``keys``.

    If ``period`` is ``None``, a single pass computes every filter that matches at least one row:
    each year and quarter pair, each year alone, each quarter alone, and no filter.
    """
    if period is not None:
        return sum_by(
            period.keep(df).withColumns(period.columns()),
            [*FILTER_COLUMNS, *keys],
            *measures,
        )
    period_sets = (PERIOD, ["year"], ["quarter"], [])
    grouped = df.groupingSets(
        [[*columns, *keys] for columns in period_sets], *PERIOD, *keys
    )
    return grouped.agg(*sums(df, *measures)).toDF(*FILTER_COLUMNS, *keys, *measures)


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Return the rows for the latest year in ``df``."""
    return df.filter(col("year") == scalar_aggregate(df, "max(year)"))


def is_latest_period(df: DataFrame) -> Column:
    """Return a predicate matching the latest year and quarter in ``df``.

    Year and quarter are compared separately to allow partition pruning on year.
    """
    latest = scalar_aggregate(
        df.select(*PERIOD).distinct(), "max(struct(year, quarter))"
    )
    return (col("year") == latest["year"]) & (col("quarter") == latest["quarter"])


def latest_period_totals(facts: DataFrame, *measures: str, **aliases: str) -> DataFrame:
    """Return one row of totals for the latest period, with nulls if ``facts`` is empty."""
    period_totals = sum_by(facts, PERIOD, *measures, **aliases)
    return period_totals.selectExpr(
        *(
            f"max_by({name}, struct(year, quarter)) AS {name}"
            for name in (*measures, *aliases)
        )
    )


def sum_first_and_last_year(
    facts: DataFrame, keys: Sequence[str], measure: str, skip_other_years: bool = False
) -> DataFrame:
    """Sum ``measure`` by ``keys`` into ``in_first_year`` and ``in_last_year``.

    Both years are taken from the whole table, so a group with no rows in one gets a null for it.
    ``skip_other_years`` prunes the years in between, which drops groups absent from both years.
    """
    with_bounds = facts.withColumn(
        "years", scalar_aggregate(facts, "struct(min(year) first, max(year) last)")
    )
    if skip_other_years:
        with_bounds = with_bounds.filter("year IN (years.first, years.last)")
    return with_bounds.groupBy(*keys).agg(
        expr(f"sum({measure}) FILTER (WHERE year = years.first) AS in_first_year"),
        expr(f"sum({measure}) FILTER (WHERE year = years.last) AS in_last_year"),
    )


def previous(
    column: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Return ``column`` from the previous row of a time series, skipping missing periods.

    A series has one row per period, so window size is bounded by the period count, not data volume.
    """
    return lag(column).over(Window.partitionBy(*within).orderBy(*order_by))
