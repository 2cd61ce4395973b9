"""Catalogue queries for national totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics import national, regions
from paylens.functions.arithmetic import ratio
from paylens.operators.periods import PeriodFilter, latest_period_totals
from paylens.operators.ranking import largest_first
from paylens.operators.totals import combine_single_rows, sum_by
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables


def totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time transaction value and volume."""
    transactions = read_table(spark, source, "agg_transaction")
    return sum_by(transactions, [], total_value="txn_amount", total_volume="txn_count")


def avg_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average ticket size (value per transaction)."""
    ticket_size = ratio("total_value", "total_volume")
    return totals(spark, source).select(ticket_size.alias("avg_ticket_value"))


def yearly_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction volume and value by year."""
    yearly_growth = national.yearly_growth(spark, source)
    return yearly_growth.select("year", "txn_count", "txn_amount").orderBy("year")


def quarter_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and average value by quarter of the year. The average is per fact row."""
    seasonality = national.quarter_seasonality(spark, source).orderBy("quarter")
    return seasonality.selectExpr(
        "quarter", "txn_amount", "avg_row_amount AS avg_state_amount"
    )


def coverage_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct states, years and quarter numbers in the transaction data."""
    return read_table(spark, source, "agg_transaction").selectExpr(
        *(f"count(DISTINCT {column}) AS {column}s" for column in ("state", *PERIOD))
    )


def latest_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction value and volume for the latest quarter."""
    period_totals = national.period_totals(read_table(spark, source, "agg_transaction"))
    return period_totals.drop("fact_rows").orderBy(*PERIOD, ascending=False).limit(1)


def region_value_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's share of total value. The total includes unknown states."""
    return (
        regions.region_share(spark, source, PeriodFilter())
        .selectExpr("region", "txn_amount", "national_pct AS pct_share")
        .orderBy(largest_first("txn_amount", "region"))
    )


def txn_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time transaction count divided by the latest quarter's registered users."""
    transactions, users = read_tables(spark, source, "agg_transaction", "agg_user")
    return combine_single_rows(
        sum_by(transactions, [], "txn_count"),
        latest_period_totals(users, "registered_users"),
    ).select(ratio("txn_count", "registered_users").alias("txn_per_user"))
