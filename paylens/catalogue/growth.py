"""Catalogue queries for growth and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paylens.analytics import national, states, users
from paylens.functions.arithmetic import compound_growth
from paylens.operators.ranking import largest_first
from paylens.operators.totals import sum_by
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_table


def value_qoq(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarter-over-quarter growth in transaction value."""
    return _select_quarterly_trend(spark, source, "prev_amount AS prev_amt", "qoq_pct")


def value_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-over-year growth in transaction value."""
    yearly_growth = national.yearly_growth(spark, source).orderBy("year")
    return yearly_growth.selectExpr(
        "year", "txn_amount AS amt", "prev_amount AS prev", "yoy_pct"
    )


def moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four-quarter moving average of transaction value."""
    return _select_quarterly_trend(spark, source, "ma_4q")


def running_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return the running total of transaction value by quarter."""
    return _select_quarterly_trend(spark, source, "running_total")


def peak_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarter with the highest transaction value."""
    peak = national.peak_quarters(spark, source).filter("is_overall_peak")
    return peak.selectExpr("'peak' AS kind", *PERIOD, "amt")


def seasonal_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage uplift in mean transaction value from Q1 to Q4."""
    q4 = national.quarter_seasonality(spark, source).filter("quarter = 4")
    return q4.selectExpr("max(period_uplift_pct) AS q4_vs_q1_uplift_pct")


def year_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's share of all-time transaction value."""
    return (
        national.yearly_growth(spark, source)
        .select("year", "pct_of_all_time")
        .orderBy("year")
    )


def peak_quarter_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarter with the highest transaction value in each year."""
    return national.peak_quarters(spark, source).drop("is_overall_peak").orderBy("year")


def state_qoq(
    spark: SparkSession, source: Source, state: str | None = None
) -> DataFrame:
    """Return a state's quarter-over-quarter value growth. Defaults to the top state by value."""
    transactions = read_table(spark, source, "agg_transaction").filter(
        "state IS NOT NULL"
    )
    totals = sum_by(transactions, ["state"], "txn_amount")
    top_state = (
        totals.orderBy(largest_first("txn_amount", "state")).limit(1).select("state")
    )
    filtered = transactions.filter(
        col("state") == (top_state.scalar() if state is None else state)
    )
    trend = states.state_quarterly_growth(spark, {"agg_transaction": filtered})
    return trend.drop("state").orderBy(*PERIOD)


def users_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's peak quarterly count of registered users."""
    yearly_metrics = users.yearly_user_metrics(read_table(spark, source, "agg_user"))
    return yearly_metrics.select("year", "registered_users").orderBy("year")


def engagement_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's average quarterly app opens per user."""
    yearly_metrics = users.yearly_user_metrics(read_table(spark, source, "agg_user"))
    return yearly_metrics.select("year", "opens_per_user").orderBy("year")


def cagr(spark: SparkSession, source: Source) -> DataFrame:
    """Return the compound annual growth rate of value from the first year to the latest."""
    rate = compound_growth(
        "latest_year_value", "first_year_value", "latest_year - first_year"
    )
    history = national.history_summary(read_table(spark, source, "agg_transaction"))
    return history.select(rate.alias("cagr_pct"))


def _select_quarterly_trend(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    trend = national.national_trend(spark, source).orderBy(*PERIOD)
    return trend.selectExpr(*PERIOD, "txn_amount AS amt", *columns)
