"""Catalogue queries for state-level metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics import regions, states
from paylens.operators.ranking import largest_first
from paylens.sources.warehouse import Source


def top_states(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Which states have the most value?"""
    top_df = states.state_extremes(spark, source, limit).filter("kind = 'top'")
    return top_df.orderBy("position").select("state_display", "txn_amount", "txn_count")


def bottom_states(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Which states have the least value?"""
    bottom_df = states.state_extremes(spark, source, limit).filter("kind = 'bottom'")
    return bottom_df.orderBy("position").select("state_display", "txn_amount")


def state_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Where does each state rank by value? Ties share a rank and leave a gap after it."""
    return _get_states_by_value(spark, source).select(
        "state_display", "txn_amount", "value_rank"
    )


def state_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """What part of all value, unknown states included, falls to each state?"""
    return _get_states_by_value(spark, source).select(
        "state_display", "txn_amount", "market_share_pct"
    )


def state_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """How quickly does value add up from the largest state down?"""
    return _get_states_by_value(spark, source).selectExpr(
        "state_display", "txn_amount AS amt", "running_value", "cumulative_pct"
    )


def state_avg_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """How large is the average payment in each state?"""
    return states.state_avg_ticket(spark, source).orderBy("position").drop("position")


def latest_quarter_leaders(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Which states lead in the most recent quarter?"""
    latest_quarter_df = states.top_states_in_period(spark, source, limit=limit).filter(
        "is_latest"
    )
    return latest_quarter_df.orderBy("position").select("state_display", "txn_amount")


def above_average_states(spark: SparkSession, source: Source) -> DataFrame:
    """Which states have more value than the mean state?"""
    above_average_df = states.above_average_states(spark, source)
    return above_average_df.orderBy(largest_first("amt", "state_display")).drop("state")


def region_champions(spark: SparkSession, source: Source) -> DataFrame:
    """Which state leads each region?"""
    return regions.region_champions(spark, source).orderBy(
        largest_first("amt", "region")
    )


def fastest_states(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Which states have grown most since the first year?"""
    growth_df = states.fastest_states(spark, source, limit)
    return growth_df.orderBy("position").select("state_display", "growth_pct")


def _get_states_by_value(spark: SparkSession, source: Source) -> DataFrame:
    return states.state_pareto(spark, source).orderBy(
        largest_first("txn_amount", "state_display")
    )
