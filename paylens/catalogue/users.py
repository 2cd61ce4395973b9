"""Catalogue queries for user and device metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics import users
from paylens.operators.periods import latest_period_totals
from paylens.operators.ranking import largest_first
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_table


def latest_users(spark: SparkSession, source: Source) -> DataFrame:
    """How many users and app opens did the most recent quarter have?"""
    users_df = read_table(spark, source, "agg_user")
    return latest_period_totals(users_df, "registered_users", "app_opens")


def states_by_users(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Which states have the most users, summed over the latest year's quarters?"""
    return (
        users.top_states_by_users(spark, source, limit)
        .orderBy("position")
        .drop("position")
    )


def brand_share(spark: SparkSession, source: Source) -> DataFrame:
    """Which device brands did users have over the latest year?"""
    return users.device_brand_share(spark, source).orderBy(
        largest_first("users", "brand")
    )


def state_engagement(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """In which states do users open the app most often?"""
    return (
        users.state_engagement_leaders(spark, source, limit)
        .orderBy("position")
        .drop("position")
    )


def state_txn_per_user(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """In which states do users pay most often?"""
    top_states_df = users.state_txn_per_user(spark, source, limit)
    return top_states_df.orderBy("position").select("state_display", "txn_per_user")


def users_qoq(spark: SparkSession, source: Source) -> DataFrame:
    """How did the user base change from each quarter to the next?"""
    growth_df = users.user_quarterly_growth(spark, source).orderBy(*PERIOD)
    return growth_df.selectExpr(*PERIOD, "registered_users AS ru", "qoq_pct")
