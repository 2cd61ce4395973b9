"""User, engagement and device analyses.

Registered users are a snapshot metric. Summing across quarters counts each user once per quarter,
which is suitable for ranking locations but is not a distinct user count. Functions that do this
note it in their docstrings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from paylens.functions.arithmetic import (
    RoundingMode,
    growth,
    percent,
    ratio,
    rounded_growth,
    rounded_percent,
    rounded_ratio,
)
from paylens.operators.medians import find_middle_values
from paylens.operators.periods import filter_latest_year, is_latest_period, previous
from paylens.operators.places import top_states, sum_by_geography, sum_per_state
from paylens.operators.ranking import largest_first, top_n
from paylens.operators.totals import scalar_aggregate, union_by_name, sum_by, sums
from paylens.runtime import pin
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables

_USAGE = ("registered_users", "app_opens")


def user_quarterly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return national users and app opens per quarter, with user growth and opens per user."""
    totals = sum_by(read_table(spark, source, "agg_user"), PERIOD, *_USAGE)
    return totals.withColumn("prev_users", previous("registered_users", PERIOD)).select(
        *PERIOD,
        *_USAGE,
        rounded_growth("registered_users", "prev_users").alias("qoq_pct"),
        rounded_ratio("app_opens", "registered_users", 1, RoundingMode.EVEN).alias(
            "opens_per_user"
        ),
        lead("year").over(Window.orderBy(*PERIOD)).isNull().alias("is_latest"),
    )


def yearly_user_metrics(users: DataFrame) -> DataFrame:
    """Return each year's peak quarterly user count and average quarterly app opens per user."""
    return (
        sum_by(users, PERIOD, *_USAGE)
        .groupBy("year")
        .agg(
            F.max("registered_users").alias("registered_users"),
            ratio("sum(app_opens)", "sum(registered_users)").alias("opens_per_user"),
        )
    )


def user_yearly_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak users, engagement, user growth and transaction value growth by year."""
    users, transactions = read_tables(spark, source, "agg_user", "agg_transaction")
    user_growth = (
        yearly_user_metrics(users)
        .withColumn("prev_users", previous("registered_users", ["year"]))
        .withColumn("user_growth_pct", growth("registered_users", "prev_users"))
        .drop("prev_users")
    )
    value_growth = (
        sum_by(transactions, ["year"], "txn_amount")
        .withColumn("prev_amount", previous("txn_amount", ["year"]))
        .select("year", growth("txn_amount", "prev_amount").alias("value_growth_pct"))
    )
    return user_growth.join(value_growth, "year", "left")


def top_states_by_users(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the top states by registered users, summed over the latest year's quarters."""
    users, states = read_tables(spark, source, "agg_user", "dim_state")
    totals = sum_by_geography(
        filter_latest_year(users), states, ["state_display"], "registered_users"
    )
    return top_n(totals, limit, largest_first("registered_users", "state_display"))


def state_engagement_leaders(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the top states by app opens per user, with both summed over all quarters."""
    users, states = read_tables(spark, source, "agg_user", "dim_state")
    engagement = (
        sum_by_geography(users, states, ["state_display"], *_USAGE)
        .filter("registered_users > 0")
        .select(
            "state_display",
            ratio("app_opens", "registered_users").alias("opens_per_user"),
        )
    )
    return top_n(engagement, limit, largest_first("opens_per_user", "state_display"))


def state_txn_per_user(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top states by all-time transactions per user.

    Users are summed over the latest year's quarters.
    """
    transactions, users, states = read_tables(
        spark, source, "agg_transaction", "agg_user", "dim_state"
    )
    facts = union_by_name([transactions, filter_latest_year(users)])
    txn_per_user = (
        sum_by(facts, ["state"], "txn_count", "registered_users")
        .dropna()
        .withColumn(
            "txn_per_user", rounded_ratio("txn_count", "registered_users", places=1)
        )
    )
    return top_states(txn_per_user, states, "txn_per_user", limit)


def region_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return app opens per user and per transaction by region and quarter.

    Only state-periods with both user and transaction rows are included, so each ratio's numerator
    and denominator cover the same states.
    """
    users, transactions, states = read_tables(
        spark, source, "agg_user", "agg_transaction", "dim_state"
    )
    measures = (*_USAGE, "txn_count")
    matched = sum_per_state(
        union_by_name([users, transactions]), states, PERIOD, *measures
    ).dropna(subset=measures)
    return (
        matched.groupBy("region", *PERIOD)
        .agg(expr("count(*) AS states"), *sums(matched, *measures))
        .withColumns(
            {
                "opens_per_user": ratio("app_opens", "registered_users"),
                "opens_per_txn": ratio("app_opens", "txn_count"),
            }
        )
    )


def signup_heavy_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return states with above-median users and below-median opens per user (latest quarter)."""
    users, states = read_tables(spark, source, "agg_user", "dim_state")
    latest = pin(
        sum_per_state(users.filter(is_latest_period(users)), states, [], *_USAGE)
        .filter("registered_users > 0")
        .select(
            "state",
            "state_display",
            "registered_users",
            ratio("app_opens", "registered_users").alias("opens_per_user"),
        )
    )
    unpivoted = latest.unpivot(
        [], ["registered_users", "opens_per_user"], "measure", "figure"
    )
    # A value in a set is above the median if and only if it is above the lower middle value, and
    # below the median if and only if it is below the upper middle value.
    median_bounds = scalar_aggregate(
        find_middle_values(unpivoted, ["measure"], "figure"),
        """struct(max(lower) FILTER (WHERE measure = 'registered_users') AS users,
                  max(upper) FILTER (WHERE measure = 'opens_per_user') AS opens)""",
    )
    return latest.filter(
        (col("registered_users") > median_bounds["users"])
        & (col("opens_per_user") < median_bounds["opens"])
    )


def latest_brand_users(devices: DataFrame) -> DataFrame:
    """Sum ``users`` per brand over the latest year's quarters, with the total as ``all_users``."""
    brand_totals = sum_by(filter_latest_year(devices), ["brand"], users="user_count")
    return brand_totals.selectExpr("*", "sum(users) OVER () AS all_users")


def device_brand_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device brand's share of users, summed over the latest year's quarters."""
    brand_totals = latest_brand_users(read_table(spark, source, "agg_user_device"))
    return brand_totals.select(
        "brand", "users", rounded_percent("users", "all_users").alias("pct")
    )


def brand_share_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each brand's quarterly user share and year-over-year change in percentage points."""
    devices = read_table(spark, source, "agg_user_device")
    prior_year_window = (
        Window.partitionBy("brand", "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        sum_by(devices, [*PERIOD, "brand"], users="user_count")
        .withColumn("all_users", F.sum("users").over(Window.partitionBy(*PERIOD)))
        .withColumn("share_pct", percent("users", "all_users"))
        .withColumn(
            "yoy_points", col("share_pct") - F.max("share_pct").over(prior_year_window)
        )
        .drop("all_users")
    )
