"""Insurance premiums and policy counts by geography and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.arithmetic import ratio, rounded_growth, rounded_percent
from paylens.operators.periods import (
    FILTER_COLUMNS,
    PeriodFilter,
    previous,
    sum_per_filter,
)
from paylens.operators.places import top_states, sum_by_geography, sum_per_state
from paylens.operators.ranking import largest_first, rank_all, top_n
from paylens.operators.totals import union_by_name, sum_by
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables

# Maps each output column name to the source column to sum.
SALES_MEASURES = {"premium": "premium_amount", "policies": "policy_count"}


def insurance_by_state(
    spark: SparkSession, source: Source, period: PeriodFilter | None = None
) -> DataFrame:
    """Rank states in ``dim_state`` by premium, with policy counts, for one or all period filters.

    The ``state`` column holds the display name.
    """
    insurance, states = read_tables(spark, source, "agg_insurance", "dim_state")
    group_cols = ("state_display", "region")
    quarterly_totals = sum_per_state(insurance, states, PERIOD, **SALES_MEASURES)
    totals = sum_per_filter(quarterly_totals, period, group_cols, *SALES_MEASURES)
    return rank_all(
        totals, "premium", ties=group_cols, within=FILTER_COLUMNS
    ).selectExpr(
        *FILTER_COLUMNS,
        "state_display AS state",
        "region",
        *SALES_MEASURES,
        "int(position) AS position",
    )


def insurance_by_region(
    spark: SparkSession, source: Source, period: PeriodFilter | None = None
) -> DataFrame:
    """Return premium, policy count and average premium by region for one or all period filters."""
    insurance, states = read_tables(spark, source, "agg_insurance", "dim_state")
    quarterly_totals = sum_by_geography(
        insurance, states, ["region", *PERIOD], **SALES_MEASURES
    )
    totals = sum_per_filter(quarterly_totals, period, ["region"], *SALES_MEASURES)
    return totals.withColumn("avg_premium", ratio("premium", "policies"))


def insurance_penetration(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top states by premium as a percentage of transaction value.

    Transaction value covers all years, including those before insurance was sold.
    """
    insurance, transactions, states = read_tables(
        spark, source, "agg_insurance", "agg_transaction", "dim_state"
    )
    metric = "insurance_penetration_pct"
    penetration = (
        sum_by(
            union_by_name([insurance, transactions]),
            ["state"],
            "premium_amount",
            "txn_amount",
        )
        .dropna()
        .withColumn(metric, rounded_percent("premium_amount", "txn_amount", places=3))
    )
    return top_states(penetration, states, metric, limit)


def insurance_yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly premium, policy count and premium growth over the previous available year."""
    return (
        sum_by(read_table(spark, source, "agg_insurance"), ["year"], **SALES_MEASURES)
        .withColumn("prev_premium", previous("premium", ["year"]))
        .select(
            "year",
            *SALES_MEASURES,
            rounded_growth("premium", "prev_premium").alias("yoy_pct"),
        )
    )


def insurance_top_districts(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top districts by all-time premium, grouped by district name across states."""
    totals = sum_by(
        read_table(spark, source, "map_insurance"), ["district"], **SALES_MEASURES
    )
    return top_n(totals, limit, largest_first("premium", "district"))
