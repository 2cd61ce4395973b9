"""Catalogue queries for insurance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics import insurance
from paylens.operators.periods import PeriodFilter
from paylens.operators.places import sum_by_geography
from paylens.operators.ranking import largest_first
from paylens.operators.totals import sum_by
from paylens.sources.warehouse import Source, read_table, read_tables


def insurance_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time policy count and total premium."""
    facts = read_table(spark, source, "agg_insurance")
    return sum_by(facts, [], **insurance.SALES_MEASURES).select("policies", "premium")


def insurance_top_states(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the top states by total premium."""
    facts, states = read_tables(spark, source, "agg_insurance", "dim_state")
    totals = sum_by_geography(
        facts, states, ["state_display"], **insurance.SALES_MEASURES
    )
    return totals.orderBy(largest_first("premium", "state_display")).limit(limit)


def insurance_penetration(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top states by premium as a percentage of transaction value."""
    ranked = insurance.insurance_penetration(spark, source, limit)
    return ranked.orderBy("position").select(
        "state_display", "insurance_penetration_pct"
    )


def insurance_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-over-year premium growth."""
    yearly_growth = insurance.insurance_yearly_growth(spark, source)
    return yearly_growth.selectExpr("year", "premium AS p", "yoy_pct").orderBy("year")


def region_avg_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average premium per policy in each region."""
    regions = insurance.insurance_by_region(spark, source, PeriodFilter())
    return regions.select("region", "avg_premium").orderBy(
        largest_first("avg_premium", "region")
    )


def insurance_top_districts(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top districts by total premium, grouped by district name."""
    ranked = insurance.insurance_top_districts(spark, source, limit)
    return ranked.orderBy("position").drop("position")
