"""Catalogue queries for districts and pincodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics import districts, pincodes
from paylens.operators.periods import PeriodFilter
from paylens.sources.warehouse import Source, read_table


def district_leaders(spark: SparkSession, source: Source, limit: int = 15) -> DataFrame:
    """Return the top districts by transaction value, grouped by district name."""
    ranked = districts.top_districts(spark, source, PeriodFilter(), limit)
    return ranked.orderBy("position").select("district", "txn_amount", "txn_count")


def top_districts_per_state(
    spark: SparkSession, source: Source, limit: int = 3
) -> DataFrame:
    """Return the top districts in each state."""
    return _sort_by_state_name(districts.top_districts_per_state(spark, source, limit))


def district_quintile_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of total transaction value from the top 20% of districts."""
    return districts.district_concentration(spark, source).select(
        "top20pct_district_share"
    )


def district_avg_ticket(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top districts by average ticket size."""
    ranked = districts.district_ticket_leaders(spark, source, limit)
    return ranked.orderBy("position").drop("position")


def active_districts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct district names and states in ``map_transaction``."""
    locations = (
        read_table(spark, source, "map_transaction")
        .select("state", "district")
        .distinct()
    )
    return locations.selectExpr(
        "count(DISTINCT district) AS active_districts",
        "count(DISTINCT state) AS states",
    )


def fastest_districts(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the fastest-growing districts since the first year."""
    return (
        districts.fastest_districts(spark, source, limit)
        .orderBy("position")
        .drop("position")
    )


def pincode_leaders(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """Return the top pincodes by transaction value."""
    ranked = pincodes.top_pincodes(spark, source, PeriodFilter(), limit)
    return ranked.orderBy("position").select("pincode", "txn_amount", "txn_count")


def top_pincodes_per_state(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top pincodes in each state."""
    return _sort_by_state_name(pincodes.top_pincodes_per_state(spark, source, limit))


def pincode_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 50 pincodes' share of total pincode-level transaction value."""
    concentration = pincodes.pincode_concentration(spark, source)
    return concentration.selectExpr("top_fifty_share AS top50_pincode_share")


def pincodes_by_users(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return the top pincodes by registered users, summed over all quarters."""
    return (
        pincodes.top_pincodes_by_users(spark, source, limit)
        .orderBy("position")
        .drop("position")
    )


def _sort_by_state_name(ranked: DataFrame) -> DataFrame:
    return ranked.orderBy("state_display", "state", "position").drop(
        "state", "position"
    )
