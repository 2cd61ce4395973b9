"""Regional shares, trends and subtotals. Only states in ``dim_state`` belong to a region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, rank, when

from paylens.functions.arithmetic import (
    RoundingMode,
    growth,
    percent,
    ratio,
    rounded_percent,
)
from paylens.operators.periods import (
    FILTER_COLUMNS,
    PeriodFilter,
    previous,
    sum_per_filter,
)
from paylens.operators.places import sum_by_geography, sum_per_state
from paylens.operators.ranking import largest_first, top_n_per_group
from paylens.operators.totals import sums
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_tables


def region_share(
    spark: SparkSession, source: Source, period: PeriodFilter | None = None
) -> DataFrame:
    """Compute each region's value, volume, share and ticket size, for one or all period filters.

    ``pct_share`` is relative to the total across regions. ``national_pct`` is relative to all rows,
    so it sums to less than 100 when some states are missing from ``dim_state``.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    measures = ("txn_amount", "txn_count")
    period_totals = sum_by_geography(
        transactions, states, ["region", *PERIOD], *measures, keep_unknown=True
    )
    filter_window = Window.partitionBy(*FILTER_COLUMNS)
    region_totals = sum_per_filter(
        period_totals, period, ["region"], *measures
    ).withColumns(
        {
            "national": F.sum("txn_amount").over(filter_window),
            "in_regions": expr("sum(IF(region IS NULL, 0, txn_amount))").over(
                filter_window
            ),
        }
    )
    return region_totals.filter("region IS NOT NULL").select(
        *FILTER_COLUMNS,
        "region",
        *measures,
        rounded_percent("txn_amount", "in_regions", halves=RoundingMode.EVEN).alias(
            "pct_share"
        ),
        rounded_percent("txn_amount", "national").alias("national_pct"),
        ratio("txn_amount", "txn_count").alias("avg_ticket"),
    )


def region_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each region's yearly share and growth, and rank regions by growth within each year."""
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    rank_window = Window.partitionBy("year").orderBy(*largest_first("yoy_pct"))
    return (
        sum_by_geography(transactions, states, ["region", "year"], "txn_amount")
        .withColumn("in_year", F.sum("txn_amount").over(Window.partitionBy("year")))
        .withColumn("share_pct", percent("txn_amount", "in_year"))
        .withColumns(
            {
                "share_change": col("share_pct")
                - previous("share_pct", ["year"], ["region"]),
                "prev_amount": previous("txn_amount", ["year"], ["region"]),
            }
        )
        .withColumn("yoy_pct", growth("txn_amount", "prev_amount"))
        .withColumn("growth_rank", when(isnotnull("yoy_pct"), rank().over(rank_window)))
        .drop("in_year", "prev_amount")
    )


def geo_rollup(
    spark: SparkSession, source: Source, period: PeriodFilter | None = None
) -> DataFrame:
    """Roll up transaction value to state, region and country level for a treemap.

    The ``state`` column holds the display name.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    period_totals = sum_per_state(transactions, states, PERIOD, "txn_amount")
    state_totals = sum_per_filter(
        period_totals, period, ["region", "state_display"], "txn_amount"
    )
    grouping_sets = [
        [*FILTER_COLUMNS, "region", "state_display"],
        [*FILTER_COLUMNS, "region"],
        FILTER_COLUMNS,
    ]
    return (
        state_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*sums(state_totals, "txn_amount"))
        .selectExpr(
            *FILTER_COLUMNS,
            """CASE WHEN region IS NULL THEN 'country'
                    WHEN state_display IS NULL THEN 'region'
                    ELSE 'state' END AS level""",
            "region",
            "state_display AS state",
            "txn_amount",
        )
    )


def region_champions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top state by all-time transaction value in each region."""
    return _get_top_per_region(spark, source, "state_display")


def region_top_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top payment category by all-time transaction value in each region."""
    return _get_top_per_region(spark, source, "category")


def _get_top_per_region(
    spark: SparkSession, source: Source, dimension: str
) -> DataFrame:
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    totals = sum_by_geography(
        transactions, states, ["region", dimension], amt="txn_amount"
    )
    return top_n_per_group(totals, ["region"], 1, "amt", ties=[dimension]).drop(
        "position"
    )
