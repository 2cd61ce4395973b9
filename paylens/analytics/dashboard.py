"""Queries for an interactive dashboard, with one method per panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics import (
    categories,
    districts,
    insurance,
    national,
    pincodes,
    regions,
    states,
)
from paylens.analytics.users import latest_brand_users, top_states_by_users
from paylens.functions.arithmetic import RoundingMode, rounded_growth, rounded_percent
from paylens.operators.periods import FILTER_COLUMNS, PeriodFilter
from paylens.operators.ranking import largest_first
from paylens.operators.totals import union_by_name
from paylens.schema import PERIOD
from paylens.sources.warehouse import Source, read_table


class Dashboard:
    """Warehouse queries filtered by year and quarter. ``None`` or 0 disables that filter.

    Results are sorted for display and use half-even rounding. Trends and user metrics cover their
    own time ranges and ignore the filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        year: int | None = None,
        quarter: int | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.period = PeriodFilter(year or None, quarter or None)

    def available_years(self) -> DataFrame:
        """Return the options for the year filter."""
        return self._distinct("year")

    def available_quarters(self) -> DataFrame:
        """Return the options for the quarter filter."""
        return self._distinct("quarter")

    def kpi_summary(self) -> DataFrame:
        """Return KPI totals and ratios, defaulting to 0 when no rows match."""
        return national.dashboard_kpis(self.spark, self.source, self.period).drop(
            *FILTER_COLUMNS
        )

    def state_ranking(self) -> DataFrame:
        """Return market share, rank and average ticket size for all states."""
        ranking = states.state_ranking(self.spark, self.source, self.period)
        return ranking.drop(*FILTER_COLUMNS, "is_leader").orderBy(
            "rank", "state", "region"
        )

    def leading_state(self) -> DataFrame:
        """Return the top-ranked state and its market share."""
        ranking = states.state_ranking(self.spark, self.source, self.period)
        return ranking.filter("is_leader").select("state", "market_share_pct")

    def top_states_by(self, metric: str = "txn_amount", limit: int = 15) -> DataFrame:
        """Return top states by ``txn_amount``, ``txn_count`` or ``premium``, sorted ascending."""
        ranked = states.top_states_by_metric(
            self.spark, self.source, limit, self.period
        )
        filtered = ranked.filter(ranked.metric == metric).orderBy(
            "position", ascending=False
        )
        return filtered.selectExpr("state_display AS state", "region", "value")

    def region_share(self) -> DataFrame:
        """Return transaction totals and percentage share by region."""
        return (
            regions.region_share(self.spark, self.source, self.period)
            .select("region", "txn_amount", "txn_count", "pct_share")
            .orderBy(largest_first("txn_amount", "region"))
        )

    def geo_rollup(self) -> DataFrame:
        """Return country, region and state subtotals in hierarchical order."""
        subtotals = regions.geo_rollup(self.spark, self.source, self.period)
        return subtotals.drop(*FILTER_COLUMNS).orderBy("region", "state")

    def category_breakdown(self) -> DataFrame:
        """Return transaction totals, share and average ticket size by category."""
        totals = categories.category_breakdown(self.spark, self.source, self.period)
        return totals.drop(*FILTER_COLUMNS, "is_major").orderBy(
            largest_first("txn_amount", "category")
        )

    def category_by_year(self) -> DataFrame:
        """Return transaction value by year and category."""
        return categories.category_by_year(self.spark, self.source).orderBy(
            "year", "category"
        )

    def national_trend(self) -> DataFrame:
        """Return quarterly totals with growth, a moving average and a running total."""
        series = self._with_growth(
            national.national_trend(self.spark, self.source), "qoq_pct"
        )
        return series.orderBy(*PERIOD).select(
            *PERIOD,
            "txn_amount",
            "txn_count",
            "period",
            "qoq_pct",
            "ma_4q",
            "running_total",
        )

    def yoy_growth(self) -> DataFrame:
        """Return yearly totals with year-over-year growth."""
        series = self._with_growth(
            national.yearly_growth(self.spark, self.source), "yoy_pct"
        )
        return series.select("year", "txn_amount", "txn_count", "yoy_pct").orderBy(
            "year"
        )

    def top_districts(self, limit: int = 15) -> DataFrame:
        """Return the top districts by value, grouped by name, with ticket sizes in whole rupees."""
        return self._in_order(
            districts.top_districts(self.spark, self.source, self.period, limit)
        )

    def top_pincodes(self, limit: int = 15) -> DataFrame:
        """Return the top pincodes by transaction value."""
        return self._in_order(
            pincodes.top_pincodes(self.spark, self.source, self.period, limit)
        )

    def device_share(self) -> DataFrame:
        """Return user counts and share by device brand for the latest year."""
        share = rounded_percent("users", "all_users", halves=RoundingMode.EVEN)
        return (
            latest_brand_users(read_table(self.spark, self.source, "agg_user_device"))
            .select("brand", "users", share.alias("pct"))
            .orderBy(largest_first("users", "brand"))
        )

    def top_states_by_users(self, limit: int = 10) -> DataFrame:
        """Return the top states by user count for the latest year."""
        ranked = self._in_order(top_states_by_users(self.spark, self.source, limit))
        return ranked.withColumnRenamed("state_display", "state")

    def insurance_by_state(self) -> DataFrame:
        """Return total premium and policy count by state."""
        return self._in_order(
            insurance.insurance_by_state(self.spark, self.source, self.period)
        )

    def insurance_by_region(self) -> DataFrame:
        """Return total premium, policy count and average premium by region."""
        totals = insurance.insurance_by_region(self.spark, self.source, self.period)
        return totals.drop(*FILTER_COLUMNS).orderBy(largest_first("premium", "region"))

    def _distinct(self, column: str) -> DataFrame:
        transactions = read_table(self.spark, self.source, "agg_transaction")
        return transactions.select(column).distinct().orderBy(column)

    @staticmethod
    def _with_growth(series: DataFrame, output_col: str) -> DataFrame:
        return series.withColumn(
            output_col,
            rounded_growth("txn_amount", "prev_amount", 2, RoundingMode.EVEN),
        )

    @staticmethod
    def _in_order(ranked: DataFrame) -> DataFrame:
        return ranked.orderBy("position").drop("position", *FILTER_COLUMNS)


def dashboard_filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return the year and quarter filter options, numbered in ascending order per filter."""
    dashboard = Dashboard(spark, source)
    filter_values = zip(
        PERIOD, (dashboard.available_years(), dashboard.available_quarters())
    )
    options = union_by_name(
        df.selectExpr(f"'{name}' AS filter_name", f"{name} AS value")
        for name, df in filter_values
    )
    position = "row_number() OVER (PARTITION BY filter_name ORDER BY value) AS position"
    return options.selectExpr("filter_name", position, "value")
