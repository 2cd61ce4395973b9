"""National totals and trends, including rows with null or unknown states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from paylens.functions.arithmetic import (
    compound_growth,
    ratio,
    rounded_growth,
    rounded_percent,
)
from paylens.functions.labels import period_label
from paylens.operators.periods import (
    FILTER_COLUMNS,
    PeriodFilter,
    latest_period_totals,
    previous,
    sum_per_filter,
)
from paylens.operators.ranking import largest_first, top_n_per_group
from paylens.operators.totals import (
    join_null_safe,
    combine_single_rows,
    union_by_name,
    sum_by,
    sums,
)
from paylens.schema import MONEY_TOTAL, PERIOD
from paylens.sources.warehouse import Source, read_table


def period_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate transaction value, volume and row count (``fact_rows``) by period.

    The output has only a few dozen rows regardless of input size. Totals grouped by additional
    ``keys`` can be passed back in place of the fact table for re-aggregation.
    """
    count_expr = "sum(fact_rows)" if "fact_rows" in transactions.columns else "count(*)"
    return transactions.groupBy(*PERIOD, *keys).agg(
        *sums(transactions, "txn_amount", "txn_count"),
        expr(f"{count_expr} AS fact_rows"),
    )


def history_summary(transactions: DataFrame) -> DataFrame:
    """Return one row of all-time, first-year, latest-year and latest-quarter metrics."""
    quarterly_totals = period_totals(transactions).selectExpr(
        "*",
        f"CAST(sum(txn_amount) OVER (ORDER BY year RANGE CURRENT ROW) AS {MONEY_TOTAL}) AS in_year",
        "max(year) OVER () AS last_year",
    )
    return quarterly_totals.selectExpr(
        f"CAST(sum(txn_amount) AS {MONEY_TOTAL}) AS total_value",
        "sum(txn_count) AS total_volume",
        "size(collect_set(year)) AS years",
        "size(collect_set(quarter)) AS quarters",
        "min(year) AS first_year",
        "max(year) AS latest_year",
        "min_by(in_year, year) AS first_year_value",
        "max_by(in_year, year) AS latest_year_value",
        "max_by(in_year, year) FILTER (WHERE year < last_year) AS preceding_year_value",
        "max(quarter) FILTER (WHERE year = last_year) AS latest_quarter",
        "max_by(txn_amount, quarter) FILTER (WHERE year = last_year) AS latest_amount",
        "max_by(txn_count, quarter) FILTER (WHERE year = last_year) AS latest_count",
        "sum(txn_amount) FILTER (WHERE quarter = 1) AS q1_value",
        "sum(fact_rows) FILTER (WHERE quarter = 1) AS q1_rows",
        "sum(txn_amount) FILTER (WHERE quarter = 4) AS q4_value",
        "sum(fact_rows) FILTER (WHERE quarter = 4) AS q4_rows",
    )


def national_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time totals, average ticket size, coverage, latest-quarter totals and CAGR.

    ``txn_per_user`` divides all-time volume by registered users in the user table's latest quarter.
    ``cagr_pct`` compounds from the first year to the last, including years with no data.
    """
    transactions = read_table(spark, source, "agg_transaction")
    metrics = combine_single_rows(
        history_summary(transactions),
        transactions.selectExpr("count(DISTINCT state) AS states"),
        latest_period_totals(read_table(spark, source, "agg_user"), "registered_users"),
    )
    cagr = compound_growth(
        "latest_year_value", "first_year_value", "latest_year - first_year"
    )
    return metrics.select(
        "total_value",
        "total_volume",
        ratio("total_value", "total_volume").alias("avg_ticket_value"),
        "states",
        col("years").cast("bigint"),
        col("quarters").cast("bigint"),
        "latest_year",
        "latest_quarter",
        "latest_amount",
        "latest_count",
        ratio("total_volume", "registered_users").alias("txn_per_user"),
        cagr.alias("cagr_pct"),
    )


def dashboard_kpis(
    spark: SparkSession, source: Source, period: PeriodFilter | None = None
) -> DataFrame:
    """Return dashboard KPIs for one period filter or for all available filters.

    KPIs default to 0 instead of null when no rows match. User KPIs ignore the filter and always
    use the user table's latest quarter, because the registered user count is a snapshot metric.
    """
    transactions = read_table(spark, source, "agg_transaction")
    insurance = read_table(spark, source, "agg_insurance")
    payment_measures = {"total_value": "txn_amount", "total_volume": "txn_count"}
    insurance_measures = {
        "insurance_premium": "premium_amount",
        "insurance_policies": "policy_count",
    }
    quarterly_totals = union_by_name(
        [
            sum_by(transactions, PERIOD, **payment_measures),
            sum_by(insurance, PERIOD, **insurance_measures),
        ]
    )
    totals = sum_per_filter(
        quarterly_totals, period, [], *payment_measures, *insurance_measures
    )
    users = latest_period_totals(
        read_table(spark, source, "agg_user"), "registered_users", "app_opens"
    )
    kpis = join_null_safe(
        _build_period_filters(transactions, period), totals, FILTER_COLUMNS, "left"
    ).select(
        *FILTER_COLUMNS,
        *payment_measures,
        ratio("total_value", "total_volume").alias("avg_ticket"),
        *insurance_measures,
        ratio("insurance_premium", "insurance_policies").alias("avg_premium"),
        users.selectExpr("struct(*)").scalar().alias("users"),
    )
    opens_per_user = ratio("users.app_opens", "users.registered_users")
    kpis = kpis.select("*", "users.*", opens_per_user.alias("opens_per_user")).drop(
        "users"
    )
    return kpis.fillna(
        0, [column for column in kpis.columns if column not in FILTER_COLUMNS]
    )


def _build_period_filters(
    transactions: DataFrame, period: PeriodFilter | None
) -> DataFrame:
    """Return one row for ``period``, or all year and quarter combinations if it is ``None``.

    Combinations include null (unfiltered) for each column and may have no matching data.
    """
    if period is not None:
        return (
            transactions.sparkSession.range(0, 1, 1, 1)
            .withColumns(period.columns())
            .drop("id")
        )
    return (
        transactions.select(*PERIOD)
        .distinct()
        .selectExpr("collect_set(year) AS years", "collect_set(quarter) AS quarters")
        .selectExpr("explode(array_append(years, NULL)) AS filter_year", "quarters")
        .selectExpr(
            "filter_year", "explode(array_append(quarters, NULL)) AS filter_quarter"
        )
    )


def yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly totals, growth over the previous available year and share of all-time value."""
    transactions = read_table(spark, source, "agg_transaction")
    yearly_totals = sum_by(
        transactions, ["year"], "txn_count", "txn_amount"
    ).withColumns(
        {
            "prev_amount": previous("txn_amount", ["year"]),
            "all_time": expr("sum(txn_amount) OVER ()"),
        }
    )
    return yearly_totals.withColumns(
        {
            "increment": expr("txn_amount - prev_amount").cast(MONEY_TOTAL),
            "yoy_pct": rounded_growth("txn_amount", "prev_amount"),
            "pct_of_all_time": rounded_percent("txn_amount", "all_time"),
        }
    ).drop("all_time")


def national_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarterly totals with growth, a four-quarter moving average and a running total.

    All three metrics use only the periods present in the data; missing quarters are not filled.
    """
    period_window = Window.orderBy(*PERIOD)
    rolling_window = period_window.rowsBetween(-3, Window.currentRow)
    series = period_totals(read_table(spark, source, "agg_transaction")).withColumns(
        {
            "prev_amount": previous("txn_amount", PERIOD),
            "recent_amount": F.sum("txn_amount").over(rolling_window),
            "recent_periods": count("*").over(rolling_window),
            "running_total": F.sum("txn_amount").over(period_window).cast(MONEY_TOTAL),
        }
    )
    return series.select(
        *PERIOD,
        period_label().alias("period"),
        "txn_amount",
        "txn_count",
        "prev_amount",
        rounded_growth("txn_amount", "prev_amount").alias("qoq_pct"),
        ratio("recent_amount", "recent_periods").alias("ma_4q"),
        "running_total",
    )


def quarter_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate by quarter number across all years and compute each quarter's uplift over Q1.

    Uplift is reported for both the average value per fact row and the average period total. The
    two differ when row counts vary between quarters.
    """
    quarterly_totals = period_totals(read_table(spark, source, "agg_transaction"))
    seasonal_totals = (
        quarterly_totals.groupBy("quarter")
        .agg(
            *sums(quarterly_totals, "txn_amount", "fact_rows"),
            expr("count(*) AS years"),
        )
        .selectExpr(
            "*",
            "max(IF(quarter = 1, struct(txn_amount, fact_rows, years), NULL)) OVER () AS q1",
        )
    )
    # Cross-multiply sums and counts to compare the averages without losing precision.
    row_uplift = rounded_growth(
        "txn_amount * q1.fact_rows", "q1.txn_amount * fact_rows"
    )
    period_uplift = rounded_growth("txn_amount * q1.years", "q1.txn_amount * years")
    return seasonal_totals.select(
        "quarter",
        "txn_amount",
        ratio("txn_amount", "fact_rows").alias("avg_row_amount"),
        ratio("txn_amount", "years").alias("avg_period_amount"),
        row_uplift.alias("row_uplift_pct"),
        period_uplift.alias("period_uplift_pct"),
    )


def peak_quarters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's top quarter by transaction value and flag the overall peak.

    Ties are broken by the earliest period.
    """
    quarterly_totals = sum_by(
        read_table(spark, source, "agg_transaction"), PERIOD, amt="txn_amount"
    )
    peaks = top_n_per_group(quarterly_totals, ["year"], 1, "amt", ties=["quarter"])
    overall_position = row_number().over(Window.orderBy(*largest_first("amt", "year")))
    return peaks.select(
        *PERIOD, "amt", (overall_position == 1).alias("is_overall_peak")
    )
