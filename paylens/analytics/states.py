"""State rankings, market shares and growth.

Unless documented otherwise, functions include only states in ``dim_state``. Results with a
``state`` slug are grouped by slug; those keyed by display name combine slugs that share the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, try_divide

from paylens.functions.arithmetic import (
    RoundingMode,
    percent,
    ratio,
    rounded_growth,
    rounded_percent,
    rounded_ratio,
)
from paylens.operators.periods import (
    FILTER_COLUMNS,
    PeriodFilter,
    sum_first_and_last_year,
    is_latest_period,
    previous,
    sum_per_filter,
)
from paylens.operators.places import top_states, sum_by_geography, sum_per_state
from paylens.operators.ranking import (
    largest_first,
    rank_all,
    smallest_first,
    top_n,
    top_n_per_group,
)
from paylens.operators.skew import broadcast_if_small
from paylens.operators.totals import (
    join_null_safe,
    scalar_aggregate,
    union_by_name,
    sum_by,
    sums,
)
from paylens.runtime import pin
from paylens.schema import MONEY_TOTAL, PERIOD, STATE_PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables


def state_ranking(
    spark: SparkSession, source: Source, period: PeriodFilter | None = None
) -> DataFrame:
    """Return each state's value, market share, rank and ticket size for one or all period filters.

    The ``state`` column holds the display name. Ties share a rank, and ``is_leader`` flags
    one row per filter.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    group_cols = ("state_display", "region")
    measures = ("txn_amount", "txn_count")
    period_totals = sum_per_state(transactions, states, PERIOD, *measures)
    totals = sum_per_filter(period_totals, period, group_cols, *measures)
    return rank_all(
        totals, "txn_amount", ties=group_cols, within=FILTER_COLUMNS
    ).select(
        *FILTER_COLUMNS,
        col("state_display").alias("state"),
        "region",
        *measures,
        rounded_percent("txn_amount", "group_total", halves=RoundingMode.EVEN).alias(
            "market_share_pct"
        ),
        rounded_ratio("txn_amount", "txn_count", 2, RoundingMode.EVEN).alias(
            "avg_ticket"
        ),
        col("rank").cast("int"),
        expr("position = 1 AS is_leader"),
    )


def state_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank states by descending transaction value, with market share and cumulative share.

    Market share is relative to the whole table, including states missing from ``dim_state``;
    cumulative share is relative to the returned states. Ties share a rank and a running total.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    totals = sum_by_geography(transactions, states, ["state_display"], "txn_amount")
    running_total_with_ties = expr(
        "running_total + txn_amount * (last_tied - position)"
    )
    ranked = rank_all(totals, "txn_amount", ties=["state_display"]).withColumns(
        {
            "running_value": running_total_with_ties.cast(MONEY_TOTAL),
            "national": scalar_aggregate(transactions, "sum(txn_amount)"),
        }
    )
    return ranked.select(
        "state_display",
        "txn_amount",
        col("rank").cast("int").alias("value_rank"),
        rounded_percent("txn_amount", "national").alias("market_share_pct"),
        "running_value",
        rounded_percent("running_value", "group_total").alias("cumulative_pct"),
    )


def state_extremes(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the ``top`` and ``bottom`` states by all-time transaction value."""
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    totals = sum_by_geography(
        transactions, states, ["state_display"], "txn_amount", "txn_count"
    )
    return union_by_name(
        top_n(totals, limit, sort_order("txn_amount", "state_display")).selectExpr(
            f"'{kind}' AS kind", "*"
        )
        for kind, sort_order in (("top", largest_first), ("bottom", smallest_first))
    )


def state_avg_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Rank states by all-time average ticket size (a ratio of sums, not a mean of ratios)."""
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    totals = sum_by_geography(
        transactions, states, ["state_display"], "txn_amount", "txn_count"
    )
    tickets = totals.select(
        "state_display", ratio("txn_amount", "txn_count").alias("avg_ticket")
    )
    return rank_all(tickets, "avg_ticket", ties=["state_display"]).select(
        "state_display", "avg_ticket", col("position").cast("int")
    )


def top_states_in_period(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    quarter: int | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the top states by value per quarter, optionally filtered by year and quarter."""
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    filtered = PeriodFilter(year, quarter).keep(transactions)
    totals = sum_by_geography(
        filtered, states, [*PERIOD, "state_display"], "txn_amount", "txn_count"
    )
    ranked = top_n_per_group(
        totals, PERIOD, limit, "txn_amount", ties=["state_display"]
    )
    return ranked.select(
        *PERIOD,
        "position",
        "state_display",
        "txn_amount",
        "txn_count",
        is_latest_period(transactions).alias("is_latest"),
    )


def top_states_by_metric(
    spark: SparkSession,
    source: Source,
    limit: int = 15,
    period: PeriodFilter = PeriodFilter(),
) -> DataFrame:
    """Return the top states for each ``metric``: ``txn_amount``, ``txn_count`` and ``premium``."""
    transactions, insurance, states = read_tables(
        spark, source, "agg_transaction", "agg_insurance", "dim_state"
    )
    group_cols = ["state_display", "region"]
    metrics = ["txn_amount", "txn_count", "premium"]
    facts = union_by_name(
        [transactions, insurance.withColumnRenamed("premium_amount", "premium")]
    )
    metric_values = (
        sum_by_geography(period.keep(facts), states, group_cols, *metrics)
        .unpivot(group_cols, metrics, "metric", "value")
        .filter("value IS NOT NULL")
    )
    ranked = top_n_per_group(metric_values, ["metric"], limit, "value", ties=group_cols)
    return ranked.select("metric", "position", *group_cols, "value")


def above_average_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return states whose all-time transaction value exceeds the mean state total.

    The mean includes states missing from ``dim_state``.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    totals = pin(sum_by(transactions, ["state"], amt="txn_amount"))
    return (
        totals.withColumn(
            "nation",
            scalar_aggregate(totals, "struct(sum(amt) AS amt, count(*) AS states)"),
        )
        .filter("amt * nation.states > nation.amt")
        .join(states, "state")
        .select("state", "state_display", "amt")
    )


def fastest_states(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the fastest-growing states between the table's first and last year.

    Growth is null, and sorts last, if a state has no data for either year or starts at zero.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    totals = sum_first_and_last_year(transactions, ["state"], "txn_amount")
    growth = totals.withColumn(
        "growth_pct", rounded_growth("in_last_year", "in_first_year", places=1)
    )
    return top_states(growth, states, "growth_pct", limit)


def state_quarterly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each state's quarterly value and growth over its previous available period.

    Includes states missing from ``dim_state``.
    """
    transactions = read_table(spark, source, "agg_transaction").filter(
        "state IS NOT NULL"
    )
    return (
        sum_by(transactions, STATE_PERIOD, amt="txn_amount")
        .withColumn("prev_amt", previous("amt", PERIOD, within=["state"]))
        .select(
            *STATE_PERIOD, "amt", rounded_growth("amt", "prev_amt").alias("qoq_pct")
        )
    )


def state_category_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each state's category shares with the national shares.

    ``mix_index`` is above 1 when a category's share within a state exceeds its national share.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    category_totals = sum_per_state(transactions, states, ["category"], "txn_amount")
    # Collect each state's few categories into an array to avoid joining them back after ranking.
    per_state = category_totals.groupBy("state").agg(
        *sums(category_totals, in_state="txn_amount"),
        expr("collect_list(struct(category, txn_amount)) AS mix"),
    )
    ranked = rank_all(per_state, "in_state", ties=["state"]).select("*", inline("mix"))
    national_totals = broadcast_if_small(
        sum_by(ranked, ["category"], in_category="txn_amount")
    )
    shares = join_null_safe(ranked, national_totals, ["category"]).withColumns(
        {
            "state_pct": percent("txn_amount", "in_state"),
            "national_pct": percent("in_category", "group_total"),
        }
    )
    return shares.select(
        "state",
        "category",
        "txn_amount",
        "state_pct",
        "national_pct",
        try_divide("state_pct", "national_pct").alias("mix_index"),
        col("rank").cast("int").alias("state_rank"),
    )
