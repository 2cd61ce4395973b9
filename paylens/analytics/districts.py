"""District rankings, concentration metrics and scorecards.

National top-N rankings group by district name only, so they merge districts with the same name in
different states. The other analyses use the composite key (state, district).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, try_divide

from paylens.functions import labels
from paylens.functions.arithmetic import (
    RoundingMode,
    midpoint,
    percent,
    ratio,
    rounded_growth,
    rounded_percent,
    rounded_ratio,
)
from paylens.operators.medians import find_middle_values
from paylens.operators.periods import (
    FILTER_COLUMNS,
    PeriodFilter,
    sum_first_and_last_year,
    is_latest_period,
    sum_per_filter,
)
from paylens.operators.places import identified, top_n_per_state
from paylens.operators.ranking import (
    largest_first,
    ntile,
    rank_all,
    top_n,
    top_n_per_group,
)
from paylens.operators.skew import HOT_GROUP_ROWS, split_hot_groups, with_group_total
from paylens.operators.totals import union_by_name, sum_by, sums
from paylens.runtime import pin
from paylens.schema import DISTRICT, MONEY_TOTAL, PERIOD, STATE_PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables


def top_districts(
    spark: SparkSession,
    source: Source,
    period: PeriodFilter | None = None,
    limit: int = 15,
) -> DataFrame:
    """Return the top districts by value per period filter, with ticket sizes in whole rupees."""
    facts = read_table(spark, source, "map_transaction")
    totals = sum_per_filter(facts, period, ["district"], "txn_amount", "txn_count")
    return top_n_per_group(
        totals, FILTER_COLUMNS, limit, "txn_amount", ties=["district"]
    ).select(
        *FILTER_COLUMNS,
        "position",
        "district",
        "txn_amount",
        "txn_count",
        rounded_ratio("txn_amount", "txn_count", 0, RoundingMode.EVEN).alias(
            "avg_ticket"
        ),
    )


def top_districts_per_state(
    spark: SparkSession, source: Source, limit: int = 3
) -> DataFrame:
    """Return the top districts by all-time transaction value for each state in ``dim_state``."""
    facts, states = read_tables(spark, source, "map_transaction", "dim_state")
    return top_n_per_state(facts, states, "district", limit)


def district_ticket_leaders(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top districts by all-time average ticket size among those with positive volume."""
    facts = read_table(spark, source, "map_transaction")
    ticket_sizes = (
        sum_by(facts, ["district"], "txn_amount", "txn_count")
        .filter("txn_count > 0")
        .select(
            "district",
            ratio("txn_amount", "txn_count").alias("avg_ticket"),
            "txn_amount",
        )
    )
    return top_n(ticket_sizes, limit, largest_first("avg_ticket", "district"))


def fastest_districts(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top districts by percentage growth between the table's first and last years.

    Only districts with a positive transaction value in the first year are included.
    """
    facts = read_table(spark, source, "map_transaction")
    growth_pct = rounded_growth("in_last_year", "in_first_year", places=1)
    district_growth = (
        sum_first_and_last_year(
            facts, ["district"], "txn_amount", skip_other_years=True
        )
        .filter("in_first_year > 0")
        .select("district", growth_pct.alias("growth_pct"))
    )
    return top_n(district_growth, limit, largest_first("growth_pct", "district"))


def _rank_districts_nationwide(spark: SparkSession, source: Source) -> DataFrame:
    totals = sum_by(
        read_table(spark, source, "map_transaction"), DISTRICT, amt="txn_amount"
    )
    return rank_all(totals, "amt", ties=DISTRICT)


def district_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all districts by descending transaction value, with quintile and cumulative share."""
    return _rank_districts_nationwide(spark, source).select(
        *DISTRICT,
        "amt",
        "position",
        ntile(5).alias("quintile"),
        col("running_total").cast(MONEY_TOTAL).alias("running_value"),
        percent("running_total", "group_total").alias("cumulative_pct"),
    )


def district_concentration(
    spark: SparkSession, source: Source, halves: RoundingMode = RoundingMode.AWAY
) -> DataFrame:
    """Return district counts, the value share of the top 20%, and the maximum-to-median gap.

    ``top20pct_district_share`` rounds the 20% cutoff up; ``pareto_dist`` rounds it down.
    ``active_districts`` counts distinct names; ``n_districts`` counts (state, district) pairs.
    """
    metrics = _rank_districts_nationwide(spark, source).selectExpr(
        "count(DISTINCT district) AS active_districts",
        "count(DISTINCT state) AS states",
        "count(*) AS n_districts",
        "sum(amt) AS total",
        "max(amt) AS greatest",
        "sum(IF(position <= (group_rows + 4) div 5, amt, 0)) AS in_fifth_rounded_up",
        "sum(IF(position <= group_rows div 5, amt, 0)) AS in_fifth_rounded_down",
        "max(IF(position = group_rows div 2 + 1, amt, NULL)) AS lower",
        "max(IF(position = (group_rows + 1) div 2, amt, NULL)) AS upper",
    )
    return metrics.select(
        "active_districts",
        "states",
        "n_districts",
        rounded_percent("in_fifth_rounded_up", "total", 2, halves).alias(
            "top20pct_district_share"
        ),
        rounded_percent("in_fifth_rounded_down", "total", 2, halves).alias(
            "pareto_dist"
        ),
        midpoint("(greatest - lower)", "(greatest - upper)").alias("top_median_gap"),
    )


def district_leader_gap(
    spark: SparkSession, source: Source, array_limit: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Return the top district per state and quarter, and its gap to the median district value.

    Small (state, year, quarter) groups compute the median from a sorted array. Skewed groups with
    more than ``array_limit`` rows use a distributed algorithm instead. Both methods are exact.
    """
    facts = identified(read_table(spark, source, "map_transaction"))
    leader_aggs = [
        expr("count(*) AS districts"),
        expr("min(struct(-amount, district)).district AS leader"),
        expr("max(amount) AS leader_amount"),
    ]

    def sum_by_district(df: DataFrame) -> DataFrame:
        return sum_by(df, [*STATE_PERIOD, "district"], amount="txn_amount")

    non_skewed, skewed = split_hot_groups(facts, STATE_PERIOD, array_limit)
    # These groups are known to be small, so both aggregations can share one shuffle by group key.
    summaries = (
        sum_by_district(non_skewed.repartition(*STATE_PERIOD))
        .groupBy(*STATE_PERIOD)
        .agg(*leader_aggs, expr("sort_array(collect_list(amount)) AS amounts"))
        .selectExpr(
            "* EXCEPT (amounts)",
            "amounts[(districts - 1) div 2] AS lower",
            "amounts[districts div 2] AS upper",
        )
    )
    if skewed is not None:
        skewed_totals = pin(sum_by_district(skewed))
        middle_values = find_middle_values(skewed_totals, STATE_PERIOD, "amount")
        leaders = skewed_totals.groupBy(*STATE_PERIOD).agg(*leader_aggs)
        summaries = summaries.unionByName(
            leaders.join(middle_values, list(STATE_PERIOD))
        )
    return summaries.withColumns(
        {
            "median_amount": midpoint("lower", "upper"),
            "gap": midpoint("(leader_amount - lower)", "(leader_amount - upper)"),
            "is_latest": is_latest_period(facts),
        }
    ).drop("lower", "upper")


def district_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment, user and insurance metrics by district and year.

    ``weight_index`` is a district's transaction value per user divided by that year's national
    average, so values above 1 are above average. The three fact tables are unioned and aggregated
    rather than joined, which saves a shuffle and avoids join fan-out.
    """
    payments, users, insurance = map(
        identified,
        read_tables(spark, source, "map_transaction", "map_user", "map_insurance"),
    )
    quarterly_users = sum_by(
        users, [*DISTRICT, *PERIOD], "registered_users", "app_opens"
    )
    facts = union_by_name([payments, quarterly_users, insurance])
    scorecards = pin(
        facts.groupBy(*DISTRICT, "year").agg(
            *sums(facts, "txn_amount", "txn_count", "app_opens", "premium_amount"),
            expr("max(registered_users) AS peak_users"),
        )
    )
    comparable = scorecards.filter("txn_amount IS NOT NULL AND peak_users IS NOT NULL")
    benchmarks = sum_by(comparable, ["year"], "txn_amount", "peak_users").select(
        "year", ratio("txn_amount", "peak_users").alias("benchmark")
    )
    # The benchmarks have one row per year, so they are safe to broadcast.
    return (
        scorecards.join(broadcast(benchmarks), "year", "left")
        .withColumn("value_per_user", ratio("txn_amount", "peak_users"))
        .select(
            *scorecards.columns,
            "value_per_user",
            percent("premium_amount", "txn_amount").alias("insurance_pct"),
            try_divide("value_per_user", "benchmark").alias("weight_index"),
        )
    )


def display_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Add lakh/crore labels and the share of the state's quarterly value to each district row."""
    facts = read_table(spark, source, "map_transaction")
    return with_group_total(facts, STATE_PERIOD, "txn_amount", "in_state").select(
        *facts.columns,
        labels.crore_label("txn_amount").alias("crore_label"),
        labels.whole_crore_label("txn_amount").alias("whole_crore_label"),
        labels.lakh_crore_label("txn_amount").alias("lakh_crore_label"),
        labels.amount_label("txn_amount").alias("amount_label"),
        labels.count_label("txn_count").alias("count_label"),
        labels.report_count_label("txn_count").alias("report_count_label"),
        labels.zero_safe_percent("txn_amount", "in_state").alias("state_pct"),
    )
