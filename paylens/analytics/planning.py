"""Planning analyses: growth targets, headroom, category mix drift and seasonal adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, try_divide

from paylens.functions.arithmetic import compound_growth, growth, percent, ratio
from paylens.operators.periods import (
    VALID_QUARTER,
    sum_first_and_last_year,
    is_latest_period,
)
from paylens.operators.places import sum_per_state
from paylens.operators.ranking import top_n_per_group
from paylens.operators.skew import broadcast_if_small
from paylens.operators.totals import scalar_aggregate, union_by_name, sum_by
from paylens.runtime import pin
from paylens.schema import MONEY_TOTAL, PERIOD
from paylens.sources.warehouse import Source, read_table, read_tables

_BY_CALENDAR = "ORDER BY year * 4L + quarter"


def state_growth_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each state's CAGR with the national CAGR to identify underperforming states.

    ``target_amount`` is the state's first-year value projected to the latest year at the national
    growth rate, and ``shortfall`` is the target minus the actual value. Only states in
    ``dim_state`` with a positive first-year value are returned; national totals include all rows.
    """
    transactions, states = read_tables(spark, source, "agg_transaction", "dim_state")
    first_last_totals = pin(
        sum_first_and_last_year(transactions, ["state"], "txn_amount").fillna(0)
    )
    targets = (
        first_last_totals.withColumns(
            {
                "nation": scalar_aggregate(
                    first_last_totals,
                    "struct(sum(in_first_year) first, sum(in_last_year) last)",
                ),
                "span": scalar_aggregate(transactions, "max(year) - min(year)"),
            }
        )
        .filter("in_first_year > 0")
        .join(states, "state")
        .withColumn(
            "target_amount", col("in_first_year") * ratio("nation.last", "nation.first")
        )
    )
    return targets.select(
        "state",
        "state_display",
        compound_growth("in_last_year", "in_first_year", "span").alias("cagr_pct"),
        compound_growth("nation.last", "nation.first", "span").alias(
            "national_cagr_pct"
        ),
        expr("in_last_year AS latest_amount"),
        "target_amount",
        expr("target_amount - in_last_year AS shortfall"),
    )


def regional_headroom(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the value each state would gain at the value per user of its region's top state.

    Uses the latest valid quarter with user data, and the states in ``dim_state`` that have both
    users and transactions in it. ``champion`` is the region's top state by transaction value.
    ``headroom`` is 0 for a state that already matches or exceeds that state's value per user.
    """
    transactions, users, states = read_tables(
        spark, source, "agg_transaction", "agg_user", "dim_state"
    )
    latest_facts = union_by_name([transactions, users]).filter(
        is_latest_period(users.filter(VALID_QUARTER))
    )
    state_metrics = pin(
        sum_per_state(latest_facts, states, [], "txn_amount", "registered_users")
        .filter("txn_amount IS NOT NULL AND registered_users > 0")
        .withColumn("value_per_user", ratio("txn_amount", "registered_users"))
    )
    top_states = top_n_per_group(
        state_metrics, ["region"], 1, "txn_amount", ties=["state"]
    ).selectExpr(
        "region", "state AS champion", "value_per_user AS champion_value_per_user"
    )
    return state_metrics.join(broadcast_if_small(top_states), "region").selectExpr(
        "state",
        "region",
        "txn_amount",
        "value_per_user",
        "champion",
        "champion_value_per_user",
        "greatest(champion_value_per_user - value_per_user, 0) * registered_users AS headroom",
    )


def value_growth_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each state's year-over-year value change into price, volume and mix effects.

    ``volume_effect`` comes from the change in transaction count at the previous year's mix and
    ticket sizes, ``mix_effect`` from shifts between categories, and ``ticket_effect`` from changes
    in ticket size. These are rounded to whole rupees and cover categories with transactions in
    both years. ``other_effect`` is the change in the remaining categories.
    """
    transactions = read_table(spark, source, "agg_transaction").filter(
        "state IS NOT NULL"
    )
    category_totals = sum_by(
        transactions, ["state", "year", "category"], n="txn_count", a="txn_amount"
    )
    # Emit each count and amount twice: as (n, a) for its year and as baseline (m, b) for the next.
    stacked_totals = category_totals.selectExpr(
        "state",
        "category",
        """stack(2, bigint(year), n, a, NULL, NULL,
                    year + 1L, NULL, NULL, n, a) AS (year, n, a, m, b)""",
    )
    both_years_filter = "FILTER (WHERE n > 0 AND m > 0)"
    change_expr = "coalesce(a, 0) - coalesce(b, 0)"
    yearly_totals = (
        sum_by(stacked_totals, ["state", "year", "category"], "n", "a", "m", "b")
        .groupBy("state", "year")
        .agg(
            expr("count(a) > 0 AND count(b) > 0 AS in_both_years"),
            expr(f"sum({change_expr}) AS change"),
            expr(
                f"sum({_paise_at_previous_ticket('n', 'b', 'm')}) {both_years_filter} AS at_old_tickets"
            ),
            *(
                expr(f"sum({column}) {both_years_filter} AS {column}")
                for column in "namb"
            ),
        )
        .filter("in_both_years")
        .withColumn("at_old_mix", expr(_paise_at_previous_ticket("n", "b", "m")))
    )
    return yearly_totals.selectExpr(
        "state",
        "int(year) AS year",
        f"CAST(change AS {MONEY_TOTAL}) AS amount_change",
        f"{_round_to_rupees('at_old_mix - 100 * b')} AS volume_effect",
        f"{_round_to_rupees('at_old_tickets - at_old_mix')} AS mix_effect",
        f"{_round_to_rupees('100 * a - at_old_tickets')} AS ticket_effect",
        f"CAST(change - ({change_expr}) AS {MONEY_TOTAL}) AS other_effect",
    )


def category_mix_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's value share per valid quarter and its percentage-point change.

    ``qoq_points`` and ``yoy_points`` compare with exactly one and four quarters earlier, and are
    null if the category has no rows in that quarter. This reveals a plateau in share before it
    appears in the yearly totals.
    """
    transactions = read_table(spark, source, "agg_transaction").filter(VALID_QUARTER)
    return (
        sum_by(transactions, [*PERIOD, "category"], "txn_amount")
        .withColumn("total", F.sum("txn_amount").over(Window.partitionBy(*PERIOD)))
        .select(*PERIOD, "category", percent("txn_amount", "total").alias("share_pct"))
        .selectExpr(
            "*",
            f"share_pct - {_lag_quarters('share_pct', 1, 'PARTITION BY category')} AS qoq_points",
            f"share_pct - {_lag_quarters('share_pct', 4, 'PARTITION BY category')} AS yoy_points",
        )
    )


def seasonally_adjusted_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Seasonally adjust national value per valid quarter to separate seasonal dips from the trend.

    Uses classical multiplicative decomposition: a quarter's ``seasonal_factor`` is its mean ratio
    to a centred one-year moving average, normalised so that the four factors average 1. The factors
    are null until each of Q1 to Q4 has an observation with two quarters of data on both sides.
    """
    transactions = read_table(spark, source, "agg_transaction").filter(VALID_QUARTER)
    window_5q = f"({_BY_CALENDAR} RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)"
    window_3q = f"({_BY_CALENDAR} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    # Adding the two window sums gives the 2x4 moving average weights (1, 2, 2, 2, 1).
    quarterly_totals = sum_by(transactions, PERIOD, "txn_amount").selectExpr(
        "*",
        f"""IF(count(*) OVER {window_5q} = 5, sum(txn_amount) OVER {window_5q} + sum(txn_amount) OVER {window_3q},
               NULL) AS eight_averages""",
        f"{_lag_quarters('txn_amount', 1)} AS last_quarter",
        f"{_lag_quarters('txn_amount', 4)} AS last_year",
    )
    seasonal_factors = (
        quarterly_totals.groupBy("quarter")
        .agg(avg(ratio("8 * txn_amount", "eight_averages")).alias("raw"))
        .selectExpr(
            "quarter",
            "IF(count(raw) OVER () = 4, try_divide(raw, avg(raw) OVER ()), NULL) seasonal_factor",
        )
    )
    adjusted_growth_expr = (
        f"100 * (try_divide(adjusted, {_lag_quarters('adjusted', 1)}) - 1)"
    )
    return (
        quarterly_totals.join(seasonal_factors, "quarter")
        .withColumn("adjusted", try_divide("txn_amount", "seasonal_factor"))
        .select(
            *PERIOD,
            "txn_amount",
            growth("txn_amount", "last_quarter").alias("qoq_pct"),
            growth("txn_amount", "last_year").alias("yoy_pct"),
            "seasonal_factor",
            expr("adjusted AS adjusted_amount"),
            expr(f"{adjusted_growth_expr} AS adjusted_qoq_pct"),
        )
    )


def _lag_quarters(column: str, offset: int, partition_clause: str = "") -> str:
    """Return SQL for the value of ``column`` exactly ``offset`` calendar quarters earlier."""
    frame = f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"
    return f"max({column}) OVER ({partition_clause} {_BY_CALENDAR} {frame})"


def _paise_at_previous_ticket(count: str, old_amount: str, old_count: str) -> str:
    """Return SQL for ``count`` times the previous ticket size, in paise to six decimal places."""
    return (
        f"try_divide({count} * CAST(100 * {old_amount} AS decimal(38,0)), {old_count})"
    )


def _round_to_rupees(paise: str) -> str:
    """Return SQL that rounds paise to whole rupees, half away from zero.

    Rounds to four decimal places first, so that precision lost in repeating decimals such as
    thirds does not change how an exact half is rounded.
    """
    return f"coalesce(double(round(round({paise}, 4) / 100)), 0)"
