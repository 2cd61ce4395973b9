"""DuckDB reference queries for testing the insurance analyses."""

from paylens.analytics.districts_sql import top_n_rows
from paylens.analytics.states_sql import state_leaderboard
from paylens.functions.arithmetic_sql import ratio, rounded_percent
from paylens.operators.periods_sql import expand_period_filters

_SALES_AGGREGATES = (
    "sum(premium_amount) AS premium, sum(policy_count)::BIGINT AS policies"
)
_FILTERED_INSURANCE = (
    f"{expand_period_filters('agg_insurance')} JOIN dim_state USING (state)"
)

INSURANCE_BY_STATE = f"""
SELECT *, (row_number() OVER (PARTITION BY filter_year, filter_quarter
                              ORDER BY premium DESC, state, region))::INT AS position
FROM (SELECT filter_year, filter_quarter, state_display AS state, region, {_SALES_AGGREGATES}
      FROM {_FILTERED_INSURANCE} GROUP BY ALL)"""

INSURANCE_BY_REGION = f"""
SELECT *, {ratio("premium", "policies")} AS avg_premium
FROM (SELECT filter_year, filter_quarter, region, {_SALES_AGGREGATES} FROM {_FILTERED_INSURANCE} GROUP BY ALL)"""

INSURANCE_PENETRATION = state_leaderboard(
    f"""SELECT state, {rounded_percent("premium", "value", places=3)} AS insurance_penetration_pct
        FROM (SELECT state, {_SALES_AGGREGATES} FROM agg_insurance GROUP BY ALL)
        JOIN (SELECT state, sum(txn_amount) AS value FROM agg_transaction GROUP BY ALL)
            USING (state)""",
    "insurance_penetration_pct",
    15,
)

INSURANCE_YEARLY_GROWTH = f"""
SELECT *, {rounded_percent("premium - lag(premium) OVER w", "lag(premium) OVER w")} AS yoy_pct
FROM (SELECT year, {_SALES_AGGREGATES} FROM agg_insurance GROUP BY ALL) WINDOW w AS (ORDER BY year)"""

INSURANCE_TOP_DISTRICTS = top_n_rows(
    f"SELECT district, {_SALES_AGGREGATES} FROM map_insurance GROUP BY ALL",
    "premium DESC, district",
    15,
)
