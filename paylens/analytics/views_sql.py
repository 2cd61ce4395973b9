"""DuckDB reference queries used to test the views and parameterised queries."""

from paylens.functions.arithmetic_sql import percent, ratio
from paylens.operators.periods_sql import is_latest_period

STATE_QUARTER_SUMMARY = """
FROM agg_transaction JOIN dim_state USING (state)
SELECT state, year, quarter, state_display, region, sum(txn_count)::BIGINT AS txn_count,
       sum(txn_amount) AS txn_amount
GROUP BY ALL"""

ZONE_TREND = """
FROM agg_transaction JOIN dim_state USING (state)
SELECT zone, year, sum(txn_count)::BIGINT AS txn_count, sum(txn_amount) AS txn_amount
WHERE category = 'Recharge & bill payments' AND year >= 2021
GROUP BY ALL"""

_IS_LATEST_PERIOD = is_latest_period("agg_transaction")
_NATIONAL_TOTAL = "SELECT sum(txn_amount) FROM agg_transaction"

STATE_PROFILES = f"""
SELECT state_display, region, slugs, {ratio("amount", "volume")} AS avg_ticket,
       amount AS txn_amount, {percent("amount", _NATIONAL_TOTAL)} AS share_pct,
       {percent("latest", f"{_NATIONAL_TOTAL} WHERE {_IS_LATEST_PERIOD}")} AS latest_share_pct,
       policy_count, premium_amount
FROM (SELECT state_display, region, sum(txn_amount) AS amount, sum(txn_count) AS volume,
             sum(txn_amount) FILTER ({_IS_LATEST_PERIOD}) AS latest
      FROM agg_transaction JOIN dim_state USING (state) GROUP BY state_display, region)
JOIN (SELECT state_display, region, count(*) AS slugs FROM dim_state GROUP BY ALL)
    USING (state_display, region)
LEFT JOIN (SELECT state_display, region, sum(policy_count)::BIGINT AS policy_count,
                  sum(premium_amount) AS premium_amount
           FROM agg_insurance JOIN dim_state USING (state) GROUP BY ALL)
    USING (state_display, region)"""
