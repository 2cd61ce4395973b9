"""DuckDB reference queries used to test the state analyses."""

from paylens.functions.arithmetic_sql import (
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from paylens.operators.periods_sql import is_latest_period, expand_period_filters

_TRANSACTIONS_WITH_STATE = "agg_transaction JOIN dim_state USING (state)"
_TXN_AGGREGATES = "sum(txn_amount) AS txn_amount, sum(txn_count)::BIGINT AS txn_count"
_TOTALS_BY_STATE_NAME = f"SELECT state_display, {_TXN_AGGREGATES} FROM {_TRANSACTIONS_WITH_STATE} GROUP BY ALL"

STATE_RANKING = f"""
WITH totals AS (
    SELECT filter_year, filter_quarter, state_display AS state, region, {_TXN_AGGREGATES}
    FROM {expand_period_filters("agg_transaction")} JOIN dim_state USING (state) GROUP BY ALL)
SELECT *, {rounded_percent("txn_amount", "sum(txn_amount) OVER f", even=True)} AS market_share_pct,
       {rounded_ratio("txn_amount", "txn_count", 2, even=True)} AS avg_ticket,
       (rank() OVER (f ORDER BY txn_amount DESC))::INT AS rank,
       row_number() OVER (f ORDER BY txn_amount DESC, state, region) = 1 AS is_leader
FROM totals WINDOW f AS (PARTITION BY filter_year, filter_quarter)"""

STATE_PARETO = f"""
WITH ranked AS (
    SELECT state_display, txn_amount, (rank() OVER w)::INT AS value_rank,
           sum(txn_amount) OVER w AS running_value, sum(txn_amount) OVER () AS listed,
           (SELECT sum(txn_amount) FROM agg_transaction) AS nationwide
    FROM ({_TOTALS_BY_STATE_NAME}) WINDOW w AS (ORDER BY txn_amount DESC))
SELECT state_display, txn_amount, value_rank,
       {rounded_percent("txn_amount", "nationwide")} AS market_share_pct, running_value,
       {rounded_percent("running_value", "listed")} AS cumulative_pct
FROM ranked"""

STATE_EXTREMES = f"""
SELECT kind, (row_number() OVER (
           PARTITION BY kind
           ORDER BY if(kind = 'top', -txn_amount, txn_amount), state_display))::INT AS position,
       state_display, txn_amount, txn_count
FROM (SELECT *, unnest(['top', 'bottom']) AS kind FROM ({_TOTALS_BY_STATE_NAME}))
QUALIFY position <= 10"""

STATE_AVG_TICKET = f"""
SELECT state_display, {ratio("txn_amount", "txn_count")} AS avg_ticket,
       (row_number() OVER (ORDER BY avg_ticket DESC, state_display))::INT AS position
FROM ({_TOTALS_BY_STATE_NAME})"""

TOP_STATES_IN_PERIOD = f"""
SELECT year, quarter,
       (row_number() OVER (PARTITION BY year, quarter ORDER BY txn_amount DESC, state_display))::INT
           AS position,
       state_display, txn_amount, txn_count, {is_latest_period("agg_transaction")} AS is_latest
FROM (SELECT year, quarter, state_display, {_TXN_AGGREGATES} FROM {_TRANSACTIONS_WITH_STATE} GROUP BY ALL)
QUALIFY position <= 5"""

TOP_STATES_BY_METRIC = """
WITH figures AS (
    SELECT state, 'txn_amount' AS metric, txn_amount AS figure FROM agg_transaction
    UNION ALL SELECT state, 'txn_count', txn_count FROM agg_transaction
    UNION ALL SELECT state, 'premium', premium_amount FROM agg_insurance),
totals AS (
    SELECT metric, state_display, region, sum(figure) AS value
    FROM figures JOIN dim_state USING (state) GROUP BY ALL)
SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY value DESC, state_display, region))::INT
           AS position,
       state_display, region, value
FROM totals QUALIFY position <= 15"""

ABOVE_AVERAGE_STATES = """
WITH above AS (
    FROM (SELECT state, sum(txn_amount) AS amt FROM agg_transaction GROUP BY ALL)
    QUALIFY amt * count(*) OVER () > sum(amt) OVER ())
SELECT state, state_display, amt FROM above JOIN dim_state USING (state)"""


def state_leaderboard(subquery: str, metric: str, limit: int) -> str:
    """Build SQL for the top ``limit`` known states in ``subquery``, ranked by ``metric``."""
    return f"""
    SELECT (row_number() OVER (ORDER BY {metric} DESC, state_display, state))::INT AS position,
           state, state_display, {metric}
    FROM ({subquery}) JOIN dim_state USING (state) QUALIFY position <= {limit}"""


def first_to_last_year_growth(table: str, key: str) -> str:
    """Build SQL for the ``opening`` value and first-to-last-year ``growth_pct`` per ``key``."""
    return f"""
    SELECT *, {rounded_percent("closing - opening", "opening", places=1)} AS growth_pct
    FROM (SELECT {key}, sum(txn_amount) FILTER (year = earliest) AS opening,
                 sum(txn_amount) FILTER (year = latest) AS closing
          FROM (SELECT *, min(year) OVER () AS earliest, max(year) OVER () AS latest FROM {table})
          GROUP BY ALL)"""


FASTEST_STATES = state_leaderboard(
    first_to_last_year_growth("agg_transaction", "state"), "growth_pct", 10
)

STATE_QUARTERLY_GROWTH = f"""
SELECT *, {rounded_percent("amt - lag(amt) OVER w", "lag(amt) OVER w")} AS qoq_pct
FROM (SELECT state, year, quarter, sum(txn_amount) AS amt
      FROM agg_transaction WHERE state IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY state ORDER BY year, quarter)"""

STATE_CATEGORY_MIX = f"""
WITH cells AS (SELECT state, category, sum(txn_amount) AS txn_amount FROM {_TRANSACTIONS_WITH_STATE} GROUP BY ALL),
ranks AS (
    SELECT state, (rank() OVER (ORDER BY sum(txn_amount) DESC))::INT AS state_rank
    FROM cells GROUP BY state),
shares AS (
    SELECT *, {percent("txn_amount", "sum(txn_amount) OVER (PARTITION BY state)")} AS state_pct,
           {percent("sum(txn_amount) OVER (PARTITION BY category)", "sum(txn_amount) OVER ()")}
               AS national_pct
    FROM cells)
SELECT shares.*, state_pct / nullif(national_pct, 0) AS mix_index, state_rank
FROM shares JOIN ranks USING (state)"""
