"""DuckDB reference queries used to test the planning analyses."""

from paylens.analytics.national_sql import NATIONAL_OVERVIEW
from paylens.analytics.states_sql import first_to_last_year_growth
from paylens.functions.arithmetic_sql import percent, ratio
from paylens.operators.periods_sql import is_latest_period

STATE_GROWTH_TARGETS = f"""
WITH ends AS (
    SELECT state, opening, coalesce(closing, 0) AS latest_amount,
           {ratio("sum(closing) OVER ()", "sum(opening) OVER ()")} AS national_gain,
           {ratio("latest_amount", "opening")} AS gain,
           (SELECT nullif(max(year) - min(year), 0) FROM agg_transaction) AS span
    FROM ({first_to_last_year_growth("agg_transaction", "state")}))
SELECT state, state_display,
       CASE WHEN gain >= 0 THEN round(100 * (gain ** (1 / span) - 1), 2) END AS cagr_pct,
       (SELECT cagr_pct FROM ({NATIONAL_OVERVIEW})) AS national_cagr_pct, latest_amount,
       opening * national_gain AS target_amount, target_amount - latest_amount AS shortfall
FROM ends JOIN dim_state USING (state) WHERE opening > 0"""

_IS_LATEST_PERIOD = is_latest_period("(FROM agg_user WHERE quarter BETWEEN 1 AND 4)")

REGIONAL_HEADROOM = f"""
WITH figures AS (
    SELECT state, region, txn_amount, {ratio("txn_amount", "users")} AS value_per_user, users
    FROM (SELECT state, sum(txn_amount) AS txn_amount
          FROM agg_transaction WHERE {_IS_LATEST_PERIOD} GROUP BY ALL)
    JOIN (SELECT state, sum(registered_users) users FROM agg_user WHERE {_IS_LATEST_PERIOD} GROUP BY ALL)
        USING (state)
    JOIN dim_state USING (state) WHERE users > 0)
SELECT * EXCLUDE (users), first(state) OVER w AS champion,
       first(value_per_user) OVER w AS champion_value_per_user,
       greatest(champion_value_per_user - value_per_user, 0) * users AS headroom
FROM figures WINDOW w AS (PARTITION BY region ORDER BY txn_amount DESC, state)"""

_TRANSACTIONS_WITH_PERIOD_INDEX = "(SELECT *, year * 4 + quarter AS t FROM agg_transaction WHERE quarter BETWEEN 1 AND 4)"

CATEGORY_MIX_DRIFT = f"""
WITH shares AS (
    SELECT *, {percent("value", "sum(value) OVER (PARTITION BY t)")} AS share_pct
    FROM (SELECT t, year, quarter, category, sum(txn_amount) AS value
          FROM {_TRANSACTIONS_WITH_PERIOD_INDEX} GROUP BY ALL))
SELECT s.year, s.quarter, s.category, s.share_pct, s.share_pct - q.share_pct AS qoq_points,
       s.share_pct - y.share_pct AS yoy_points
FROM shares s
LEFT JOIN shares q ON q.t = s.t - 1 AND q.category IS NOT DISTINCT FROM s.category
LEFT JOIN shares y ON y.t = s.t - 4 AND y.category IS NOT DISTINCT FROM s.category"""


def _value_at_offset(
    offset: int, column: str = "txn_amount", table: str = "periods"
) -> str:
    return f"(SELECT {column} FROM {table} other WHERE other.t = this.t + {offset})"


SEASONALLY_ADJUSTED_TREND = f"""
WITH periods AS (SELECT t, year, quarter, sum(txn_amount) txn_amount FROM {_TRANSACTIONS_WITH_PERIOD_INDEX} GROUP BY ALL),
around AS (
    SELECT *, {_value_at_offset(-1)} AS last_quarter, {_value_at_offset(-4)} AS last_year,
           {_value_at_offset(-2)} + 2 * ({_value_at_offset(-1)} + txn_amount + {_value_at_offset(1)}) + {_value_at_offset(2)} AS weighted
    FROM periods this),
factors AS (
    SELECT quarter,
           CASE WHEN count(raw) OVER () = 4 THEN raw / avg(raw) OVER () END AS seasonal_factor
    FROM (SELECT quarter, avg({ratio("8 * txn_amount", "weighted")}) raw FROM around GROUP BY ALL)),
adjusted AS (
    SELECT t, year, quarter, txn_amount,
           {percent("txn_amount - last_quarter", "last_quarter")} AS qoq_pct,
           {percent("txn_amount - last_year", "last_year")} AS yoy_pct,
           seasonal_factor, txn_amount / nullif(seasonal_factor, 0) AS adjusted_amount
    FROM around JOIN factors USING (quarter))
SELECT * EXCLUDE (t),
       100 * (adjusted_amount / nullif({_value_at_offset(-1, "adjusted_amount", "adjusted")}, 0) - 1)
           AS adjusted_qoq_pct
FROM adjusted this"""

# Use fixed-point integer division, in millionths of a paisa, to avoid floating-point error.
_RUPEE_SCALE = 10**8
_VALUE_AT_PREVIOUS_TICKET = f"n * (b * {_RUPEE_SCALE})::HUGEINT // m"


def _round_to_rupees(scaled_amount: str) -> str:
    rounded = f"sign({scaled_amount}) * ((abs({scaled_amount}) + {_RUPEE_SCALE // 2 + 50}) // {_RUPEE_SCALE})"
    return f"coalesce({rounded}, 0)::DOUBLE"


VALUE_GROWTH_BRIDGE = f"""
WITH cells AS (
    SELECT state, year, category, sum(txn_count) AS volume, sum(txn_amount) AS amount
    FROM agg_transaction GROUP BY ALL),
years AS (SELECT state, year, sum(amount) AS amount FROM cells GROUP BY ALL),
compared AS (
    SELECT state, year, sum({_VALUE_AT_PREVIOUS_TICKET}) e, sum(n) n, sum(m) m, sum(a) a, sum(b) b
    FROM (SELECT now.state, now.year, now.volume n, now.amount a, past.volume m, past.amount b
          FROM cells now JOIN cells past ON now.state = past.state AND now.year = past.year + 1
                                        AND now.category IS NOT DISTINCT FROM past.category
          WHERE now.volume > 0 AND past.volume > 0)
    GROUP BY ALL)
SELECT state, year, amount_change,
       {_round_to_rupees(f"{_VALUE_AT_PREVIOUS_TICKET} - (b * {_RUPEE_SCALE})::HUGEINT")} AS volume_effect,
       {_round_to_rupees(f"e - {_VALUE_AT_PREVIOUS_TICKET}")} AS mix_effect,
       {_round_to_rupees(f"(a * {_RUPEE_SCALE})::HUGEINT - e")} AS ticket_effect,
       amount_change - coalesce(a - b, 0) AS other_effect
FROM (SELECT now.state, now.year, now.amount - past.amount AS amount_change
      FROM years now JOIN years past ON now.state = past.state AND now.year = past.year + 1)
LEFT JOIN compared USING (state, year)"""
