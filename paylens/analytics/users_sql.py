"""DuckDB reference queries used to test the user and device analyses."""

from paylens.analytics.districts_sql import top_n_rows
from paylens.analytics.states_sql import state_leaderboard
from paylens.functions.arithmetic_sql import (
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from paylens.operators.periods_sql import is_latest_period

_USAGE_AGGREGATES = "sum(registered_users)::BIGINT AS registered_users, sum(app_opens)::BIGINT AS app_opens"
_QUARTERLY_USAGE = (
    f"SELECT year, quarter, {_USAGE_AGGREGATES} FROM agg_user GROUP BY ALL"
)
_LATEST_YEAR_USERS = "(FROM agg_user QUALIFY year = max(year) OVER ())"
_PREVIOUS_USERS = "lag(registered_users) OVER w"

USER_QUARTERLY_GROWTH = f"""
SELECT *, {rounded_percent(f"registered_users - {_PREVIOUS_USERS}", _PREVIOUS_USERS)} AS qoq_pct,
       {rounded_ratio("app_opens", "registered_users", 1, even=True)} AS opens_per_user,
       {is_latest_period("agg_user")} AS is_latest
FROM ({_QUARTERLY_USAGE}) WINDOW w AS (ORDER BY year, quarter)"""

USER_YEARLY_ENGAGEMENT = f"""
WITH usage AS (
    SELECT year, {ratio("sum(app_opens)", "sum(registered_users)")} AS opens_per_user,
           max(registered_users) AS registered_users
    FROM ({_QUARTERLY_USAGE}) GROUP BY ALL),
payments AS (
    SELECT year, {percent("value - lag(value) OVER w", "lag(value) OVER w")} AS value_growth_pct
    FROM (SELECT year, sum(txn_amount) AS value FROM agg_transaction GROUP BY ALL)
    WINDOW w AS (ORDER BY year))
SELECT year, registered_users, opens_per_user,
       {percent(f"registered_users - {_PREVIOUS_USERS}", _PREVIOUS_USERS)} AS user_growth_pct,
       value_growth_pct
FROM usage LEFT JOIN payments USING (year) WINDOW w AS (ORDER BY year)"""

TOP_STATES_BY_USERS = top_n_rows(
    f"""SELECT state_display, sum(registered_users)::BIGINT AS registered_users
        FROM {_LATEST_YEAR_USERS} JOIN dim_state USING (state) GROUP BY ALL""",
    "registered_users DESC, state_display",
    10,
)

STATE_ENGAGEMENT_LEADERS = top_n_rows(
    f"""SELECT state_display, {ratio("app_opens", "registered_users")} AS opens_per_user
        FROM (SELECT state_display, {_USAGE_AGGREGATES}
              FROM agg_user JOIN dim_state USING (state) GROUP BY ALL)
        WHERE registered_users > 0""",
    "opens_per_user DESC, state_display",
    10,
)

STATE_TXN_PER_USER = state_leaderboard(
    f"""SELECT state, {rounded_ratio("volume", "registered_users", 1)} AS txn_per_user
        FROM (SELECT state, sum(txn_count) AS volume FROM agg_transaction GROUP BY ALL)
        JOIN (SELECT state, {_USAGE_AGGREGATES} FROM {_LATEST_YEAR_USERS} GROUP BY ALL) USING (state)""",
    "txn_per_user",
    15,
)

REGION_ENGAGEMENT = f"""
WITH regions AS (
    SELECT region, year, quarter, count(*) AS states, {_USAGE_AGGREGATES}, sum(volume)::BIGINT AS txn_count
    FROM (SELECT state, year, quarter, {_USAGE_AGGREGATES} FROM agg_user GROUP BY ALL)
    JOIN (SELECT state, year, quarter, sum(txn_count) AS volume FROM agg_transaction GROUP BY ALL)
        USING (state, year, quarter)
    JOIN dim_state USING (state) GROUP BY ALL)
SELECT *, {ratio("app_opens", "registered_users")} AS opens_per_user,
       {ratio("app_opens", "txn_count")} AS opens_per_txn
FROM regions"""

SIGNUP_HEAVY_STATES = f"""
SELECT state, state_display, registered_users,
       {ratio("app_opens", "registered_users")} AS opens_per_user
FROM (SELECT state, {_USAGE_AGGREGATES} FROM agg_user WHERE {is_latest_period("agg_user")} GROUP BY ALL)
JOIN dim_state USING (state)
WHERE registered_users > 0
QUALIFY registered_users > median(registered_users) OVER ()
    AND opens_per_user < median(opens_per_user) OVER ()"""

DEVICE_BRAND_SHARE = f"""
SELECT *, {rounded_percent("users", "sum(users) OVER ()")} AS pct
FROM (SELECT brand, sum(user_count)::BIGINT AS users
      FROM (FROM agg_user_device QUALIFY year = max(year) OVER ()) GROUP BY ALL)"""

BRAND_SHARE_TREND = f"""
WITH shares AS (
    SELECT *, {percent("users", "sum(users) OVER (PARTITION BY year, quarter)")} AS share_pct
    FROM (SELECT year, quarter, brand, sum(user_count)::BIGINT AS users
          FROM agg_user_device GROUP BY ALL))
SELECT now.*, now.share_pct - earlier.share_pct AS yoy_points
FROM shares now LEFT JOIN shares earlier
    ON earlier.year = now.year - 1 AND earlier.quarter = now.quarter
    AND earlier.brand IS NOT DISTINCT FROM now.brand"""
