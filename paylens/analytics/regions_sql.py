"""DuckDB reference queries used to test the regional analyses."""

from paylens.functions.arithmetic_sql import percent, ratio, rounded_percent
from paylens.operators.periods_sql import expand_period_filters

REGION_SHARE = f"""
WITH filtered AS (
    SELECT *, sum(txn_amount) OVER (PARTITION BY filter_year, filter_quarter) AS nationwide
    FROM {expand_period_filters("agg_transaction")}),
regions AS (
    SELECT filter_year, filter_quarter, region, sum(txn_amount) AS txn_amount,
           sum(txn_count)::BIGINT AS txn_count, nationwide
    FROM filtered JOIN dim_state USING (state) GROUP BY ALL)
SELECT * EXCLUDE (nationwide),
       {rounded_percent("txn_amount", "sum(txn_amount) OVER same_filter", even=True)} AS pct_share,
       {rounded_percent("txn_amount", "nationwide")} AS national_pct,
       {ratio("txn_amount", "txn_count")} AS avg_ticket
FROM regions WINDOW same_filter AS (PARTITION BY filter_year, filter_quarter)"""

REGION_TREND = f"""
WITH years AS (
    SELECT region, year, sum(txn_amount) AS txn_amount
    FROM agg_transaction JOIN dim_state USING (state) GROUP BY ALL),
shares AS (
    SELECT *, {percent("txn_amount", "sum(txn_amount) OVER (PARTITION BY year)")} AS share_pct
    FROM years),
changes AS (
    SELECT *, share_pct - lag(share_pct) OVER w AS share_change,
           {percent("txn_amount - lag(txn_amount) OVER w", "lag(txn_amount) OVER w")} AS yoy_pct
    FROM shares WINDOW w AS (PARTITION BY region ORDER BY year))
SELECT *, CASE WHEN yoy_pct IS NOT NULL
               THEN rank() OVER (PARTITION BY year ORDER BY yoy_pct DESC) END::INT AS growth_rank
FROM changes"""

GEO_ROLLUP = f"""
WITH placed AS (FROM {expand_period_filters("agg_transaction")} JOIN dim_state USING (state))
SELECT filter_year, filter_quarter, 'state' AS level, region, state_display AS state,
       sum(txn_amount) AS txn_amount
FROM placed GROUP BY ALL
UNION ALL
SELECT filter_year, filter_quarter, 'region', region, NULL, sum(txn_amount) FROM placed GROUP BY ALL
UNION ALL
SELECT filter_year, filter_quarter, 'country', NULL, NULL, sum(txn_amount) FROM placed GROUP BY ALL
"""

_TOP_PER_REGION_TEMPLATE = """
SELECT DISTINCT ON (region) region, {name}, sum(txn_amount) AS amt
FROM agg_transaction JOIN dim_state USING (state) GROUP BY ALL ORDER BY amt DESC, {name}"""

REGION_CHAMPIONS = _TOP_PER_REGION_TEMPLATE.format(name="state_display")
REGION_TOP_CATEGORY = _TOP_PER_REGION_TEMPLATE.format(name="category")
