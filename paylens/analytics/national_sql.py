"""DuckDB reference queries used to test the national analyses."""

from paylens.functions.arithmetic_sql import ratio, rounded_percent
from paylens.operators.periods_sql import is_latest_period

NATIONAL_OVERVIEW = f"""
WITH marked AS (
    SELECT *, {is_latest_period("agg_transaction")} AS latest,
           year = min(year) OVER () AS opening, year = max(year) OVER () AS closing
    FROM agg_transaction),
figures AS (
    SELECT sum(txn_amount) AS total_value, sum(txn_count)::BIGINT AS total_volume,
           {ratio("total_value", "total_volume")} AS avg_ticket_value,
           count(DISTINCT state) AS states, count(DISTINCT year) AS years,
           count(DISTINCT quarter) AS quarters,
           max(year) AS latest_year, max(quarter) FILTER (latest) AS latest_quarter,
           sum(txn_amount) FILTER (latest) AS latest_amount,
           (sum(txn_count) FILTER (latest))::BIGINT AS latest_count,
           {ratio("sum(txn_amount) FILTER (closing)", "sum(txn_amount) FILTER (opening)")} AS gain,
           nullif(max(year) - min(year), 0) AS span
    FROM marked),
user_base AS (SELECT sum(registered_users) FROM agg_user WHERE {is_latest_period("agg_user")})
SELECT * EXCLUDE (gain, span), {ratio("total_volume", "FROM user_base")} AS txn_per_user,
       CASE WHEN gain >= 0 THEN round(100 * (gain ** (1 / span) - 1), 2) END AS cagr_pct
FROM figures"""

_PERIOD_FILTER_CONDITION = (
    "year = coalesce(filter_year, year) AND quarter = coalesce(filter_quarter, quarter)"
)

DASHBOARD_KPIS = f"""
WITH years AS (SELECT year AS filter_year FROM agg_transaction UNION SELECT NULL),
quarters AS (SELECT quarter AS filter_quarter FROM agg_transaction UNION SELECT NULL),
offered AS (
    SELECT filter_year, unnest((SELECT list(filter_quarter) FROM quarters)) AS filter_quarter
    FROM years),
payments AS (
    SELECT offered.*, coalesce(sum(txn_amount), 0) AS total_value,
           coalesce(sum(txn_count), 0)::BIGINT AS total_volume
    FROM offered LEFT JOIN agg_transaction ON {_PERIOD_FILTER_CONDITION} GROUP BY ALL),
cards AS (
    SELECT payments.*, coalesce(sum(premium_amount), 0) AS insurance_premium,
           coalesce(sum(policy_count), 0)::BIGINT AS insurance_policies
    FROM payments LEFT JOIN agg_insurance ON {_PERIOD_FILTER_CONDITION} GROUP BY ALL),
latest AS (FROM agg_user WHERE {is_latest_period("agg_user")}),
with_users AS (
    SELECT *, (SELECT coalesce(sum(registered_users), 0)::BIGINT FROM latest) AS registered_users,
           (SELECT coalesce(sum(app_opens), 0)::BIGINT FROM latest) AS app_opens
    FROM cards)
SELECT filter_year, filter_quarter, total_value, total_volume,
       coalesce({ratio("total_value", "total_volume")}, 0) AS avg_ticket,
       insurance_premium, insurance_policies,
       coalesce({ratio("insurance_premium", "insurance_policies")}, 0) AS avg_premium,
       registered_users, app_opens,
       coalesce({ratio("app_opens", "registered_users")}, 0) AS opens_per_user
FROM with_users"""

YEARLY_GROWTH = f"""
WITH series AS (
    SELECT year, sum(txn_count)::BIGINT AS txn_count, sum(t.txn_amount) AS txn_amount,
           lag(sum(t.txn_amount)) OVER by_year AS prev_amount
    FROM agg_transaction t GROUP BY year WINDOW by_year AS (ORDER BY year))
SELECT *, txn_amount - prev_amount AS increment,
       {rounded_percent("txn_amount - prev_amount", "prev_amount")} AS yoy_pct,
       {rounded_percent("txn_amount", "sum(txn_amount) OVER ()")} AS pct_of_all_time
FROM series"""

NATIONAL_TREND = f"""
WITH periods AS (
    SELECT year, quarter, format('Q{{}} {{}}', quarter, year) AS period,
           sum(txn_amount) AS txn_amount, sum(txn_count)::BIGINT AS txn_count
    FROM agg_transaction GROUP BY ALL),
series AS (SELECT *, lag(txn_amount) OVER (ORDER BY year, quarter) AS prev_amount FROM periods)
SELECT *, {rounded_percent("txn_amount - prev_amount", "prev_amount")} AS qoq_pct,
       {ratio("sum(txn_amount) OVER recent", "count(*) OVER recent")} AS ma_4q,
       sum(txn_amount) OVER so_far AS running_total
FROM series
WINDOW so_far AS (ORDER BY year, quarter), recent AS (ORDER BY year, quarter ROWS 3 PRECEDING)"""

QUARTER_SEASONALITY = f"""
WITH pooled AS (
    SELECT quarter, 1 AS base_quarter, sum(txn_amount) AS amount, count(*) AS size,
           count(DISTINCT year) AS years
    FROM agg_transaction GROUP BY quarter)
SELECT q.quarter, q.amount AS txn_amount,
       {ratio("q.amount", "q.size")} AS avg_row_amount,
       {ratio("q.amount", "q.years")} AS avg_period_amount,
       {rounded_percent("q.amount * b.size - b.amount * q.size", "b.amount * q.size")}
           AS row_uplift_pct,
       {rounded_percent("q.amount * b.years - b.amount * q.years", "b.amount * q.years")}
           AS period_uplift_pct
FROM pooled q LEFT JOIN pooled b ON b.quarter = q.base_quarter"""

PEAK_QUARTERS = """
WITH peaks AS (
    SELECT DISTINCT ON (year) year, quarter, sum(txn_amount) AS amt
    FROM agg_transaction GROUP BY ALL ORDER BY amt DESC, quarter)
SELECT *, row_number() OVER (ORDER BY amt DESC, year) = 1 AS is_overall_peak FROM peaks"""
