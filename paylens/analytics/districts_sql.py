"""DuckDB reference queries for testing the district analyses."""

from paylens.analytics.states_sql import first_to_last_year_growth
from paylens.functions.arithmetic_sql import (
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from paylens.operators.periods_sql import expand_period_filters

DISTRICT_KEY_NOT_NULL = "state IS NOT NULL AND district IS NOT NULL"


def top_n_per_filter(table: str, geo_col: str, limit: int) -> str:
    """Build SQL for the top ``limit`` ``geo_col`` values by transaction value per period filter."""
    return f"""
    SELECT filter_year, filter_quarter,
           (row_number() OVER (PARTITION BY filter_year, filter_quarter
                               ORDER BY txn_amount DESC, {geo_col}))::INT AS position,
           {geo_col}, txn_amount, txn_count
    FROM (SELECT filter_year, filter_quarter, {geo_col}, sum(txn_amount) AS txn_amount,
                 sum(txn_count)::BIGINT AS txn_count
          FROM {expand_period_filters(table)} GROUP BY ALL)
    QUALIFY position <= {limit}"""


def top_n_per_state(table: str, geo_col: str, limit: int) -> str:
    """Build SQL for the top ``limit`` ``geo_col`` values by transaction value per known state."""
    return f"""
    SELECT state, (row_number() OVER (PARTITION BY state ORDER BY amt DESC, {geo_col}))::INT
               AS position,
           state_display, {geo_col}, amt
    FROM (SELECT state, state_display, {geo_col}, sum(txn_amount) AS amt
          FROM {table} JOIN dim_state USING (state) GROUP BY ALL)
    QUALIFY position <= {limit}"""


def top_n_rows(query: str, order_by: str, limit: int) -> str:
    """Build SQL for the top ``limit`` rows of ``query``, with a ``position`` column."""
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS position, * FROM ({query})
    QUALIFY position <= {limit}"""


TOP_DISTRICTS = f"""
SELECT *, {rounded_ratio("txn_amount", "txn_count", 0, even=True)} AS avg_ticket
FROM ({top_n_per_filter("map_transaction", "district", 15)})"""

TOP_DISTRICTS_PER_STATE = top_n_per_state("map_transaction", "district", 3)

DISTRICT_TICKET_LEADERS = top_n_rows(
    f"""SELECT district, {ratio("sum(txn_amount)", "sum(txn_count)")} AS avg_ticket,
               sum(txn_amount) AS txn_amount
        FROM map_transaction GROUP BY ALL HAVING sum(txn_count) > 0""",
    "avg_ticket DESC, district",
    15,
)

FASTEST_DISTRICTS = top_n_rows(
    f"""SELECT district, growth_pct FROM ({first_to_last_year_growth("map_transaction", "district")})
        WHERE opening > 0""",
    "growth_pct DESC, district",
    15,
)

DISTRICT_PARETO = f"""
SELECT *, row_number() OVER w AS position, (ntile(5) OVER w)::INT AS quintile,
       sum(amt) OVER w AS running_value,
       {percent("sum(amt) OVER w", "sum(amt) OVER ()")} AS cumulative_pct
FROM (FROM map_transaction SELECT state, district, sum(txn_amount) AS amt GROUP BY ALL)
WINDOW w AS (ORDER BY amt DESC, state, district)"""

_MEDIAN = "((amounts[(len(amounts) + 1) // 2] + amounts[len(amounts) // 2 + 1]) * 0.5)"

DISTRICT_CONCENTRATION = f"""
WITH figures AS (
    SELECT count(DISTINCT district) AS active_districts, count(DISTINCT state) AS states,
           count(*) AS n_districts, sum(amt) AS total, list(amt ORDER BY amt DESC) AS amounts,
           sum(amt) FILTER (quintile = 1) AS first_quintile
    FROM ({DISTRICT_PARETO}))
SELECT active_districts, states, n_districts,
       {rounded_percent("first_quintile", "total")} AS top20pct_district_share,
       {rounded_percent("coalesce(list_sum(amounts[1:n_districts // 5]), 0)", "total")}
           AS pareto_dist,
       amounts[1] - {_MEDIAN} AS top_median_gap
FROM figures"""

DISTRICT_LEADER_GAP = f"""
WITH cells AS (
    SELECT state, year, quarter, district, sum(txn_amount) AS amount
    FROM map_transaction WHERE {DISTRICT_KEY_NOT_NULL} GROUP BY ALL),
periods AS (
    SELECT state, year, quarter, count(*) AS districts,
           first(district ORDER BY amount DESC, district) AS leader, max(amount) AS leader_amount,
           list(amount ORDER BY amount) AS amounts
    FROM cells GROUP BY ALL)
SELECT * EXCLUDE (amounts), {_MEDIAN} AS median_amount, leader_amount - {_MEDIAN} AS gap,
       [year, quarter] = max([year, quarter]) OVER () AS is_latest
FROM periods"""

DISTRICT_SCORECARD = f"""
WITH payments AS (
    SELECT state, district, year, sum(txn_amount) AS txn_amount, sum(txn_count)::BIGINT AS txn_count
    FROM map_transaction WHERE {DISTRICT_KEY_NOT_NULL} GROUP BY ALL),
usage AS (
    SELECT state, district, year, sum(opens)::BIGINT AS app_opens, max(users)::BIGINT AS peak_users
    FROM (SELECT state, district, year, quarter, sum(app_opens) AS opens,
                 sum(registered_users) AS users
          FROM map_user WHERE {DISTRICT_KEY_NOT_NULL} GROUP BY ALL)
    GROUP BY ALL),
cover AS (
    SELECT state, district, year, sum(premium_amount) AS premium_amount
    FROM map_insurance WHERE {DISTRICT_KEY_NOT_NULL} GROUP BY ALL),
cards AS (
    SELECT state, district, year, txn_amount, txn_count, app_opens, premium_amount, peak_users,
           {ratio("txn_amount", "peak_users")} AS value_per_user,
           {percent("premium_amount", "txn_amount")} AS insurance_pct
    FROM payments FULL JOIN usage USING (state, district, year)
    FULL JOIN cover USING (state, district, year)),
benchmarks AS (
    SELECT year, {ratio("sum(txn_amount)", "sum(peak_users)")} AS benchmark
    FROM payments JOIN usage USING (state, district, year) GROUP BY ALL)
SELECT cards.*, value_per_user / nullif(benchmark, 0) AS weight_index
FROM cards LEFT JOIN benchmarks USING (year)"""


def _format_label(number: str, size: str, decimals: int, suffix: str) -> str:
    formatted = f"printf('%.{decimals}f', abs({number} / {size}))"
    integer_part = f"format('{{:,}}', split_part({formatted}, '.', 1)::BIGINT)"
    fractional_part = f"regexp_extract({formatted}, '[.].*')"
    return f"if({number} < 0, '-', '') || {integer_part} || {fractional_part} || '{suffix}'"


DISPLAY_LABELS = f"""
SELECT * EXCLUDE (a, c, in_state),
       'Rs ' || {_format_label("a", "1e7", 2, " Cr")} AS crore_label,
       'Rs ' || {_format_label("a", "1e7", 0, " Cr")} AS whole_crore_label,
       'Rs ' || {_format_label("a", "1e12", 2, " lakh crore")} AS lakh_crore_label,
       'Rs ' || CASE WHEN abs(a) >= 1e7 THEN {_format_label("a", "1e7", 2, " Cr")}
                     WHEN abs(a) >= 1e5 THEN {_format_label("a", "1e5", 2, " L")}
                     ELSE {_format_label("a", "1", 0, "")} END AS amount_label,
       CASE WHEN abs(c) >= 1e7 THEN {_format_label("c", "1e7", 2, " Cr")}
            WHEN abs(c) >= 1e5 THEN {_format_label("c", "1e5", 2, " L")}
            WHEN abs(c) >= 1e3 THEN {_format_label("c", "1e3", 1, " K")}
            ELSE {_format_label("c", "1", 0, "")} END AS count_label,
       CASE WHEN c >= 1e9 THEN {_format_label("c", "1e9", 2, " billion")}
            WHEN c >= 1e7 THEN {_format_label("c", "1e7", 2, " Cr")}
            WHEN c >= 1e5 THEN {_format_label("c", "1e5", 2, " lakh")}
            ELSE {_format_label("c", "1", 0, "")} END AS report_count_label,
       coalesce({rounded_percent("txn_amount", "in_state", even=True)}, 0) AS state_pct
FROM (SELECT *, txn_amount::VARCHAR::DOUBLE AS a, txn_count::DOUBLE AS c,
             sum(txn_amount) OVER (PARTITION BY state, year, quarter) AS in_state
      FROM map_transaction)"""
