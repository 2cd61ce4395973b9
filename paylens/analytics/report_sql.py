"""DuckDB reference queries used to test the report's headline metrics and rankings."""

from paylens.functions.arithmetic_sql import ratio, rounded_percent, rounded_ratio
from paylens.operators.periods_sql import is_latest_period

_TRANSACTIONS_WITH_STATE = "agg_transaction JOIN dim_state USING (state)"
_LATEST_USERS = f"agg_user WHERE {is_latest_period('agg_user')}"
_Q4_UPLIFT_OPERANDS = ("q4_value * q1_rows - q1_value * q4_rows", "q1_value * q4_rows")


def _top_states_share(limit: int) -> str:
    return rounded_percent(
        f"list_sum(state_values[1:{limit}])", "total_value", even=True
    )


HEADLINE_FIGURES = f"""
WITH years AS (SELECT year, sum(txn_amount) AS value FROM agg_transaction GROUP BY ALL),
names AS (SELECT state_display, sum(txn_amount) AS value FROM {_TRANSACTIONS_WITH_STATE} GROUP BY ALL),
figures AS (
    SELECT sum(txn_amount) AS total_value, sum(txn_count)::BIGINT AS total_count,
           count(DISTINCT year)::INT AS n_years, min(year) AS y_first, max(year) AS y_last,
           any_value('Q' || quarter || ' ' || year) FILTER (latest) AS lq_label,
           sum(txn_amount) FILTER (latest) AS lq_value,
           (sum(txn_count) FILTER (latest))::BIGINT AS lq_count,
           sum(txn_amount) FILTER (quarter = 1) q1_value, count(*) FILTER (quarter = 1) q1_rows,
           sum(txn_amount) FILTER (quarter = 4) q4_value, count(*) FILTER (quarter = 4) q4_rows,
           (SELECT list(value ORDER BY year) FROM years) AS yearly,
           (SELECT list(value ORDER BY value DESC) FROM names) AS state_values
    FROM (SELECT *, {is_latest_period("agg_transaction")} AS latest FROM agg_transaction))
SELECT total_value, total_count, {ratio("total_value", "total_count")} AS atv,
       n_years, y_first, y_last, yearly[1] AS val_first, yearly[-1] AS val_last,
       {rounded_percent("yearly[-1] - yearly[-2]", "yearly[-2]", even=True)} AS yoy_last,
       CASE WHEN n_years > 1 AND {ratio("val_last", "val_first")} >= 0
            THEN round_even(100 * ((val_last / val_first) ** (1 / (n_years - 1)) - 1), 2)
       END AS cagr,
       lq_label, lq_value, lq_count, {rounded_percent(*_Q4_UPLIFT_OPERANDS, even=True)} AS q4_uplift,
       (SELECT first(state_display ORDER BY value DESC, state_display) FROM names) AS top_state,
       {_top_states_share(1)} AS top_state_share, {_top_states_share(5)} AS top_five_share,
       {_top_states_share(10)} AS top_ten_share,
       (SELECT sum(premium_amount) FROM agg_insurance) AS ins_value,
       (SELECT sum(policy_count)::BIGINT FROM agg_insurance) AS ins_count,
       users, opens, {rounded_ratio("opens", "users", 1, even=True)} AS opu
FROM (SELECT *, (SELECT sum(registered_users)::BIGINT FROM {_LATEST_USERS}) AS users,
             (SELECT sum(app_opens)::BIGINT FROM {_LATEST_USERS}) AS opens
      FROM figures)"""

_NATIONAL_SHARE = rounded_percent(
    "value", "SELECT sum(txn_amount) FROM agg_transaction", even=True
)


def _build_ranking_query(
    list_name: str,
    totals_query: str,
    limit: int | None = None,
    share: str = "NULL",
    ticket: str = "NULL",
    direction: str = "DESC",
) -> str:
    return f"""
    SELECT '{list_name}' AS list_name,
           (row_number() OVER (ORDER BY value {direction}, name))::INT AS position, name,
           value::DECIMAL(30,2) AS value, {share}::DOUBLE AS share, {ticket}::DOUBLE AS avg_ticket
    FROM ({totals_query} GROUP BY ALL) {f"QUALIFY position <= {limit}" if limit else ""}"""


_STATE_TOTALS = f"SELECT state_display AS name, sum(txn_amount) AS value FROM {_TRANSACTIONS_WITH_STATE}"

REPORT_RANKINGS = "\nUNION ALL".join(
    [
        _build_ranking_query("top_states", _STATE_TOTALS, 10, _NATIONAL_SHARE),
        _build_ranking_query(
            "bottom_states", _STATE_TOTALS, 5, _NATIONAL_SHARE, direction="ASC"
        ),
        _build_ranking_query(
            "regions",
            f"SELECT region AS name, sum(txn_amount) AS value FROM {_TRANSACTIONS_WITH_STATE}",
            share=_NATIONAL_SHARE,
        ),
        _build_ranking_query(
            "categories",
            """SELECT category AS name, sum(txn_amount) AS value, sum(txn_count) AS volume
               FROM agg_transaction""",
            share=_NATIONAL_SHARE,
            ticket=ratio("value", "volume"),
        ),
        _build_ranking_query(
            "top_districts",
            "SELECT district AS name, sum(txn_amount) AS value FROM map_transaction",
            5,
        ),
        _build_ranking_query(
            "insurance_states",
            """SELECT state_display AS name, sum(premium_amount) AS value
               FROM agg_insurance JOIN dim_state USING (state)""",
            5,
        ),
        _build_ranking_query(
            "top_brands",
            """SELECT brand AS name, sum(user_count) AS value
               FROM (FROM agg_user_device QUALIFY year = max(year) OVER ())""",
            3,
            rounded_percent("value", "sum(value) OVER ()", places=1, even=True),
        ),
    ]
)
