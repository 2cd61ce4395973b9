"""DuckDB reference queries for the incremental jobs, used as expected results in tests."""

from paylens.ingest.feeds import FEEDS
from paylens.ingest.flatten_sql import NEW_FACTS
from paylens.plans.control_totals_sql import control_totals

_SLICE_JOIN_CLAUSE = "USING (state, year, quarter)"


def _delivered_files_sql(name: str) -> str:
    return f"(FROM current_files WHERE section = '{FEEDS[name].section}' AND status = 'ok')"


def _merge_actions_sql(name: str) -> str:
    return f"""(
        SELECT *, 'kept' AS fate FROM {name} ANTI JOIN {_delivered_files_sql(name)} {_SLICE_JOIN_CLAUSE}
        UNION ALL SELECT *, 'removed' FROM {name} SEMI JOIN {_delivered_files_sql(name)} {_SLICE_JOIN_CLAUSE}
        UNION ALL SELECT *, 'added' FROM new_{name})"""


MERGE_CORRECTIONS = f"WITH {NEW_FACTS}\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, year, quarter, count(*) FILTER (fate = 'kept') AS rows_kept,
               count(*) FILTER (fate = 'removed') AS rows_removed,
               count(*) FILTER (fate = 'added') AS rows_added,
               {control_totals(name, "fate IN ('kept', 'added')")}
        FROM {_merge_actions_sql(name)} GROUP BY year, quarter"""
    for name in FEEDS
)

APPEND_NEW_PERIODS = f"""
WITH {NEW_FACTS}
SELECT year, quarter, count(*) FILTER (NOT appended) AS rows_before,
       count(*) FILTER (appended) AS rows_appended,
       sum(registered_users)::BIGINT AS registered_users, sum(app_opens)::BIGINT AS app_opens
FROM (SELECT *, false AS appended FROM map_user
      UNION ALL SELECT *, true FROM new_map_user ANTI JOIN map_user {_SLICE_JOIN_CLAUSE})
GROUP BY ALL"""

ROLLUP_REFRESH = f"""
WITH {NEW_FACTS}
SELECT state, year, quarter, state_display, region, sum(txn_count)::BIGINT AS txn_count,
       sum(txn_amount) AS txn_amount, fate = 'added' AS refreshed
FROM {_merge_actions_sql("agg_transaction")} JOIN dim_state USING (state)
WHERE fate != 'removed' GROUP BY ALL"""

RESTATEMENT_REPORT = f"""
WITH {NEW_FACTS},
sides AS (
    SELECT state, year, quarter, district,
           (sum(txn_count) FILTER (fate = 'removed'))::BIGINT AS old_count,
           sum(txn_amount) FILTER (fate = 'removed') AS old_amount,
           (sum(txn_count) FILTER (fate = 'added'))::BIGINT AS new_count,
           sum(txn_amount) FILTER (fate = 'added') AS new_amount
    FROM {_merge_actions_sql("map_transaction")} SEMI JOIN map_transaction {_SLICE_JOIN_CLAUSE}
    WHERE fate != 'kept' GROUP BY ALL)
SELECT *, coalesce(new_amount, 0) - coalesce(old_amount, 0) AS amount_delta,
       CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed'
            WHEN amount_delta != 0 OR old_count != new_count THEN 'changed'
            ELSE 'same' END AS change
FROM sides"""
