"""DuckDB reference SQL for the expected contents of a loaded database and its extracts in tests."""

from paylens.ingest.flatten_sql import NEW_FACTS
from paylens.plans.control_totals_sql import control_totals
from paylens.plans.load_sql import LOADED_TOTALS
from paylens.schema import FACTS

_VIEW_GROUPS = {
    "vw_state_txn_summary": "SEMI JOIN dim_state USING (state) GROUP BY state, year, quarter",
    "vw_national_quarter": "GROUP BY year, quarter",
    "vw_category_share": "GROUP BY category",
}
_VIEW_TOTALS = " UNION ALL ".join(
    f"""SELECT '{view}', count(*), {control_totals("agg_transaction")}
        FROM (SELECT sum(txn_count) AS txn_count, sum(txn_amount) AS txn_amount
              FROM new_agg_transaction {group_clause})"""
    for view, group_clause in _VIEW_GROUPS.items()
)

LOADED_OBJECT_TOTALS = f"""
WITH {NEW_FACTS}
SELECT table_name AS object_name, * EXCLUDE (table_name) FROM ({LOADED_TOTALS})
UNION ALL {_VIEW_TOTALS}"""

_PERIOD_PREDICATE = (
    "year = coalesce(filter_year, year) AND quarter = coalesce(filter_quarter, quarter)"
)
_EXTRACTS = " UNION ALL ".join(
    f"""SELECT filter_year, filter_quarter, '{name}' AS table_name, count(year) AS row_count,
               {control_totals(name)}
        FROM filters LEFT JOIN {name} ON {_PERIOD_PREDICATE} GROUP BY filter_year, filter_quarter"""
    for name in FACTS
)

DATABASE_PERIOD_EXTRACT = f"""
WITH latest AS (SELECT year, quarter FROM agg_transaction ORDER BY year DESC, quarter DESC LIMIT 1),
filters AS (
    SELECT unnest([year, NULL, year]) AS filter_year,
           unnest([NULL, quarter, quarter]) AS filter_quarter
    FROM latest)
{_EXTRACTS}"""
