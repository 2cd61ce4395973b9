"""DuckDB reference query for the repair audit metrics, used as the expected result in tests."""

from paylens.plans.control_totals_sql import control_totals
from paylens.quality.reconciliation_sql import UNKNOWN_STATES
from paylens.schema import FACTS, Fact


def _repair_summary_sql(fact: Fact) -> str:
    key_count = f"count(DISTINCT row(new_state, {', '.join(fact.key[1:])}))"
    return f"""
    SELECT '{fact.name}' AS table_name, (SELECT count(*) FROM {fact.name}) AS rows_read,
           (SELECT count(*) FROM {fact.name}) - count(*) AS repeats_dropped,
           count(likely_state) AS rows_corrected, count(*) - {key_count} AS rows_merged,
           {key_count} AS rows_written, count(DISTINCT new_state) AS states, {control_totals(fact.name)}
    FROM (SELECT *, coalesce(likely_state, state) AS new_state
          FROM (SELECT DISTINCT * FROM {fact.name}) LEFT JOIN strays USING (state))"""


WAREHOUSE_REPAIR = f"""
WITH strays AS MATERIALIZED ({UNKNOWN_STATES})
{" UNION ALL ".join(map(_repair_summary_sql, FACTS.values()))}"""
