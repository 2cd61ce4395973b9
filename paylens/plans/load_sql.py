"""DuckDB reference queries for a full load, used as expected results in tests."""

from paylens.ingest.dimensions_sql import build_calendar_query
from paylens.ingest.flatten_sql import NEW_FACTS
from paylens.plans.control_totals_sql import control_totals
from paylens.quality.gate_sql import gate_rules_sql
from paylens.schema import FACTS


def _table_totals_sql(prefix: str) -> str:
    tables = {
        "dim_state": "dim_state",
        "dim_date": f"({build_calendar_query(f'{prefix}agg_transaction')})",
        **{name: prefix + name for name in FACTS},
    }
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {control_totals(name)} FROM {table}"
        for name, table in tables.items()
    )


STORED_TOTALS = _table_totals_sql("")
LOADED_TOTALS = _table_totals_sql("new_")

WAREHOUSE_LOAD = f"WITH {NEW_FACTS}\n{LOADED_TOTALS}"

WAREHOUSE_BUILD = f"WITH {NEW_FACTS}\n{gate_rules_sql('new_')}"
