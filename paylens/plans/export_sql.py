"""DuckDB reference SQL for the expected result of a lossless export, used in tests."""

from paylens.plans.control_totals_sql import control_totals
from paylens.schema import FACTS

DATABASE_EXPORT = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               count(*) - count(state) AS null_states,
               {control_totals(name)}, 0::BIGINT AS differing_rows
        FROM {name}""" for name in ("dim_state", *FACTS)
)
