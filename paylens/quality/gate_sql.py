"""DuckDB reference query for the quality gate, used as the expected result in tests."""

from paylens.ingest.dimensions_sql import build_calendar_query
from paylens.quality.gate import CORE_FACTS
from paylens.schema import FACTS


def gate_rules_sql(prefix: str = "") -> str:
    """Build SQL for the twenty rules over ``dim_state`` and the fact tables with ``prefix``."""
    transactions = f"{prefix}agg_transaction"
    tables = {
        "dim_state": "dim_state",
        "dim_date": f"({build_calendar_query(transactions)})",
        **{name: prefix + name for name in FACTS},
    }

    def build_check(rule: str, table: str, condition: str, description: str) -> str:
        return f"""SELECT '{rule}', count(*) = 0, count(*), count(*) || ' rows with {description}'
                   FROM {table} WHERE {condition}"""

    non_empty_checks = [
        f"""SELECT 'non_empty::{name}' AS rule, count(*) > 0 AS passed, count(*) AS observed,
                   count(*) || ' rows' AS detail FROM {table}"""
        for name, table in tables.items()
    ]
    null_key = "state || year || quarter IS NULL"
    negative_measure = "sign(txn_count) = -1 OR sign(txn_amount) = -1"
    unknown_state = "(state IN (SELECT state FROM dim_state)) IS NOT TRUE"
    invalid_quarter = "quarter < 1 OR quarter > 4"
    violation_checks = [
        *(
            build_check(f"no_null_keys::{name}", prefix + name, null_key, "a null key")
            for name in CORE_FACTS
        ),
        build_check(
            "no_negative_measures",
            transactions,
            negative_measure,
            "a negative count or amount",
        ),
        build_check(
            "states_in_dim_state",
            transactions,
            unknown_state,
            "a null or unknown state",
        ),
        build_check(
            "quarter_in_range",
            transactions,
            invalid_quarter,
            "a quarter outside 1 to 4",
        ),
    ]
    coverage = f"""
        SELECT 'coverage', true, states * periods,
               states || ' states over ' || periods || ' periods'
        FROM (SELECT count(DISTINCT state) AS states, count(DISTINCT [year, quarter]) AS periods
              FROM {transactions})"""
    return "\nUNION ALL ".join([*non_empty_checks, *violation_checks, coverage])


QUALITY_GATE = gate_rules_sql()
