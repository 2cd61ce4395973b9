"""DuckDB control total fragments for the reference SQL used in tests."""

from paylens.schema import FACTS


def control_totals(table_name: str, condition: str = "true") -> str:
    """Build ``count_total`` and ``amount_total`` expressions over rows matching ``condition``."""
    fact = FACTS.get(table_name)
    count_col, amount_col = (
        (fact.count, fact.amount or "NULL") if fact else ("NULL", "NULL")
    )
    return f"""(sum({count_col}) FILTER ({condition}))::BIGINT AS count_total,
               (sum({amount_col}) FILTER ({condition}))::DECIMAL(30,2) AS amount_total"""
