"""DuckDB period filter fragments for the reference SQL used in tests."""

from __future__ import annotations


def expand_period_filters(table: str) -> str:
    """Build a subquery that repeats each ``table`` row for the four period filters it matches."""
    return f"""(
        SELECT year AS filter_year, quarter AS filter_quarter, * FROM {table}
        UNION ALL SELECT year, NULL, * FROM {table}
        UNION ALL SELECT NULL, quarter, * FROM {table}
        UNION ALL SELECT NULL, NULL, * FROM {table})"""


def is_latest_period(table: str) -> str:
    """Build a predicate matching the latest year and quarter in ``table``."""
    return f"([year, quarter] = (SELECT max([year, quarter]) FROM {table}))"
