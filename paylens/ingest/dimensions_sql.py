"""DuckDB reference SQL for the date dimension, which the tests compare against."""


def build_calendar_query(transactions_table: str) -> str:
    """Build the query that derives ``dim_date`` from ``transactions_table``."""
    return f"""
    SELECT year, quarter, 'Q' || quarter || ' ' || year AS quarter_label,
           CASE quarter WHEN 1 THEN 'Jan-Mar' WHEN 2 THEN 'Apr-Jun'
                        WHEN 3 THEN 'Jul-Sep' WHEN 4 THEN 'Oct-Dec' END AS period_months,
           (year - min(year) OVER ()) * 4 + quarter - 1 AS period_index
    FROM (SELECT year, unnest((SELECT list(DISTINCT quarter) FROM {transactions_table})) AS quarter
          FROM (SELECT DISTINCT year FROM {transactions_table}))"""


CALENDAR_DIMENSION = build_calendar_query("agg_transaction")
