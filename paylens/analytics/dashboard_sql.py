"""DuckDB reference query for testing the dashboard filter options."""

FILTER_OPTIONS = """
SELECT DISTINCT 'year' AS filter_name, (dense_rank() OVER (ORDER BY year))::INT AS position,
       year AS value
FROM agg_transaction
UNION SELECT 'quarter', (dense_rank() OVER (ORDER BY quarter))::INT, quarter FROM agg_transaction"""
