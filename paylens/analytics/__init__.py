"""Business analytics, with one module per subject area.

Each analysis takes a SparkSession and a warehouse source and returns a DataFrame. Results are
unsorted; ``position`` or ``rank`` columns define their order. Each ``*_sql`` module contains the
equivalent DuckDB queries, which the tests use as a reference.
"""
