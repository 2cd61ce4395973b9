"""Spark SQL interface to the warehouse: tables, views, table functions and ad-hoc queries."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.arithmetic import rounded_quotient
from paylens.ingest.dimensions import calendar_dimension
from paylens.schema import TABLES
from paylens.sources.warehouse import Source, has_table, read_table

# Views pre-aggregate facts by state before joining, so a hot key cannot skew the join.
VIEWS = {
    "vw_state_txn_summary": """
        SELECT state, year, quarter, state_display, region, txn_count, txn_amount
        FROM (SELECT state, year, quarter, sum(txn_count) txn_count, sum(txn_amount) txn_amount
              FROM {prefix}agg_transaction GROUP BY ALL)
        JOIN {prefix}dim_state USING (state)""",
    "vw_national_quarter": """
        SELECT year, quarter, sum(txn_count) txn_count, sum(txn_amount) txn_amount
        FROM {prefix}agg_transaction GROUP BY ALL""",
    "vw_category_share": """
        SELECT category, sum(txn_count) txn_count, sum(txn_amount) txn_amount
        FROM {prefix}agg_transaction GROUP BY ALL""",
    "vw_state_avg_ticket": """
        SELECT state_display, region, try_divide(double(sum(value)), sum(volume)) avg_ticket
        FROM (SELECT state, sum(txn_amount) value, sum(txn_count) volume
              FROM {prefix}agg_transaction GROUP BY ALL)
        JOIN {prefix}dim_state USING (state) GROUP BY ALL""",
    "vw_insurance_state": """
        SELECT state_display, region, sum(policies) policy_count,
               CAST(sum(premium) AS decimal(30,2)) premium_amount
        FROM (SELECT state, sum(policy_count) policies, sum(premium_amount) premium
              FROM {prefix}agg_insurance GROUP BY ALL)
        JOIN {prefix}dim_state USING (state) GROUP BY ALL""",
}

# Parameterised queries for use in FROM, such as ``SELECT * FROM sp_top_states(2024, 4, 10)``.
TABLE_FUNCTIONS = {
    "sp_top_states(in_year INT, in_quarter INT, how_many INT)": """
        SELECT * EXCEPT (position)
        FROM (SELECT *, row_number() OVER (ORDER BY txn_amount DESC, state_display) position
              FROM (SELECT state_display, CAST(sum(txn_amount) AS decimal(30,2)) txn_amount,
                           sum(txn_count) txn_count
                    FROM vw_state_txn_summary WHERE year = in_year AND quarter = in_quarter
                    GROUP BY state_display))
        WHERE position <= how_many""",
    "sp_yoy_growth()": f"""
        SELECT *, {rounded_quotient("txn_amount - prev_year", "prev_year", 100, 2)} yoy_pct
        FROM (SELECT *, lag(txn_amount) OVER (ORDER BY year) prev_year
              FROM (SELECT year, CAST(sum(txn_amount) AS decimal(30,2)) txn_amount
                    FROM vw_national_quarter GROUP BY year))""",
}

ZONE_TREND = """
    SELECT zone, year, sum(volume) txn_count, CAST(sum(value) AS decimal(30,2)) txn_amount
    FROM (SELECT state, year, sum(txn_count) volume, sum(txn_amount) value
          FROM agg_transaction WHERE category = :category AND year >= :from_year GROUP BY ALL)
    JOIN dim_state USING (state) GROUP BY ALL"""

STATE_PROFILES = """
    WITH nation AS (
        SELECT max(struct(year, quarter)) period, max_by(txn_amount, struct(year, quarter)) latest
        FROM vw_national_quarter),
    payments AS (
        SELECT state_display, region, CAST(sum(txn_amount) AS decimal(30,2)) txn_amount,
               sum(IF(is_latest, txn_amount, NULL)) latest
        FROM (SELECT *, struct(year, quarter) = (SELECT period FROM nation) is_latest
              FROM vw_state_txn_summary)
        GROUP BY ALL)
    SELECT state_display, region, slugs, avg_ticket, txn_amount,
           100 * try_divide(double(txn_amount), (SELECT sum(txn_amount) FROM vw_category_share))
               AS share_pct,
           100 * try_divide(double(latest), (SELECT latest FROM nation)) AS latest_share_pct,
           policy_count, premium_amount
    FROM vw_state_avg_ticket
    JOIN payments USING (state_display, region)
    JOIN (SELECT state_display, region, count(*) slugs FROM dim_state GROUP BY ALL)
        USING (state_display, region)
    LEFT JOIN vw_insurance_state USING (state_display, region)"""

# Matches quoted text, words and symbols. Group 1 captures comments and semicolons, so trailing
# ones can be stripped.
_TOKEN = re.compile(
    r"""[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|(--[^\n]*|/\*.*?\*/|;)|\w+|\S""",
    re.DOTALL,
)


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace permanent views over the tables in the catalog ``database``."""
    prefix = f"`{database}`."
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {prefix}{name} AS {query.format(prefix=prefix)}"
        )


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the warehouse tables, views and table functions in the Spark session.

    Temp views for missing tables are dropped, along with their dependent views, so queries cannot
    read stale data from a previously registered warehouse.
    """
    existing_names = [name for name in TABLES if has_table(spark, source, name)]
    tables = {name: read_table(spark, source, name) for name in existing_names}
    if "agg_transaction" in tables and "dim_date" not in tables:
        tables["dim_date"] = calendar_dimension(spark, source)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    missing_names = TABLES.keys() - tables.keys()
    for name, query in VIEWS.items():
        if missing_names.intersection(re.findall(r"{prefix}(\w+)", query)):
            missing_names.add(name)
        else:
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(prefix='')}"
            )
    for name in missing_names:
        spark.catalog.dropTempView(name)
    for signature, query in TABLE_FUNCTIONS.items():
        if not missing_names.intersection(re.findall(r"vw_\w+", query)):
            spark.sql(
                f"CREATE OR REPLACE TEMP FUNCTION {signature} RETURNS TABLE RETURN {query}"
            )


def run_select(
    spark: SparkSession,
    source: Source,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run an ad-hoc SELECT against the warehouse, binding ``:name`` markers to ``parameters``.

    Tables, views and table functions are registered automatically. Parameters are bound as values
    and cannot inject SQL. The statement is wrapped in parentheses, where only a query is valid, so
    the parser rejects statements that write or drop data.
    """
    register_views(spark, source)
    end = max(
        (token.end() for token in _TOKEN.finditer(statement) if not token[1]), default=0
    )
    return spark.sql(f"(\n{statement[:end]}\n)", args=dict(parameters or {}))


def analytic_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the views and return quarterly totals for each state in ``dim_state``."""
    register_views(spark, source)
    return spark.table("vw_state_txn_summary")


def state_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Query the views for each state's average ticket size, value shares and insurance totals."""
    return run_select(spark, source, STATE_PROFILES)


def zone_trend(
    spark: SparkSession,
    source: Source,
    category: str = "Recharge & bill payments",
    from_year: int = 2021,
) -> DataFrame:
    """Return a category's volume and value by zone and year, using a parameterised query."""
    return run_select(
        spark, source, ZONE_TREND, {"category": category, "from_year": from_year}
    )
