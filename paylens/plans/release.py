"""Split the fact tables into a releasable warehouse and a quarantine after a failed quality gate."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from paylens.ingest.dimensions import calendar_dimension
from paylens.operators.periods import VALID_QUARTER
from paylens.operators.skew import filter_by_keys
from paylens.operators.totals import union_by_name, sum_by
from paylens.plans.control_totals import control_totals
from paylens.quality.constraints import TEXT_WIDTHS
from paylens.quality.gate import log_verdict, quality_gate
from paylens.runtime import new_work_folder, pin, run_concurrently
from paylens.schema import FACTS, Fact
from paylens.sources.overlap import require_warehouse_writable
from paylens.sources.tables import write_and_reread, write_by_year, write_table
from paylens.sources.warehouse import Source, read_table, table_path

# Validation outcomes in priority order; each row is assigned the first match.
OUTCOMES = (
    "null_value",
    "unknown_state",
    "bad_quarter",
    "negative",
    "too_long",
    "kept",
)


def with_outcome(df: DataFrame, fact: Fact, states: DataFrame) -> DataFrame:
    """Add the validation ``outcome``. Fact rows join only to unknown states, usually a small set."""
    unknown_states = pin(
        df.select("state").distinct().join(states, "state", "left_anti")
    )
    return union_by_name(
        filter_by_keys(df, unknown_states, how).withColumn(
            "outcome", _classify_outcome(fact, is_unknown)
        )
        for how, is_unknown in (("left_anti", False), ("left_semi", True))
    )


def warehouse_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write valid rows to a new warehouse at ``target`` and quarantine the invalid ones.

    Values are not modified and duplicates are preserved. Invalid rows are written in full, with
    their table name and outcome, to ``quarantine/<fact>.parquet`` under ``target``. Quality gate
    results for the new warehouse go to ``gate.parquet``. Every table is overwritten, so an
    interrupted run is safe to retry. Returns row counts and control totals per fact table and
    outcome, computed from the written data.
    """
    target = target or new_work_folder(spark, "release")
    quarantine_dir = f"{target}/quarantine"
    for folder in (target, quarantine_dir):
        require_warehouse_writable(spark, folder, source)
    states = read_table(spark, source, "dim_state")
    write_table(states, table_path(target, "dim_state"))

    def quarantine_invalid_rows(name: str) -> DataFrame:
        classified_df = with_outcome(
            read_table(spark, source, name), FACTS[name], states
        )
        write_by_year(
            classified_df.filter("outcome = 'kept'").drop("outcome"),
            table_path(target, name),
        )
        invalid_df = classified_df.filter("outcome != 'kept'").withColumn(
            "table_name", lit(name)
        )
        quarantined_df = write_and_reread(
            invalid_df.hint("rebalance"), table_path(quarantine_dir, name)
        )
        audit_cols = {"outcome": lit("kept"), "table_name": lit(name)}
        valid_df = read_table(spark, target, name).withColumns(audit_cols)
        grouped = union_by_name([valid_df, quarantined_df]).groupBy(
            "table_name", "outcome"
        )
        return grouped.agg(expr("count(*) AS row_count"), *control_totals(name))

    totals = run_concurrently(spark, quarantine_invalid_rows, FACTS)
    write_and_reread(calendar_dimension(spark, target), table_path(target, "dim_date"))
    log_verdict(
        write_and_reread(quality_gate(spark, target), table_path(target, "gate"))
    )

    values_sql = ", ".join(
        f"('{name}', '{outcome}', 0L)" for name, outcome in product(FACTS, OUTCOMES)
    )
    zero_counts = spark.sql(
        f"VALUES {values_sql} AS zeros (table_name, outcome, row_count)"
    )
    measures = ("row_count", "count_total", "amount_total")
    return sum_by(
        union_by_name([*totals, zero_counts]), ["table_name", "outcome"], *measures
    )


def _classify_outcome(fact: Fact, is_unknown: bool) -> Column:
    text_cols = [column for column in fact.columns if column in TEXT_WIDTHS]
    conditions = (
        " OR ".join(f"{column} IS NULL" for column in fact.columns),
        str(is_unknown),
        f"NOT {VALID_QUARTER}",
        " OR ".join(f"{measure} < 0" for measure in fact.measures),
        " OR ".join(
            f"length({column}) > {TEXT_WIDTHS[column]}" for column in text_cols
        ),
        "true",
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for condition, outcome in zip(conditions, OUTCOMES)
    )
    return expr(f"CASE {cases} END")
