"""Repair fact tables that contain exact duplicates, misspelt states or multiple rows per key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from paylens.ingest.dimensions import calendar_dimension
from paylens.operators.skew import broadcast_if_small, repartition_with_skew_split
from paylens.operators.totals import union_by_name, sum_by
from paylens.plans.control_totals import control_totals
from paylens.quality.reconciliation import unknown_states
from paylens.runtime import new_work_folder, run_concurrently
from paylens.schema import COLUMN_TYPES, FACTS, PERIOD, Fact
from paylens.sources.overlap import require_warehouse_writable
from paylens.sources.tables import write_and_reread, write_by_year, write_table
from paylens.sources.warehouse import Source, read_table, table_path

# Target number of rows per task for aggregation and sorting, regardless of table size.
TASK_ROWS = 250_000

# Audit metrics for a fact table, computed from the count columns that ``repaired`` adds.
_ACCOUNT = {
    "rows_read": "sum(stored_rows)",
    "repeats_dropped": "sum(stored_rows - distinct_rows)",
    "rows_corrected": "sum(corrected_rows)",
    "rows_merged": "sum(distinct_rows - 1)",
}


def find_state_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Map each misspelt slug (``old_state``) to ``new_state`` where the match is unambiguous."""
    matched_df = unknown_states(spark, source).filter("likely_state IS NOT NULL")
    return matched_df.selectExpr(
        "state AS old_state", "likely_state AS new_state", "fact_rows"
    )


def repaired(rows: DataFrame, fact: Fact, corrections: DataFrame) -> DataFrame:
    """Return one row per key of ``fact``, with counts of the contributing source rows.

    Drops exact duplicates, corrects states, then sums rows that share a key, including device
    percentages. Comparisons are null-safe. Labels, invalid quarters and negative measures are left
    unchanged. A sum that overflows its column type raises an error.

    All three steps share one shuffle on the corrected state. Only skewed states need a second.
    """
    corrections = broadcast_if_small(corrections)
    # Keep the original spelling so that rows differing only by it are not treated as duplicates.
    corrected_df = (
        rows.join(corrections, col("state") == col("old_state"), "left")
        .withColumn("state", coalesce("new_state", "state"))
        .select(*fact.columns, "old_state")
    )
    num_partitions = max(1, math.ceil(rows.count() / TASK_ROWS))

    def build_checked_sum(column: str) -> str:
        cast_sum = f"try_cast(sum({column}) AS {COLUMN_TYPES[column]})"
        overflow_error = (
            f"raise_error('A sum of {fact.name}.{column} is too large for the column.')"
        )
        return f"IF(sum({column}) IS NULL, NULL, coalesce({cast_sum}, {overflow_error})) AS {column}"

    return union_by_name(
        split_df.groupBy(*split_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*fact.key)
        .agg(
            *(expr(build_checked_sum(column)) for column in fact.values),
            expr("sum(copies) AS stored_rows"),
            expr("count(*) AS distinct_rows"),
            expr("count(old_state) AS corrected_rows"),
        )
        for split_df in repartition_with_skew_split(
            corrected_df, ["state"], num_partitions
        )
    )


def warehouse_repair(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the repaired fact tables to a new warehouse at ``target`` and return audit metrics.

    Also writes both dimensions, the applied ``corrections`` and the returned ``account`` table. For
    each fact table, ``account`` holds the number of rows read, dropped, corrected and merged, plus
    the row count, state count and control totals of the output. The repair is idempotent. Every
    table is overwritten, so an interrupted run is safe to retry.
    """
    target = target or new_work_folder(spark, "repaired")
    require_warehouse_writable(spark, target, source)
    corrections = broadcast_if_small(find_state_corrections(spark, source))
    write_table(corrections, table_path(target, "corrections"))

    def repair_fact(name: str) -> DataFrame:
        fact, observation = FACTS[name], Observation()
        repaired_df = repaired(read_table(spark, source, name), fact, corrections)
        metric_cols = [expr(sql).alias(metric) for metric, sql in _ACCOUNT.items()]
        output_df = repaired_df.observe(observation, *metric_cols).select(*fact.columns)
        write_by_year(
            output_df.sortWithinPartitions(*PERIOD, "state"), table_path(target, name)
        )
        written_df = read_table(spark, target, name).withColumn("size", lit(1))
        return sum_by(written_df, ["state"], "size", *fact.measures).select(
            lit(name).alias("table_name"),
            *(
                expr(f"{count or 0}L AS {metric}")
                for metric, count in observation.get.items()
            ),
            expr("coalesce(sum(size), 0) AS rows_written"),
            expr("count(state) AS states"),
            *control_totals(name),
        )

    metrics_df = union_by_name(run_concurrently(spark, repair_fact, FACTS))
    write_table(read_table(spark, source, "dim_state"), table_path(target, "dim_state"))
    write_table(calendar_dimension(spark, target), table_path(target, "dim_date"))
    return write_and_reread(metrics_df, table_path(target, "account"))
