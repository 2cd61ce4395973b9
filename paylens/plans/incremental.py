"""Incrementally update stored tables from newly delivered files, without a full reload.

The unit of change is a *slice*: one (state, year, quarter) of one table. A valid file is a full
snapshot of its slice, even when it yields no rows. Corrupt and empty files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from paylens.ingest.documents import read_documents, staged_by_section
from paylens.ingest.flatten import get_delivered_state_periods, flatten, read_feed
from paylens.operators.places import sum_per_state
from paylens.operators.skew import filter_by_keys
from paylens.operators.totals import union_by_name, sum_by, sums
from paylens.plans.control_totals import control_totals
from paylens.runtime import cached, new_work_folder, pin, run_concurrently
from paylens.schema import FACTS, MONEY_TOTAL, PERIOD, STATE_PERIOD
from paylens.sources.files import count_matches, read_text, write_text
from paylens.sources.overlap import require_warehouse_writable, require_writable
from paylens.sources.staging import StagedTable
from paylens.sources.tables import (
    rebalance_by_year,
    write_and_reread,
    write_by_year,
    write_table,
    collect_years,
)
from paylens.sources.warehouse import (
    Source,
    fingerprint_table,
    has_table,
    read_table,
    read_tables,
    table_path,
)

_SLICE = list(STATE_PERIOD)
_SUMMARY_DDL = f"""state string, year int, quarter int, state_display string, region string,
                   txn_count bigint, txn_amount {MONEY_TOTAL}, refreshed boolean"""


def replace_slices(
    existing_df: DataFrame, slices: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Replace the existing rows in ``slices`` with ``incoming_df``. Null states match no slice."""
    return filter_by_keys(existing_df, slices, "left_anti").unionByName(incoming_df)


def merge(documents: DataFrame, source: Source, target: str) -> DataFrame:
    """Write the warehouse to the folder ``target`` with every delivered slice replaced.

    The source tables are not modified, so an interrupted run is safe to retry, and the merge is
    idempotent. Returns the kept, removed and added row counts per fact table and period, with
    totals computed from the written tables. This result is also saved as ``control_totals``.
    """
    spark = documents.sparkSession
    require_warehouse_writable(spark, target, source, documents)

    def merge_fact(name: str) -> DataFrame:
        existing_df = read_table(spark, source, name)
        slices = pin(get_delivered_state_periods(staged_df, name))
        incoming_df = rebalance_by_year(flatten(staged_df, name))
        write_by_year(
            replace_slices(existing_df, slices, incoming_df), table_path(target, name)
        )

        written_df = read_table(spark, target, name)
        slice_counts = (
            existing_df.groupBy(*_SLICE)
            .count()
            .join(slices.selectExpr("*", "true AS delivered"), _SLICE, "left")
        )
        fact_metrics = [
            slice_counts.selectExpr(
                *PERIOD, "count AS stored", "IF(delivered, count, 0) AS removed"
            ),
            written_df.groupBy(*PERIOD).agg(
                expr("count(*) merged"), *control_totals(name)
            ),
        ]
        return union_by_name(fact_metrics).withColumn("table_name", lit(name))

    with staged_by_section(documents) as staged_df:
        metrics_df = union_by_name(run_concurrently(spark, merge_fact, FACTS))
    if has_table(spark, source, "dim_state"):
        write_table(
            read_table(spark, source, "dim_state"), table_path(target, "dim_state")
        )

    count_cols = ["stored", "removed", "merged"]
    total_cols = ["count_total", "amount_total"]
    summary_df = (
        sum_by(metrics_df, ["table_name", *PERIOD], *count_cols, *total_cols)
        .fillna(0, count_cols)
        .selectExpr(
            "table_name",
            *PERIOD,
            "stored - removed AS rows_kept",
            "removed AS rows_removed",
            "merged - (stored - removed) AS rows_added",
            *total_cols,
        )
    )
    return write_and_reread(summary_df, table_path(target, "control_totals"), documents)


def merge_corrections(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge a warehouse's own delivery log into a copy of its ten fact tables."""
    return merge(
        read_documents(spark, source),
        source,
        target or new_work_folder(spark, "merged"),
    )


def append_new_slices(documents: DataFrame, folder: str, name: str) -> None:
    """Append delivered slices missing from a fact table in the warehouse ``folder``, in place.

    New rows are staged first, so a large slice can span multiple files. If a run is interrupted
    while committing them, the next run completes the commit before checking for missing slices.
    """
    spark = documents.sparkSession
    path = table_path(folder, name)
    if not has_table(spark, folder, name):
        raise FileNotFoundError(f"There is no table to append to at {path}.")
    # Adding year partitions to an unpartitioned table would make readers skip the existing files.
    partition_cols = [] if count_matches(spark, path, "*.parquet") else ["year"]
    table = StagedTable(spark, path, FACTS[name].ddl, partition_cols)
    with cached(documents):
        existing_slices = table.read().select(*_SLICE).distinct()
        new_slices = get_delivered_state_periods(documents, name).join(
            existing_slices, _SLICE, "left_anti"
        )
        new_df = filter_by_keys(flatten(documents, name), new_slices, "left_semi")
        table.add(rebalance_by_year(new_df))


def append_new_periods(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy ``map_user`` to ``target``, then append newly delivered quarters and backfill gaps.

    Returns the original row count, appended row count and resulting user totals per period.
    """
    name = "map_user"
    target = target or new_work_folder(spark, "appended")
    require_warehouse_writable(spark, target, source)
    existing_df = read_table(spark, source, name)
    write_by_year(existing_df, table_path(target, name))
    append_new_slices(read_feed(spark, source, name), target, name)

    result_df = read_table(spark, target, name)
    measures = FACTS[name].measures
    after_df = result_df.groupBy(*PERIOD).agg(
        expr("count(*) AS rows_after"), *sums(result_df, *measures)
    )
    before_df = existing_df.groupBy(*PERIOD).agg(expr("count(*) AS rows_before"))
    return (
        sum_by(
            union_by_name([before_df, after_df]),
            PERIOD,
            "rows_before",
            "rows_after",
            *measures,
        )
        .fillna(0, "rows_before")
        .selectExpr(
            *PERIOD,
            "rows_before",
            "rows_after - rows_before AS rows_appended",
            *measures,
        )
    )


def refresh_summary(documents: DataFrame, source: Source, path: str) -> DataFrame:
    """Upsert or delete the delivered slices in the state-by-quarter summary at ``path``.

    The summary is fully rebuilt only if it does not exist or if ``agg_transaction`` or
    ``dim_state`` has changed. Otherwise only the affected year partitions are rewritten, and
    earlier corrections are preserved even if a run is interrupted. Returns the stored table, in
    which ``refreshed`` flags the rows that came from delivered files.
    """
    spark = documents.sparkSession
    input_tables = ("agg_transaction", "dim_state")
    transactions, states = read_tables(spark, source, *input_tables)

    def summarise(facts: DataFrame, refreshed: bool) -> DataFrame:
        return sum_per_state(
            facts, states, PERIOD, "txn_count", "txn_amount"
        ).selectExpr(
            *_SLICE,
            "state_display",
            "region",
            "txn_count",
            "txn_amount",
            f"{refreshed} refreshed",
        )

    require_writable(spark, path, source, documents)
    fingerprint = " ".join(
        fingerprint_table(spark, source, name) for name in input_tables
    )
    if read_text(spark, f"{path}/_basis") != fingerprint:
        write_text(spark, f"{path}/_basis", "")
        write_by_year(rebalance_by_year(summarise(transactions, refreshed=False)), path)
        write_text(spark, f"{path}/_basis", fingerprint)
    table = StagedTable(spark, path, _SUMMARY_DDL, ["year"])
    with cached(documents):
        slices = get_delivered_state_periods(documents, "agg_transaction")
        incoming_df = summarise(flatten(documents, "agg_transaction"), refreshed=True)
        if years := collect_years(slices):
            existing_df = table.read().filter(col("year").isin(years))
            table.add(
                rebalance_by_year(replace_slices(existing_df, slices, incoming_df)),
                replacing=zip(years),
            )
    return table.read()


def rollup_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialise the state-by-quarter summary, then refresh it from the delivery log."""
    path = target or new_work_folder(spark, "summary")
    return refresh_summary(read_feed(spark, source, "agg_transaction"), source, path)


def restatement_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report how delivered corrections would change stored district totals, without applying them.

    Covers slices that are both stored and delivered, with one row per district on either side.
    """
    name = "map_transaction"
    documents = pin(read_feed(spark, source, name))
    slices = get_delivered_state_periods(documents, name)
    key_cols = [*_SLICE, "district"]
    affected_df = filter_by_keys(read_table(spark, source, name), slices, "left_semi")
    old_df = pin(
        sum_by(affected_df, key_cols, old_count="txn_count", old_amount="txn_amount")
    )
    # Files for slices not yet stored are new data, not corrections, so drop them before flattening.
    corrections = documents.join(old_df.select(*_SLICE).distinct(), _SLICE, "left_semi")
    new_df = flatten(corrections, name).toDF(*key_cols, "new_count", "new_amount")
    delta = "coalesce(new_amount, 0) - coalesce(old_amount, 0)"
    measures = ("old_count", "old_amount", "new_count", "new_amount")
    return sum_by(union_by_name([old_df, new_df]), key_cols, *measures).selectExpr(
        "*",
        f"CAST({delta} AS {MONEY_TOTAL}) AS amount_delta",
        """CASE WHEN old_count IS NULL THEN 'added'
                WHEN new_count IS NULL THEN 'removed'
                WHEN old_count = new_count AND old_amount = new_amount THEN 'same'
                ELSE 'changed' END AS change""",
    )
