"""Fact tables and totals that are updated incrementally as new, corrected and late files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from paylens.ingest.documents import (
    current_versions,
    filter_sections,
    parse,
    with_path_keys,
    with_status,
)
from paylens.ingest.feeds import FEEDS
from paylens.ingest.flatten import flatten
from paylens.operators.skew import filter_by_keys
from paylens.operators.totals import union_by_name, sum_by, sums
from paylens.runtime import new_work_folder, materialize_with_metrics, run_concurrently
from paylens.schema import MONEY_TOTAL, PERIOD
from paylens.sources.staging import StagedTable
from paylens.sources.tables import in_partitions, write_table
from paylens.sources.warehouse import Source
from paylens.streaming.deliveries import (
    PARTITION_COLUMNS,
    AFFECTED_PARTITIONS_EXPR,
    BucketedTable,
    repartition_for_write,
)

_VERSION_COLUMNS = ("path", "delivery_id", "modified_at")
_VERSION_DDL = "path string, delivery_id bigint, modified_at timestamp"


class CurrentFact(BucketedTable):
    """A fact table of the rows from each file's latest version, with their path and delivery ID.

    Each partition also stores the ``versions`` of its source files. A batch compares its latest
    deliveries with them, appends rows for new paths, and rewrites only the partitions in which a
    path has a newer version. A version without rows acts as a tombstone, so a corrupt or empty file
    removes the rows of an older one. Rows and versions are committed in one staged write, so
    replaying a batch is a no-op.
    """

    bucket_key = "path"
    _more_ddl = ""

    def __init__(
        self, folder: str, fact: str = "map_transaction", buckets: int | None = None
    ):
        super().__init__(folder, buckets)
        self.feed = FEEDS[fact]
        self.ddl = f"path string, delivery_id bigint, {self.feed.fact.ddl}"
        self.path = f"{folder}/files/kind=rows"

    def prepare(self, deliveries_df: DataFrame) -> DataFrame:
        return filter_sections(deliveries_df, [self.feed.section]).select(
            *_VERSION_COLUMNS, "content"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df, metrics = materialize_with_metrics(
            self.with_bucket(with_path_keys(batch_df)), parts=AFFECTED_PARTITIONS_EXPR
        )
        steps = (
            lambda: self._take_in(deliveries_df, metrics["parts"]),
            lambda: self._record_problems(deliveries_df, batch_id),
        )
        run_concurrently(batch_df.sparkSession, call, steps)

    def problem_deliveries(self, spark: SparkSession) -> DataFrame:
        """Return every corrupt or empty delivery with its reason, including superseded ones."""
        reader = spark.read.schema(f"{_VERSION_DDL}, status string, reason string")
        return reader.parquet(f"{self.folder}/problems").drop("batch").distinct()

    def _take_in(
        self, deliveries_df: DataFrame, partitions: Sequence[Sequence]
    ) -> None:
        table = self._files(deliveries_df.sparkSession)
        existing_df = table.read()
        versions_df = existing_df.filter(
            in_partitions(PARTITION_COLUMNS, partitions)
        ).filter("kind = 'versions'")
        upserts_df, metrics = materialize_with_metrics(
            _filter_newer_deliveries(current_versions(deliveries_df), versions_df),
            parts=AFFECTED_PARTITIONS_EXPR,
            rewritten=f"collect_set(IF(replaces, struct({', '.join(PARTITION_COLUMNS)}), NULL))",
        )
        if not metrics["parts"]:
            return
        unchanged_df = existing_df.filter(
            in_partitions(PARTITION_COLUMNS, metrics["parts"])
        )
        if metrics["rewritten"]:
            unchanged_df = filter_by_keys(
                unchanged_df, upserts_df.filter("replaces").select("path"), "left_anti"
            )
        new_df = flatten(
            parse(upserts_df), self.feed.table, *_VERSION_COLUMNS, "bucket"
        )
        new_by_kind = {
            "rows": new_df,
            "versions": upserts_df.select(*_VERSION_COLUMNS, *PARTITION_COLUMNS),
        }
        derived_by_kind = self._derived(unchanged_df, new_df)

        replaced_partitions = [
            (kind, *partition)
            for kind in new_by_kind
            for partition in metrics["rewritten"]
        ]
        output_dfs = [
            df.withColumn("kind", lit(kind))
            for kind, df in (new_by_kind | derived_by_kind).items()
        ]
        output_dfs.append(
            unchanged_df.filter(in_partitions(table.keys, replaced_partitions))
        )
        replaced_partitions += [
            (kind, *partition)
            for kind in derived_by_kind
            for partition in metrics["parts"]
        ]
        table.add(
            repartition_for_write(union_by_name(output_dfs), *table.keys),
            replaced_partitions,
        )

    def _derived(
        self, unchanged_df: DataFrame, new_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Derive extra datasets for the affected partitions from their unchanged and new rows."""
        return {}

    def _files(self, spark: SparkSession) -> StagedTable:
        ddl = f"{_VERSION_DDL}, {self.feed.fact.ddl}{self._more_ddl}, kind string, bucket int"
        return StagedTable(
            spark, f"{self.folder}/files", ddl, ("kind", *PARTITION_COLUMNS)
        )

    def _record_problems(self, deliveries_df: DataFrame, batch_id: int) -> None:
        invalid_df = with_status(deliveries_df).filter("status != 'ok'")
        report_df = invalid_df.select(*_VERSION_COLUMNS, "status", "reason")
        write_table(report_df, f"{self.folder}/problems/batch={batch_id}")


class NationalTotals(CurrentFact):
    """Transaction volume, value and state count per quarter and category, over all current files.

    Each partition also stores partial aggregates as ``sums``. These are additive, including the
    distinct state counts, because each state belongs to exactly one bucket.
    """

    bucket_key = "state"
    _more_ddl = f", value {MONEY_TOTAL}, states bigint"

    def __init__(self, folder: str, buckets: int | None = None) -> None:
        super().__init__(folder, "agg_transaction", buckets)
        self.path = f"{folder}/table"
        self.ddl = (
            f"year int, quarter int, category string, txn_count bigint, txn_amount {MONEY_TOTAL}, "
            "states bigint"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        super().publish(batch_df, batch_id)
        partial_sums_df = (
            self._files(batch_df.sparkSession).read().filter("kind = 'sums'")
        )
        totals_df = sum_by(
            partial_sums_df,
            [*PERIOD, "category"],
            "txn_count",
            "states",
            txn_amount="value",
        )
        # The table has only one row per quarter and category, so a single file is enough.
        write_table(totals_df.repartition(1), self.path)

    def _derived(
        self, unchanged_df: DataFrame, new_df: DataFrame
    ) -> dict[str, DataFrame]:
        grouped = union_by_name([unchanged_df.filter("kind = 'rows'"), new_df]).groupBy(
            *PARTITION_COLUMNS, "category"
        )
        state_count = expr("count(DISTINCT state) AS states")
        return {
            "sums": grouped.agg(
                *sums(new_df, "txn_count", value="txn_amount"), state_count
            )
        }


def stream_file_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the delivery log into a district transaction table, resuming from ``target``."""
    return CurrentFact(target or new_work_folder(spark, "district_facts")).backfill(
        spark, source
    )


def stream_national_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the delivery log into totals that reflect corrections, resuming from ``target``."""
    return NationalTotals(target or new_work_folder(spark, "totals")).backfill(
        spark, source
    )


def _filter_newer_deliveries(
    deliveries_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return deliveries with a new path or a newer version, flagging the latter as ``replaces``."""
    version_expr = "struct(modified_at, delivery_id)"
    joined_df = deliveries_df.join(
        versions_df.selectExpr("path", f"{version_expr} AS known"), "path", "left"
    )
    newer_df = joined_df.filter(f"known IS NULL OR {version_expr} > known")
    return newer_df.selectExpr("* EXCEPT (known)", "known IS NOT NULL AS replaces")
