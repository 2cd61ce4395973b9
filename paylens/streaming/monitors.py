"""Streaming monitors for the delivery feed. They count every delivery, even superseded versions.

Both are stateful aggregations. Files are parsed before the shuffle, so only a status and a few
keys are shuffled, and the state store holds no file content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, year

from paylens.ingest.documents import (
    SECTIONS,
    filter_sections,
    with_path_keys,
    with_status,
)
from paylens.runtime import new_work_folder, materialize_with_metrics
from paylens.schema import STATE_PERIOD
from paylens.sources.staging import StagedTable
from paylens.sources.tables import in_partitions, replace_partitions
from paylens.sources.warehouse import Source
from paylens.streaming.deliveries import (
    PARTITION_COLUMNS,
    AFFECTED_PARTITIONS_EXPR,
    BucketedTable,
    StreamingTable,
    repartition_for_write,
)

LATE_AFTER_HOURS = 24
# Not every state sells insurance, so a quarter can be reported without those two sections.
REQUIRED_SECTIONS = tuple(
    sorted(section for section in SECTIONS if "insurance" not in section)
)


class DeliveryHealth(StreamingTable):
    """Distinct delivery counts by status, late counts and bytes, per section and UTC modified date."""

    ddl = (
        "day date, section string, deliveries bigint, files_ok bigint, files_empty bigint, "
        "files_corrupt bigint, files_late bigint, total_bytes bigint"
    )
    output_mode = "complete"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        # Derive both from epoch time so they are independent of the session time zone.
        day_expr = "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400)))"
        delay_expr = "(unix_micros(received_at) - unix_micros(modified_at)) / 3600e6"
        files_df = filter_sections(deliveries).withColumn("bytes", length("content"))
        return (
            with_status(with_path_keys(files_df))
            .selectExpr(
                "delivery_id",
                "section",
                "status",
                "bytes",
                f"{day_expr} day",
                f"{delay_expr} hours",
            )
            .dropDuplicates(["delivery_id"])
            .groupBy("day", "section")
            .agg(
                expr("count(*) AS deliveries"),
                expr("count_if(status = 'ok') AS files_ok"),
                expr("count_if(status = 'empty') AS files_empty"),
                expr("count_if(status = 'corrupt') AS files_corrupt"),
                expr(f"count_if(hours > {LATE_AFTER_HOURS}) AS files_late"),
                expr("sum(bytes) AS total_bytes"),
            )
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # The table has one row per day and section, so it is small enough to overwrite in full.
        partitioned_df = repartition_for_write(
            batch_df.withColumn("year", year("day")), "year"
        )
        replace_partitions(partitioned_df, self.path, ["year"])


class PeriodCompleteness(BucketedTable):
    """Missing required sections per state and quarter, and the time the period became complete."""

    ddl = (
        "state string, year int, quarter int, sections_ready int, missing_sections string, "
        "ready_at timestamp"
    )
    output_mode = "update"
    bucket_key = "state"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        # min() is unaffected by duplicates and arrival order, so no deduplication is needed.
        arrival_exprs = ", ".join(
            f"'{section}', min(IF(section = '{section}' AND status = 'ok', received_at, NULL))"
            for section in REQUIRED_SECTIONS
        )
        return (
            with_status(with_path_keys(filter_sections(deliveries)))
            .groupBy(*STATE_PERIOD)
            .agg(expr(f"map({arrival_exprs}) AS arrivals"))
            .selectExpr(
                "*", "map_keys(map_filter(arrivals, (_, at) -> at IS NULL)) AS missing"
            )
            .selectExpr(
                *STATE_PERIOD,
                "size(arrivals) - size(missing) AS sections_ready",
                "array_join(missing, ',') AS missing_sections",
                "IF(size(missing) = 0, array_max(map_values(arrivals)), NULL) AS ready_at",
            )
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        table = StagedTable(
            batch_df.sparkSession,
            self.path,
            f"{self.ddl}, bucket int",
            PARTITION_COLUMNS,
        )
        existing_df = table.read()
        join_keys = list(STATE_PERIOD)
        updates_df, metrics = materialize_with_metrics(
            self.with_bucket(batch_df), parts=AFFECTED_PARTITIONS_EXPR
        )
        if not metrics["parts"]:
            return
        stale_df = existing_df.filter(
            in_partitions(PARTITION_COLUMNS, metrics["parts"])
        ).join(updates_df, join_keys, "left_semi")
        stale_partitions = stale_df.select(*PARTITION_COLUMNS).distinct().collect()
        unchanged_df = existing_df.filter(
            in_partitions(PARTITION_COLUMNS, stale_partitions)
        ).join(updates_df, join_keys, "left_anti")
        table.add(
            repartition_for_write(
                unchanged_df.unionByName(updates_df), *PARTITION_COLUMNS
            ),
            stale_partitions,
        )


def stream_delivery_health(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the delivery log into daily counts of files by status, resuming from ``target``."""
    return DeliveryHealth(target or new_work_folder(spark, "health")).backfill(
        spark, source
    )


def stream_period_completeness(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream the delivery log into completeness per state and quarter, resuming from ``target``."""
    return PeriodCompleteness(target or new_work_folder(spark, "readiness")).backfill(
        spark, source
    )
