"""Streaming source for the delivery log, and base classes for the jobs that consume it.

No job uses a watermark, because corrections must be applied however late they arrive. Each job
stores its checkpoint and tables under one folder, and resumes when restarted on that folder.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paylens.schema import PERIOD, RAW_FILES
from paylens.sources.files import exists, make_folder, read_text, write_text
from paylens.sources.overlap import Input, require_no_overlap
from paylens.sources.warehouse import Source, read_table, table_path

PARTITION_COLUMNS = (*PERIOD, "bucket")
# The size of this aggregate is bounded by the number of quarters times the number of buckets.
AFFECTED_PARTITIONS_EXPR = f"collect_set(struct({', '.join(PARTITION_COLUMNS)}))"

_TYPICAL_QUARTER_COUNT = 32
_MANAGED_FOLDERS = ("table", "files", "problems", "checkpoint")


def read_delivery_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from the Parquet files that arrive in the folder ``inbox``."""
    # By default Spark would ignore a file that is a week older than the newest it has seen.
    reader = spark.readStream.schema(RAW_FILES.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def repartition_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the table's partition ``keys`` to avoid writing many small files.

    Stateful streams run without adaptive query execution, so the rebalance hint is ignored. Without
    an explicit repartition, every task would write a file into every partition.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *keys)
    return df.repartition(*keys)


class StreamingTable(ABC):
    """A Parquet table under ``folder`` that is updated after each micro-batch of deliveries."""

    ddl: str
    output_mode = "append"

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.path = f"{folder}/table"

    @abstractmethod
    def prepare(self, deliveries_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``publish``."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table. Must be idempotent, as a restart may replay a batch."""

    def start(
        self, deliveries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval`` such as ``1 minute``, the query keeps running. Otherwise it
        processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._keep_clear_of(deliveries_df.sparkSession, deliveries_df)
        make_folder(deliveries_df.sparkSession, self.path)
        return (
            self.prepare(deliveries_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as last published."""
        schema = StructType.fromDDL(self.ddl)
        return spark.read.schema(schema).parquet(self.path).selectExpr(*schema.names)

    def backfill(
        self, spark: SparkSession, source: Source, batches: int = 3
    ) -> DataFrame:
        """Stream a stored delivery log into the table in several batches, and return the table.

        Calling it again resumes from the checkpoint and ingests any new deliveries.
        """
        self._keep_clear_of(spark, source)
        inbox = self._inbox_for(spark, source, batches)
        file_count = len(spark.read.schema(RAW_FILES.ddl).parquet(inbox).inputFiles())
        deliveries_df = read_delivery_stream(
            spark, inbox, math.ceil(file_count / batches)
        )
        self.start(deliveries_df).awaitTermination()
        return self.read(spark)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Per-file overhead dominates small batches, so avoid coalescing them into a single task.
        # This setting affects only the stream's cloned session.
        batch_df.sparkSession.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
        )
        self.publish(batch_df, batch_id)

    def _keep_clear_of(self, spark: SparkSession, source: Input) -> None:
        """Check that the managed folders do not overlap ``source``.

        This runs before the stream starts, because a micro-batch does not expose its input files.
        """
        require_no_overlap(
            spark, [f"{self.folder}/{name}" for name in _MANAGED_FOLDERS], source
        )

    def _inbox_for(self, spark: SparkSession, source: Source, batches: int) -> str:
        """Return a folder holding the log in enough files for ``batches``, stable across calls.

        Micro-batches consume whole files, so a log with too few is split into the job's own inbox,
        and later calls append only the missing deliveries. A large log is read in place.
        """
        log_df = read_table(spark, source, RAW_FILES.name)
        inbox = f"{self.folder}/inbox"
        if not isinstance(source, Mapping) and not exists(spark, inbox):
            started_in_place = exists(spark, f"{self.folder}/checkpoint")
            if started_in_place or len(log_df.inputFiles()) >= max(batches, 2):
                return table_path(source, RAW_FILES.name)
        make_folder(spark, inbox)
        inbox_df = spark.read.schema(RAW_FILES.ddl).parquet(inbox)
        missing_df = (
            log_df.join(inbox_df, "delivery_id", "left_anti")
            if inbox_df.inputFiles()
            else log_df
        )
        row_count = missing_df.count()
        if row_count or not inbox_df.inputFiles():
            rows_per_file = math.ceil(
                row_count / (batches * spark.sparkContext.defaultParallelism)
            )
            missing_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                inbox, mode="append"
            )
        return inbox


class BucketedTable(StreamingTable):
    """A table partitioned by ``PARTITION_COLUMNS``, so a batch touches only affected partitions.

    Each partition holds one quarter and one hash bucket of ``bucket_key``. The number of
    ``buckets`` is persisted on the first batch and is fixed for the lifetime of the folder. The
    default gives an eight-year table about as many partitions as there are shuffle partitions.
    """

    bucket_key: str

    def __init__(self, folder: str, buckets: int | None = None) -> None:
        super().__init__(folder)
        self._buckets = buckets

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by hashing ``bucket_key``."""
        spark = df.sparkSession
        metadata_path = f"{self.folder}/buckets"
        buckets = read_text(spark, metadata_path)
        if not buckets:
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            buckets = str(
                self._buckets or math.ceil(shuffle_partitions / _TYPICAL_QUARTER_COUNT)
            )
            write_text(spark, metadata_path, buckets)
        return df.selectExpr(
            "*", f"int(pmod(xxhash64({self.bucket_key}), {buckets})) AS bucket"
        )
