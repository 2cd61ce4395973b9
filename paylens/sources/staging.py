"""Crash-safe, in-place updates to a plain Parquet table.

Each change is first written to a staging folder that readers ignore, followed by a commit marker.
Only then is the table modified. After a crash, the next run applies any committed change before
doing anything else, and ignores staged data that has no marker.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paylens.runtime import unique_name
from paylens.sources.files import (
    resolve_hadoop_path,
    make_folder,
    move_files,
    read_text,
    write_text,
)
from paylens.sources.tables import in_partitions, replace_partitions


@dataclass(frozen=True)
class StagedTable:
    """A Parquet table at ``path``, partitioned by ``keys``. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Apply any pending committed change and read the table. A new table is empty."""
        make_folder(self.spark, self.path)
        self._finish()
        return self._read(self.path)

    def add(self, rows: DataFrame, replacing: Iterable[Sequence] = ()) -> None:
        """Add ``rows``, overwriting the partitions in ``replacing``, as one all-or-nothing change.

        ``rows`` may be derived from ``read``. Rows appended to other partitions are written only
        once, since their staged files are moved into the table.
        """
        self._finish()
        change_id = unique_name("rows")
        replacing = list(replacing)
        file_system, staging_path = resolve_hadoop_path(
            self.spark, f"{self._staging}/{change_id}"
        )
        file_system.mkdirs(staging_path)
        flagged_df = rows.withColumn("replaces", in_partitions(self.keys, replacing))
        flagged_df.write.parquet(
            str(staging_path), mode="append", partitionBy=["replaces", *self.keys]
        )
        write_text(
            self.spark,
            f"{self._staging}/change",
            f"{json.dumps([change_id, replacing])}\n",
        )
        self._finish()
        file_system.delete(staging_path, True)

    def _finish(self) -> None:
        marker = read_text(self.spark, f"{self._staging}/change") or ""
        # A partially written marker has no trailing newline.
        if not marker.endswith("\n"):
            return
        change_id, replacing = json.loads(marker)
        if replacing:
            replacements_path = f"{self._staging}/{change_id}/replaces=true"
            make_folder(self.spark, replacements_path)
            replace_partitions(
                self._read(replacements_path), self.path, self.keys, replacing
            )
        additions_path = f"{self._staging}/{change_id}/replaces=false"
        move_files(
            self.spark, additions_path, "*/" * len(self.keys) + "*.parquet", self.path
        )
        write_text(self.spark, f"{self._staging}/change", "")

    def _read(self, path: str) -> DataFrame:
        schema = StructType.fromDDL(self.ddl)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staged"
