"""Distributed listing and reading of folder trees with many small files.

Spark's ``binaryFile`` source keeps the full listing on the driver, skips zero-byte files and
ignores names that start with ``_`` or ``.``, which makes it unsuitable for an ingestion audit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.sources.files import exists, qualify_path

_BATCH_BYTES = 32 * 1024 * 1024
_BATCH_NAMES = 10_000
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
# Reject paths with an empty, "." or ".." segment, or a NUL: they are not safe relative file paths.
SAFE_PATH_PREDICATE = r"path NOT RLIKE r'(\A|/)\.{0,2}(/|\z)|\x00'"


def open_tree(spark: SparkSession, root: str) -> fs.SubTreeFileSystem:
    """Return a serializable file system rooted at ``root``, for use in tasks.

    ``root`` must be on a mount shared by all executors or in a store supported by ``pyarrow.fs``.
    Raises ``FileNotFoundError`` if it is missing, so a mistyped path cannot empty a warehouse.
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"There is no folder tree at {root}.")
    scheme, _, path = qualify_path(spark, root).partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    base_fs, base_path = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(path, '/:@')}"
    )
    return fs.SubTreeFileSystem(base_path, base_fs)


def list_tree(
    spark: SparkSession, tree: fs.SubTreeFileSystem, folders: Sequence[str]
) -> DataFrame:
    """List the ``path``, ``size`` and ``modified_ns`` of all files in subfolders of ``folders``.

    Subfolders are distributed across tasks and listed recursively. Folders that do not exist are
    skipped.
    """

    # Nested helpers are pickled by value, so executors do not need this package installed.
    def list_entries(
        folder: str, file_type: fs.FileType, recursive: bool
    ) -> list[fs.FileInfo]:
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        return [info for info in tree.get_file_info(selector) if info.type == file_type]

    def iter_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        for batch in batches:
            yield from batch.column("folder").to_pylist()

    def iter_subfolders(folder: str) -> Iterator[str]:
        """Yield subfolder paths, using ``os.scandir`` on mounts to avoid a stat call per entry."""
        if isinstance(tree.base_fs, fs.LocalFileSystem):
            with os.scandir(tree.base_path + folder) as entries:
                yield from (
                    f"{folder}/{entry.name}" for entry in entries if entry.is_dir()
                )
        else:
            yield from (
                info.path
                for info in list_entries(folder, fs.FileType.Directory, recursive=False)
            )

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in iter_folders(batches):
            if tree.get_file_info(folder).type == fs.FileType.Directory:
                for names in batched(iter_subfolders(folder), _BATCH_NAMES):
                    yield pa.record_batch({"folder": pa.array(names, pa.string())})

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (file.path, file.size, file.mtime_ns)
            for folder in iter_folders(batches)
            for file in list_entries(folder, fs.FileType.File, recursive=True)
        )
        for rows in batched(files, _BATCH_NAMES):
            yield pa.record_batch(list(zip(*rows)), _LISTING_SCHEMA)

    folders_df = spark.createDataFrame(pa.table({"folder": list(folders)}))
    subfolders_df = spread(folders_df.mapInArrow(list_subfolders, "folder string"))
    return subfolders_df.mapInArrow(list_files, from_arrow_schema(_LISTING_SCHEMA))


def stat_files(inventory: DataFrame, tree: fs.FileSystem) -> DataFrame:
    """Return file metadata for each ``path`` in ``inventory``, with the ``list_tree`` schema.

    Tasks stat the paths directly, without listing folders. Paths are deduplicated, and nulls,
    folders and paths that escape the tree are dropped. Missing files are kept with size 0 so that
    an audit can report them.
    """

    def stat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in (batch.column("path").to_pylist() for batch in batches):
            rows = [
                (path, info.size or 0, info.mtime_ns)
                for path, info in zip(paths, tree.get_file_info(paths))
                if info.type != fs.FileType.Directory
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), _LISTING_SCHEMA)

    paths = inventory.select("path").where(SAFE_PATH_PREDICATE).distinct()
    return spread(paths).mapInArrow(stat_partition, from_arrow_schema(_LISTING_SCHEMA))


def read_files(listing: DataFrame, tree: fs.FileSystem) -> DataFrame:
    """Return the ``path`` and ``content`` of each file in ``listing``, with null content if missing.

    Work is distributed per file, so a large folder is read by many tasks.
    """

    def read_file(path: str) -> bytes | None:
        try:
            with tree.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def to_record_batch(files: dict[str, bytes | None]) -> pa.RecordBatch:
        paths = pa.array(files, pa.string())
        contents = pa.array(files.values(), pa.binary())
        return pa.record_batch({"path": paths, "content": contents})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, batch_bytes = {}, 0
        for path in (
            path for batch in batches for path in batch.column("path").to_pylist()
        ):
            files[path] = read_file(path)
            batch_bytes += len(path) + len(files[path] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield to_record_batch(files)
                files, batch_bytes = {}, 0
        yield to_record_batch(files)

    return spread(listing.select("path")).mapInArrow(
        read_partition, "path string, content binary"
    )


def spread(work_items: DataFrame) -> DataFrame:
    """Repartition work items, such as folders, files or byte ranges, evenly across tasks."""
    spark = work_items.sparkSession
    # Use a fixed partition count: AQE would coalesce by row size, which does not reflect the work.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return work_items.repartition(num_partitions)
