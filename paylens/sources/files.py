"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the files and folders in ``folder`` that match the glob ``pattern``."""
    return len(_glob_status(spark, folder, pattern))


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match the glob ``pattern``, in ascending order."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_files(
    spark: SparkSession, source: str, pattern: str, destination: str
) -> None:
    """Move files matching ``pattern`` from ``source`` to ``destination``, keeping relative paths."""
    file_system = resolve_hadoop_path(spark, source)[0]
    depth = pattern.count("/") + 1
    for status in _glob_status(spark, source, pattern):
        relative_path = "/".join(status.getPath().toString().split("/")[-depth:])
        target_path = resolve_hadoop_path(spark, f"{destination}/{relative_path}")[1]
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(status.getPath(), target_path):
            raise OSError(f"Could not move {status.getPath()} to {target_path}.")


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the input paths of a batch or streaming DataFrame, even if it is cached."""
    plan = df._jdf.queryExecution().analyzed()
    input_paths = []
    for subplan in (plan, *_iter_scala_seq(plan.subqueriesAll())):
        for leaf in _iter_scala_seq(subplan.collectLeaves()):
            node_name = leaf.nodeName()
            if node_name == "LogicalRelation":
                if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                    input_paths += map(
                        str, _iter_scala_seq(leaf.relation().location().rootPaths())
                    )
            elif node_name == "StreamingRelation":
                input_paths += _iter_scala_seq(
                    leaf.dataSource().options().get("path").toList()
                )
            elif node_name in ("DataSourceV2Relation", "HiveTableRelation"):
                input_paths += map(unquote, df.inputFiles())
    return input_paths


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = f"{hadoop_path.getParent()}/_draft_{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    if file_system.exists(hadoop_path) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another job has just written {path}.")


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", hadoop_path.toString())
    return (
        file_system.globStatus(
            resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")[1]
        )
        or ()
    )


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))
