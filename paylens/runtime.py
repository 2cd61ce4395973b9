"""Spark session setup, shared working storage and concurrent job submission."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from paylens.sources.files import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by a high-volume state, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The feed monitors keep streaming state for every delivery, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("paylens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    # In local mode, the default of 200 would create 200 state stores per streaming operator.
    if (
        is_single_process(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def prepare_python_workers(spark: SparkSession) -> None:
    """Configure Python workers to run this package's code on large values.

    Limits Arrow batches by bytes as well as by rows, unless a byte limit is already set. In local
    mode, adds the package to the workers' ``PYTHONPATH``; on a cluster, use ``--py-files``.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    if is_single_process(spark):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        python_paths = dict.fromkeys(
            [*existing_paths, str(Path(__file__).resolve().parents[1])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not folder:
            if not is_single_process(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="paylens-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(purpose: str) -> str:
    """Generate a unique folder or database name prefixed with ``purpose``."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path on shared storage, for jobs with no explicit target."""
    return f"{get_shared_folder(spark)}/{unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = new_work_folder(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage.

    Downstream reads see the same rows in the same partitions, even after executor loss.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = [expr(sql).alias(name) for name, sql in metrics.items()]
    return pin(rows.observe(observation, *aggregates)), observation.get


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each action.

    Otherwise the files remain until JVM garbage collection, so a job with many checkpointed steps
    needs disk space for all of them at once. Keep DataFrames that may be evaluated more than once
    outside this context.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so small tables do not leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
