"""Revision history (SCD Type 2) of delivered state transaction measures, with validity intervals.

A file can be redelivered any number of times, so no step puts all versions of a path in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from paylens.ingest.documents import filter_sections, parse, with_path_keys
from paylens.ingest.feeds import FEEDS
from paylens.ingest.flatten import flatten
from paylens.operators.ranking import group_window
from paylens.operators.totals import join_null_safe, sum_by
from paylens.runtime import new_work_folder, pin
from paylens.schema import STATE_PERIOD
from paylens.sources.tables import rebalance_by_year, read_with_schema_of, write_by_year
from paylens.sources.warehouse import Source, read_table

_FACT_TABLE = "agg_transaction"
_MEASURE_COLUMNS = ("txn_count", "txn_amount")
_REVISION_COLUMNS = ("path", "category", *_MEASURE_COLUMNS)


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Return one row per path, category and run of consecutive versions with identical measures.

    ``valid_from`` is the modification time of the run's first version. ``valid_to`` (exclusive) is
    that of the first version after the run, or null for a current revision. A version that is
    corrupt, empty or missing the category ends a run. Duplicates and arrival order have no effect.
    """
    files = filter_sections(deliveries, [FEEDS[_FACT_TABLE].section]).selectExpr(
        "path", "struct(modified_at, delivery_id) AS version", "content"
    )
    versions = _with_next_version(files.drop("content").distinct(), ["path"])
    documents = parse(with_path_keys(files.dropDuplicates(["path", "version"])))
    facts = flatten(documents, _FACT_TABLE, "path", "version")
    version_totals = sum_by(facts, ["path", "version", "category"], *_MEASURE_COLUMNS)
    # Emit +1 for a version's measures and a -1 retraction at the next. These cancel within a run.
    deltas = version_totals.join(versions, ["path", "version"]).selectExpr(
        *_REVISION_COLUMNS, "stack(2, version, 1, next_version, -1) AS (version, step)"
    )
    net_deltas = sum_by(
        deltas.filter("version IS NOT NULL"), [*_REVISION_COLUMNS, "version"], "step"
    )
    changes = pin(net_deltas.filter("step != 0"))
    return with_path_keys(
        _with_next_version(changes, _REVISION_COLUMNS).filter("step = 1")
    ).selectExpr(
        "path",
        *STATE_PERIOD,
        "category",
        "version.delivery_id",
        *_MEASURE_COLUMNS,
        "version.modified_at AS valid_from",
        "next_version.modified_at AS valid_to",
    )


def revision_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the revision history from the delivery log, write it to ``target`` and return it."""
    history = build_revision_history(read_table(spark, source, "raw_files"))
    path = target or new_work_folder(spark, "history")
    write_by_year(rebalance_by_year(history), path, source)
    return read_with_schema_of(history, path)


def revisions_as_of(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the revisions valid at ``as_of``, matching what a report would have shown then."""
    as_of_ts = lit(as_of).cast("timestamp")
    is_expired = coalesce(col("valid_to") <= as_of_ts, lit(False))
    return history.filter((col("valid_from") <= as_of_ts) & ~is_expired)


def figures_as_of(
    spark: SparkSession, source: Source, as_of: datetime | str
) -> DataFrame:
    """Compute ``revisions_as_of`` directly from the delivery log, without writing the history."""
    return revisions_as_of(
        build_revision_history(read_table(spark, source, "raw_files")), as_of
    )


def _with_next_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``next_version`` per key: the next in its hourly bucket, or the next bucket's first."""
    bucketed = df.withColumn("hour", expr("unix_seconds(version.modified_at) DIV 3600"))
    first_in_next_bucket = lead(F.min("version")).over(
        group_window(*keys).orderBy("hour")
    )
    buckets = bucketed.groupBy(*keys, "hour").agg(
        first_in_next_bucket.alias("next_hour")
    )
    next_in_bucket = lead("version").over(
        group_window(*keys, "hour").orderBy("version")
    )
    joined = join_null_safe(
        bucketed.withColumn("next_version", next_in_bucket), buckets, [*keys, "hour"]
    )
    next_version = coalesce("next_version", "next_hour")
    return joined.select(*df.columns, next_version.alias("next_version"))
