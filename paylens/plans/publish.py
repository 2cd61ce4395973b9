"""Publish the twelve tables as one atomic release, so readers never see a partial update."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paylens.ingest.dimensions import read_star_schema
from paylens.plans.load import delivered_tables
from paylens.plans.report import executive_report
from paylens.quality.gate import log_verdict, quality_gate
from paylens.runtime import run_concurrently
from paylens.schema import FACTS
from paylens.sources.overlap import require_no_overlap
from paylens.sources.releases import Releases
from paylens.sources.tables import (
    rebalance_by_year,
    write_and_reread,
    write_by_year,
    write_table,
)
from paylens.sources.warehouse import Source, table_path

log = logging.getLogger(__name__)


def publish(
    spark: SparkSession, source: Source, target: str, gated: bool = False
) -> str | None:
    """Copy the warehouse ``source`` into a new release of ``target`` and promote it to current.

    Readers see the previous release until all tables are written, so an interrupted run is safe to
    retry. A ``gated`` release also stores the quality gate results, and is promoted, along with its
    report, only if every rule passes. Returns the release path, or ``None`` if the gate failed.
    """
    require_no_overlap(spark, [target], source)
    releases = Releases(spark, target)
    tables = read_star_schema(spark, source)
    release_dir = releases.new_folder()

    def write_release_table(name: str) -> None:
        if name in FACTS:
            write_by_year(
                rebalance_by_year(tables[name]), table_path(release_dir, name)
            )
        else:
            write_table(tables[name], table_path(release_dir, name))

    run_concurrently(spark, write_release_table, tables)
    if gated:
        if log_verdict(
            write_and_reread(
                quality_gate(spark, release_dir), table_path(release_dir, "gate")
            )
        ):
            log.error("The gate failed, so %s was not published", release_dir)
            return None
        executive_report(spark, release_dir, f"{release_dir}/report")
    releases.make_current(release_dir)
    log.info("Published %s", release_dir)
    return release_dir


def publish_delivered(
    documents: DataFrame, states: DataFrame, target: str, gated: bool = False
) -> str | None:
    """Run a full load of the delivered files and ``publish`` the resulting twelve tables."""
    require_no_overlap(documents.sparkSession, [target], documents, states)
    with delivered_tables(documents, states) as tables:
        return publish(documents.sparkSession, tables, target, gated)
