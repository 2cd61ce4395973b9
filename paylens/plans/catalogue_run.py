"""Run every catalogue query against a single warehouse snapshot and save the results."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paylens.catalogue.questions import CATALOGUE, Question
from paylens.operators.totals import sum_by
from paylens.runtime import new_work_folder, run_concurrently, scratch_folder
from paylens.schema import DISTRICT, FACTS
from paylens.sources.tables import write_and_reread, write_table
from paylens.sources.warehouse import Source, read_table

log = logging.getLogger(__name__)

Grain = tuple[str, ...] | None

# Input tables and the finest grain that any question needs. None means no pre-aggregation.
_GRAINS: dict[str, Grain] = {
    "map_transaction": (*DISTRICT, "year"),
    "map_insurance": ("district",),
    "top_transaction_pincode": ("state", "pincode"),
    "top_user_pincode": ("pincode",),
    "agg_transaction": None,
    "agg_user_device": ("year", "brand"),
    "agg_user": None,
    "agg_insurance": None,
    "dim_state": None,
}


def query_catalogue_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each result as Parquet to ``target/name=<question>``, overwriting previous output.

    Each table is read once into a snapshot, pre-aggregated as far as the questions allow. This
    keeps the results consistent even if the warehouse is reloaded during the run. Returns a
    manifest with one row per question and the number of rows written for it.
    """
    target = target or new_work_folder(spark, "catalogue")
    with scratch_folder(spark, "snapshot") as scratch_dir:

        def snapshot_table(tables: Source, name: str, grain: Grain) -> DataFrame:
            df = read_table(spark, tables, name)
            snapshot = sum_by(df, grain, *FACTS[name].measures) if grain else df
            return write_and_reread(
                snapshot, f"{scratch_dir}/{'-'.join([name, *(grain or ())])}"
            )

        snapshots = run_concurrently(
            spark, lambda item: snapshot_table(source, *item), _GRAINS.items()
        )
        tables = dict(zip(_GRAINS, snapshots))
        sources_by_grain = {None: tables}
        for grain in {question.grain for question in CATALOGUE} - {None}:
            summary = snapshot_table(tables, "agg_transaction", grain)
            sources_by_grain[grain] = {**tables, "agg_transaction": summary}

        def write_result(question: Question) -> None:
            result = question.answer(spark, sources_by_grain[question.grain])
            write_table(result, f"{target}/name={question.name}", source)

        run_concurrently(spark, write_result, CATALOGUE)
    log.info("Saved %d answers to %s", len(CATALOGUE), target)
    return _build_manifest(spark, target)


def _build_manifest(spark: SparkSession, target: str) -> DataFrame:
    questions = pa.table(
        {
            "number": pa.array(range(1, len(CATALOGUE) + 1), pa.int32()),
            "name": [question.name for question in CATALOGUE],
            "question": [question.text for question in CATALOGUE],
        }
    )
    reader = spark.read.schema("name string").option("basePath", target)
    row_counts = reader.parquet(f"{target}/name=*").groupBy("name").count()
    return (
        spark.createDataFrame(questions)
        .join(row_counts, "name", "left")
        .selectExpr("number", "name", "question", "coalesce(count, 0) AS row_count")
    )
