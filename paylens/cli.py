"""The command line. Commands that apply the quality gate exit with 1 when a rule fails."""

from __future__ import annotations

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.analytics.views import run_select
from paylens.ingest.audit import audit_files, quarantine
from paylens.ingest.dimensions import default_states
from paylens.ingest.documents import current_documents, read_tree_documents
from paylens.ingest.drift import payload_shapes
from paylens.operators.periods import PeriodFilter
from paylens.operators.totals import sum_by
from paylens.plans import incremental, load
from paylens.plans.catalogue_run import query_catalogue_run
from paylens.plans.database import extract_period, load_database, object_totals
from paylens.plans.export import database_export
from paylens.plans.history import revision_history
from paylens.plans.publish import publish, publish_delivered
from paylens.plans.release import warehouse_quarantine
from paylens.plans.repair import warehouse_repair
from paylens.plans.report import executive_report
from paylens.quality.gate import log_verdict, quality_gate
from paylens.runtime import build_session
from paylens.schema import DIM_STATE, FACTS, PERIOD, RAW_FILES
from paylens.sources.catalog import Target
from paylens.sources.jdbc import read_jdbc_warehouse, require_database
from paylens.sources.releases import Releases
from paylens.sources.tables import write_and_reread
from paylens.sources.warehouse import Source, read_csv_table, table_path
from paylens.streaming.deliveries import read_delivery_stream
from paylens.streaming.facts import CurrentFact, NationalTotals
from paylens.streaming.monitors import DeliveryHealth, PeriodCompleteness

_STREAMS = {
    "district-facts": CurrentFact,
    "national-totals": NationalTotals,
    "delivery-health": DeliveryHealth,
    "completeness": PeriodCompleteness,
}
_INVENTORY_HELP = (
    "Parquet table of the paths within --tree to read, in place of listing it"
)
_MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "inventory", None) and not options.tree:
        parser.error("--inventory goes with --tree")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paylens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return options.command(spark, options) or 0


def _build(spark: SparkSession, options: Namespace) -> int:
    """Load the twelve tables from delivered files, then apply the quality gate."""
    rules = load.build(
        _read_documents(spark, options),
        _read_states(spark, options),
        _build_target(options),
    )
    return 0 if rules.filter("NOT passed").isEmpty() else 1


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the twelve tables from delivered files and show their control totals."""
    tables = load.load(
        _read_documents(spark, options),
        _read_states(spark, options),
        _build_target(options),
    )
    _show(load.table_totals(tables))


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Load, apply the quality gate, and rebuild the report only if the gate passes."""
    documents = _read_documents(spark, options)
    states = _read_states(spark, options)
    outcome = load.refresh(documents, states, _build_target(options), options.target)
    _show(outcome)
    return 0 if outcome.first().published else 1


def _publish(spark: SparkSession, options: Namespace) -> int:
    """Make a stored warehouse, or a full load of delivered files, the target's current release."""
    if options.warehouse:
        release = publish(
            spark,
            _resolve_warehouse_path(spark, options),
            options.target,
            options.gated,
        )
    else:
        documents = _read_documents(spark, options)
        states = _read_states(spark, options)
        release = publish_delivered(documents, states, options.target, options.gated)
    return 0 if release else 1


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Make the release before the target's current one current again."""
    print(Releases(spark, options.target).roll_back())


def _releases(spark: SparkSession, options: Namespace) -> None:
    """List the target's current release, the earlier ones, and the folders that none needs."""
    releases = Releases(spark, options.target)
    for age, folder in enumerate(releases.history()):
        print("earlier" if age else "current", folder)
    for folder in releases.unused():
        print("unused ", folder)


def _load_database(spark: SparkSession, options: Namespace) -> int:
    """Replace the configured database's tables from delivered files, then apply the gate."""
    database = require_database(spark)
    rules = load_database(
        _read_documents(spark, options), _read_states(spark, options), database
    )
    _show(object_totals(spark, database))
    return 0 if rules.filter("NOT passed").isEmpty() else 1


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Write one year, quarter or period of every fact in the configured database to a folder."""
    period = PeriodFilter(options.year, options.quarter)
    _show(extract_period(spark, require_database(spark), options.target, period))


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Write a new warehouse without repeated rows and misspelt states, with one row per key."""
    _show(
        warehouse_repair(
            spark, _resolve_source(spark, options), options.target
        ).orderBy("table_name")
    )


def _drift(spark: SparkSession, options: Namespace) -> None:
    """Write every member and type seen in the delivered documents, and show the newest."""
    shapes = write_and_reread(
        payload_shapes(_read_deliveries(spark, options)), options.target
    )
    _show(shapes.orderBy("first_seen", ascending=False))


def _validate(spark: SparkSession, options: Namespace) -> int:
    """Apply the quality gate to a stored warehouse without loading anything."""
    return 1 if log_verdict(quality_gate(spark, _resolve_source(spark, options))) else 0


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Count usable, empty and corrupt files, and list each problem file with its reason."""
    _show(audit_files(_read_documents(spark, options), options.target))


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write the entries that a load would drop, and show their number by reason."""
    entries = quarantine(_read_documents(spark, options), options.target)
    _show(
        entries.groupBy("table_name", "reason").count().orderBy("table_name", "reason")
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Write the ten facts with the newly delivered state-periods replaced."""
    totals = incremental.merge(
        _read_documents(spark, options),
        _resolve_warehouse_path(spark, options),
        options.target,
    )
    counts = [
        column for column in totals.columns if column not in ("table_name", *PERIOD)
    ]
    _show(sum_by(totals, ["table_name"], *counts).orderBy("table_name"))
    print(
        f"The totals per period are in {table_path(options.target, 'control_totals')}"
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append the delivered state-periods that one loaded fact lacks, never changing history."""
    incremental.append_new_slices(
        _read_documents(spark, options), options.warehouse, options.table
    )


def _summary(spark: SparkSession, options: Namespace) -> None:
    """Refresh the stored state-by-quarter summary from delivered files, creating it if absent."""
    documents = _read_documents(spark, options)
    source = _resolve_warehouse_path(spark, options)
    _show(incremental.refresh_summary(documents, source, options.target))


def _release(spark: SparkSession, options: Namespace) -> int:
    """Write the rows that break no constraint as a new warehouse, and quarantine the others."""
    totals = warehouse_quarantine(
        spark, _resolve_source(spark, options), options.target
    )
    _show(totals.filter("row_count > 0").orderBy("table_name", "outcome"))
    rules = spark.read.parquet(table_path(options.target, "gate"))
    return 0 if rules.filter("NOT passed").isEmpty() else 1


def _history(spark: SparkSession, options: Namespace) -> None:
    """Write every revision of the delivered state transaction figures with the time it held."""
    revision_history(
        spark, {RAW_FILES.name: _read_deliveries(spark, options)}, options.target
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the executive report of a stored warehouse."""
    headline = executive_report(spark, _resolve_source(spark, options), options.target)
    headline.show(vertical=True, truncate=False)


def _catalogue(spark: SparkSession, options: Namespace) -> None:
    """Answer the sixty standing questions and save each answer."""
    _show(
        query_catalogue_run(
            spark, _resolve_source(spark, options), options.target
        ).orderBy("number")
    )


def _export(spark: SparkSession, options: Namespace) -> int:
    """Publish the warehouse to the configured JDBC database; exit with 1 if any row differs."""
    tables = database_export(spark, _resolve_warehouse_path(spark, options))
    _show(tables)
    return 0 if tables.filter("differing_rows > 0").isEmpty() else 1


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SELECT over the warehouse's tables, views and table functions."""
    source = _resolve_source(spark, options)
    _write_or_show(
        run_select(spark, source, options.statement, dict(options.set)), options
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run any analysis, check or model by name. Setting year or quarter picks a period filter."""
    arguments = dict(options.set)
    if "period" in inspect.signature(
        options.name
    ).parameters and arguments.keys() & set(PERIOD):
        arguments["period"] = PeriodFilter(
            *(arguments.pop(name, None) for name in PERIOD)
        )
    _write_or_show(
        options.name(spark, _resolve_source(spark, options), **arguments), options
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the deliveries that land in a folder, resuming where it stopped."""
    deliveries = read_delivery_stream(spark, options.inbox, options.files_per_batch)
    _STREAMS[options.table](options.target).start(
        deliveries, options.every
    ).awaitTermination()


def _build_parser() -> ArgumentParser:
    groups = (ArgumentParser(add_help=False) for _ in range(8))
    warehouse, source, target, files, log, states, loading, query = groups
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument("--warehouse", help="folder of the warehouse's tables")
    either.add_argument(
        "--jdbc", action="store_true", help="read the configured JDBC database"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    target.add_argument(
        "--target", required=True, help="folder to write the results to"
    )
    origin = files.add_mutually_exclusive_group(required=True)
    origin.add_argument("--deliveries", help="Parquet log of delivered files")
    origin.add_argument("--tree", help="folder tree of JSON files")
    files.add_argument("--inventory", help=_INVENTORY_HELP)
    log.add_argument(
        "--deliveries", required=True, help="Parquet log of delivered files"
    )
    states.add_argument(
        "--states", help="dim_state as CSV or Parquet (default: India's states)"
    )
    loading.add_argument(
        "--database", default=Target.database, help="catalog database to fill"
    )
    query.add_argument(
        "--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE"
    )
    query.add_argument(
        "--output",
        help=f"write Parquet here instead of showing {_MAX_DISPLAY_ROWS} rows",
    )

    parser = ArgumentParser(prog="paylens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *groups: ArgumentParser) -> ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(
            name, help=text, description=text, parents=list(groups)
        )
        added.set_defaults(command=command)
        return added

    add(_build, files, states, loading, warehouse)
    add(_load, files, states, loading, warehouse)
    add(_refresh, files, states, loading, warehouse, target)
    publishing = add(_publish, states, target)
    publishing.add_argument(
        "--gated", action="store_true", help="only if the gate passes"
    )
    content = publishing.add_mutually_exclusive_group(required=True)
    for option in ("--warehouse", "--deliveries", "--tree"):
        content.add_argument(option, help="what to make the release from")
    publishing.add_argument("--inventory", help=_INVENTORY_HELP)
    add(_rollback, target)
    add(_releases, target)
    add(_load_database, files, states)
    extracting = add(_extract, target)
    for option in PERIOD:
        extracting.add_argument(f"--{option}", type=int, help="default: all")
    add(_repair, source, target)
    add(_drift, log, target)
    add(_validate, source)
    add(_audit, files, target)
    add(_quarantine, files, target)
    add(_merge, files, warehouse, target)
    add(_append, files, warehouse).add_argument(
        "--table", choices=FACTS, default="map_user"
    )
    add(_summary, files, warehouse, target)
    add(_release, source, target)
    add(_history, log, target)
    add(_report, source, target)
    add(_catalogue, source, target)
    add(_export, warehouse)
    add(_sql, source, query).add_argument(
        "statement", help="a SELECT with :name markers"
    )
    run = add(_run, source, query)
    run.add_argument(
        "name", type=_analysis, help="such as analytics.states.state_pareto"
    )
    stream = add(_stream, target)
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder where Parquet deliveries land"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def _analysis(name: str) -> Callable[..., DataFrame]:
    try:
        return pkgutil.resolve_name(f"paylens.{name}")
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error


def _parameter(text: str) -> tuple[str, object]:
    """Split ``name=value``. The value is read as JSON if it is valid as such, and else as text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _read_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.tree:
        inventory = spark.read.parquet(options.inventory) if options.inventory else None
        return read_tree_documents(spark, options.tree, inventory=inventory)
    return current_documents(_read_deliveries(spark, options))


def _read_deliveries(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(RAW_FILES.ddl).parquet(options.deliveries)


def _resolve_source(spark: SparkSession, options: Namespace) -> Source:
    return (
        read_jdbc_warehouse(spark)
        if options.jdbc
        else _resolve_warehouse_path(spark, options)
    )


def _resolve_warehouse_path(spark: SparkSession, options: Namespace) -> str:
    """The warehouse folder, or its current release if releases are published there."""
    releases = Releases(spark, options.warehouse)
    return releases.open() if releases.exist() else options.warehouse


def _read_states(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.states is None:
        return default_states(spark)
    if options.states.endswith(".csv"):
        return read_csv_table(spark, options.states, DIM_STATE.name)
    return spark.read.schema(DIM_STATE.ddl).parquet(options.states)


def _build_target(options: Namespace) -> Target:
    return Target(options.warehouse, options.database)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
