"""Test the output and idempotency of load, refresh, merge and export jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from paylens.analytics.views import zone_trend
from paylens.ingest.documents import read_documents
from paylens.plans import incremental
from paylens.plans.release import warehouse_quarantine
from paylens.plans.report import executive_report
from paylens.runtime import cached, unique_name
from paylens.schema import FACTS, TABLES
from paylens.sources import staging
from paylens.sources.catalog import Target, ensure_schema
from paylens.sources.files import move_files
from paylens.sources.jdbc import get_configured_database, open_database
from paylens.sources.warehouse import read_table
from tests.builders import (
    make_transaction_payload,
    make_valid_quarter_files,
    make_deliveries,
    make_delivery,
    file_path,
    make_state_rows,
    write_warehouse,
)
from tests.comparison import as_tuples, assert_same_rows
from tests.settings import CLUSTER_LIKE_SETTINGS, session_settings
from tests.stops import lose_the_table_and_stop

TRANSACTIONS = "aggregated/transaction"


@pytest.fixture
def target(tmp_path):
    return Target(str(tmp_path / "ware house"), unique_name("test"))


def _write_raw_warehouse(directory, files):
    return write_warehouse(
        directory, dim_state=make_state_rows("a"), raw_files=make_deliveries(files)
    )


def _read_source_tables(spark, directory):
    table_names = ("raw_files", "dim_state", *FACTS)
    return {name: read_table(spark, directory, name) for name in table_names}


def _failed_rules(rules_df):
    return {rule for (rule,) in as_tuples(rules_df.filter("NOT passed").select("rule"))}


def test_ensure_schema_recreates_table_on_schema_drift(spark, target):
    ensure_schema(spark, target)
    spark.sql(f"ALTER TABLE {target.table('dim_state')} ADD COLUMN extra int")

    ensure_schema(spark, target)

    assert (
        tuple(spark.table(target.table("dim_state")).columns)
        == TABLES["dim_state"].columns
    )


def test_ensure_schema_rejects_database_location_mismatch(spark, tmp_path, target):
    ensure_schema(spark, target)
    with pytest.raises(ValueError, match="lies at"):
        ensure_schema(spark, Target(str(tmp_path / "other"), target.database))


def test_report_contains_metrics_and_rankings(spark, sample, tmp_path):
    headline = executive_report(spark, sample, str(tmp_path)).first()

    mix = spark.read.parquet(str(tmp_path / "mix.parquet")).first()
    rankings_df = spark.read.parquet(str(tmp_path / "rankings.parquet"))
    report_text = (tmp_path / "report.md").read_text()
    assert rankings_df.select("list_name").distinct().count() == 7
    assert f"| 1 | {headline.top_state} |" in report_text
    assert f"{mix.merch_first}% to {mix.merch_last}%" in report_text
    assert f"{mix.rech_first}% to {mix.rech_last}%" in report_text
    assert f"{mix.pareto_dist}%" in report_text


@pytest.fixture
def corrected(tmp_path):
    """Four stored quarters: one corrected, one emptied, one with a corrupt file, one unchanged."""
    return write_warehouse(
        tmp_path / "stored",
        dim_state=make_state_rows("a"),
        agg_transaction=[
            *(("a", 2024, quarter, "old", 1, 10) for quarter in (1, 1, 3, 4)),
            ("a", 2023, 2, "old", 1, 10),
            (None, 2024, 1, "old", 1, 10),
        ],
        raw_files=[
            make_delivery(
                file_path(TRANSACTIONS), make_transaction_payload(new=(2, 25))
            ),
            make_delivery(
                file_path(TRANSACTIONS, year=2023, quarter=2),
                make_transaction_payload(),
            ),
            make_delivery(file_path(TRANSACTIONS, quarter=3), b""),
            make_delivery(
                file_path(TRANSACTIONS, year=2025),
                make_transaction_payload(new=(3, 30)),
            ),
        ],
    )


def test_merge_replaces_delivered_slices_and_is_idempotent(spark, tmp_path, corrected):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")

    incremental.merge_corrections(spark, corrected, first_output)
    incremental.merge(read_documents(spark, corrected), first_output, second_output)

    for output_path in (first_output, second_output):
        assert_same_rows(
            read_table(spark, output_path, "agg_transaction"),
            [
                ("a", 2024, 1, "new", 2, 25),
                ("a", 2024, 3, "old", 1, 10),
                ("a", 2024, 4, "old", 1, 10),
                ("a", 2025, 1, "new", 3, 30),
                (None, 2024, 1, "old", 1, 10),
            ],
        )
    assert read_table(spark, corrected, "agg_transaction").count() == 6


@pytest.mark.parametrize(
    "job",
    [
        incremental.merge_corrections,
        incremental.append_new_periods,
        warehouse_quarantine,
    ],
)
def test_jobs_reject_overwriting_source(spark, corrected, job):
    with pytest.raises(ValueError, match="must differ"):
        job(spark, corrected, f"file:{corrected}/")
    with cached(
        read_table(spark, corrected, "map_user").filter("year > 0")
    ) as users_df:
        tables = _read_source_tables(spark, corrected)
        for source in (
            tables,
            {"raw_files": tables["raw_files"], "map_user": users_df},
        ):
            with pytest.raises(ValueError, match="must differ"):
                job(spark, source, corrected)
    assert read_table(spark, corrected, "agg_transaction").count() == 6


def test_merge_writes_control_totals(spark, tmp_path, corrected):
    totals_df = incremental.merge_corrections(spark, corrected, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "control_totals.parquet")), totals_df
    )


def test_rollup_refresh_applies_upserts_and_deletes(spark, tmp_path, corrected):
    for _ in range(2):
        summary_df = incremental.rollup_refresh(
            spark, corrected, str(tmp_path / "summary")
        )
        assert_same_rows(
            summary_df.select("year", "quarter", "txn_amount", "refreshed"),
            [
                (2024, 1, 25, True),
                (2024, 3, 10, False),
                (2024, 4, 10, False),
                (2025, 1, 30, True),
            ],
        )


def test_interrupted_refresh_preserves_earlier_correction(
    spark, tmp_path, corrected, monkeypatch
):
    def refresh(quarter, amount):
        source = _write_raw_warehouse(
            tmp_path / f"q{quarter}",
            make_valid_quarter_files(quarter=quarter, amount=amount),
        )
        summary_df = incremental.refresh_summary(
            read_documents(spark, source), corrected, path
        )
        return summary_df.filter("year = 2024").select("quarter", "txn_amount")

    path = str(tmp_path / "summary")
    refresh(1, 111)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(staging, "replace_partitions", lose_the_table_and_stop)
        refresh(2, 222)

    assert_same_rows(refresh(2, 222), [(1, 111), (2, 222), (3, 10), (4, 10)])


@pytest.mark.parametrize("as_frames", [False, True])
def test_fact_changes_propagate_to_existing_summary(spark, tmp_path, as_frames):
    for rows in ([("a", 2020, 1, "c", 1, 10)], [("a", 2021, 1, "c", 1, 20)] * 2):
        source = write_warehouse(
            tmp_path / "in", dim_state=make_state_rows("a"), agg_transaction=rows
        )
        source = _read_source_tables(spark, source) if as_frames else source
        summary_df = incremental.rollup_refresh(
            spark, source, str(tmp_path / "summary")
        )
    assert as_tuples(summary_df.select("year", "txn_amount")) == [(2021, 40)]


def test_append_splits_skewed_slice_and_resumes_interrupted_move(
    spark, tmp_path, monkeypatch
):
    def move_one_file_and_fail(spark, source_dir, pattern, destination):
        file = next(Path(source_dir).glob(pattern))
        move_files(spark, source_dir, f"*/{file.name}", destination)
        raise RuntimeError("stopped")

    usage = {f"d{i}": {"appOpens": i} for i in range(4000)}
    source = _write_raw_warehouse(
        tmp_path / "in", {file_path("map/user/hover"): {"hoverData": usage}}
    )
    (tmp_path / "map_user.parquet").mkdir()
    monkeypatch.setattr("paylens.ingest.documents.LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr("paylens.ingest.documents.PIECE_ENTRIES", 50)
    small_partition_conf = {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with session_settings(spark, small_partition_conf):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(staging, "move_files", move_one_file_and_fail)
            incremental.append_new_slices(
                read_documents(spark, source), str(tmp_path), "map_user"
            )
        incremental.append_new_slices(
            read_documents(spark, source), str(tmp_path), "map_user"
        )

    df = read_table(spark, tmp_path, "map_user")
    assert sorted(as_tuples(df.select("app_opens"))) == list(zip(range(4000)))
    assert df.groupBy(input_file_name()).count().filter("count > 2000").isEmpty()


def test_append_recovers_from_partial_commit(spark, sample, tmp_path, cluster_like):
    def append_and_collect():
        incremental.append_new_slices(
            read_documents(spark, sample), str(tmp_path), "map_user"
        )
        return as_tuples(read_table(spark, str(tmp_path), "map_user"))

    incremental.append_new_periods(spark, sample, str(tmp_path))
    expected = as_tuples(read_table(spark, str(tmp_path), "map_user"))
    assert_same_rows(append_and_collect(), expected)

    # Simulate an interrupted commit that moved only some of its files into place.
    appended_files = sorted(
        Path(tmp_path, "map_user.parquet/year=2025").glob("*.parquet")
    )
    assert len(appended_files) > 1
    appended_files[0].unlink()
    assert_same_rows(append_and_collect(), expected)


def test_append_preserves_unpartitioned_layout(spark, tmp_path, corrected):
    existing_df = read_table(spark, corrected, "agg_transaction")
    existing_df.write.parquet(str(tmp_path / "agg_transaction.parquet"))

    documents_df = read_documents(spark, corrected)
    incremental.append_new_slices(documents_df, str(tmp_path), "agg_transaction")

    assert_same_rows(
        read_table(spark, str(tmp_path), "agg_transaction"),
        [*as_tuples(existing_df), ("a", 2025, 1, "new", 3, 30)],
    )


@pytest.mark.parametrize("exported", [True, False])
def test_jdbc_read_balances_partitions_with_outlier_year_and_hot_key(
    spark, tmp_path, exported
):
    rows = [("hot", 2024, 1, "X", 0 if exported else i - 9, 1) for i in range(800)]
    source = write_warehouse(
        tmp_path, map_transaction=[*rows, ("a", 9999, 1, "X", 1, 1)]
    )
    source_df = read_table(spark, source, "map_transaction")
    with open_database(spark) as database:
        if exported:
            database.replace(source_df, "map_transaction")
        else:
            source_df.write.jdbc(database.url, "map_transaction")
        jdbc_df = database.read(spark, "map_transaction")

        assert_same_rows(jdbc_df, source_df)
        assert (
            jdbc_df.groupBy(spark_partition_id())
            .count()
            .filter("count > 100")
            .isEmpty()
        )


def test_reads_jdbc_settings_from_session_or_environment(spark, monkeypatch):
    # These are dummy connection details.
    monkeypatch.setenv("PAYLENS_JDBC_URL", "jdbc:example:one")
    monkeypatch.setenv("PAYLENS_JDBC_PASSWORD", "made-up")
    settings = {
        "spark.paylens.jdbc.url": "jdbc:example:two",
        "spark.paylens.jdbc.useSSL": "true",
    }
    with session_settings(spark, settings):
        database = get_configured_database(spark)

    assert database.url == "jdbc:example:two"
    assert database.options == {"password": "made-up", "useSSL": "true"}
    assert "made-up" not in repr(database)
