"""Test the JDBC warehouse: interrupted loads, exact string handling in views, and read cost."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from paylens.analytics.regions import region_share
from paylens.analytics.views import run_select
from paylens.cli import main
from paylens.sources import jdbc
from paylens.sources.jdbc import open_database
from paylens.sources.warehouse import read_table
from tests.builders import make_valid_quarter_files, write_tree
from tests.comparison import as_tuples, assert_same_rows
from tests.settings import session_settings


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def _get_scan_statistics(spark, database, df):
    """Run each JDBC partition query for ``df`` and return the database's runtime statistics."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    reports = []
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    stmt = connection.createStatement()
    stmt.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
    for scan in (leaves.apply(i).rdd() for i in range(leaves.size())):
        for partition in scan.partitions():
            results = stmt.executeQuery(
                scan.generateJdbcQuery(spark._jvm.scala.Some(partition))
            )
            while results.next():
                pass
            report = stmt.executeQuery(
                "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
            )
            report.next()
            reports.append(report.getString(1))
    connection.close()
    return reports


def _sum_statistic(reports, metric):
    return sum(
        int(re.search(rf"Number of {metric} ?= ?(\d+)", report)[1])
        for report in reports
    )


def test_duplicate_rows_from_task_retry_are_not_published(
    spark, odd, database, monkeypatch
):
    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        for save_mode in (mode, "append"):
            writer.jdbc(url, table, save_mode, properties)

    states_df = read_table(spark, odd, "dim_state")
    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace(states_df, "dim_state")
    assert_same_rows(database.read(spark, "dim_state"), states_df)


@pytest.mark.parametrize(("state", "status"), [("goa", 0), ("unknown", 1)])
def test_rule_violation_fails_command_but_loads_data(
    spark, tmp_path, database, state, status
):
    tree = write_tree(tmp_path, make_valid_quarter_files(state))
    with session_settings(spark, {"spark.paylens.jdbc.url": database.url}):
        assert main(["load-database", f"--tree={tree}"]) == status
    assert as_tuples(database.read(spark, "vw_national_quarter")) == [(2024, 1, 4, 100)]
