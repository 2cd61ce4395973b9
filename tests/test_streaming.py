"""Streamed tables after every batch, across restarts, and after a stop in mid-batch."""

import os
import random
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paylens.schema import RAW_FILES
from paylens.sources import staging
from paylens.streaming import facts, facts_sql, monitors, monitors_sql
from paylens.streaming.deliveries import read_delivery_stream
from paylens.streaming.facts import CurrentFact, NationalTotals
from paylens.streaming.monitors import DeliveryHealth, PeriodCompleteness
from tests.builders import (
    as_arrow,
    make_transaction_payload,
    make_valid_quarter_files,
    make_deliveries,
    make_delivery,
    districts,
    file_path,
    write_warehouse,
)
from tests.comparison import as_tuples, assert_matches_sql, assert_same_rows
from tests.odd_warehouse import make_edge_case_tables
from tests.settings import session_settings
from tests.stops import lose_the_table_and_stop

TABLES = {
    CurrentFact: facts_sql.CURRENT_DISTRICT_FACT,
    NationalTotals: facts_sql.NATIONAL_TOTALS,
    DeliveryHealth: monitors_sql.DELIVERY_HEALTH,
    PeriodCompleteness: monitors_sql.PERIOD_COMPLETENESS,
}
JOBS = {
    CurrentFact: facts.stream_file_ingest,
    NationalTotals: facts.stream_national_totals,
    DeliveryHealth: monitors.stream_delivery_health,
    PeriodCompleteness: monitors.stream_period_completeness,
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Drop deliveries into an inbox, start a job on it afresh, and read its table when it ends."""
    inbox = tmp_path / "raw_files.parquet"
    numbers = count()
    inbox.mkdir()

    def arrive_and_run(table, *deliveries):
        if deliveries:
            pq.write_table(
                as_arrow(RAW_FILES, deliveries), inbox / f"{next(numbers)}.parquet"
            )
        table.start(read_delivery_stream(spark, str(inbox))).awaitTermination()
        return table.read(spark)

    return arrive_and_run


def test_versions_replace_each_other_in_order_of_writing(spark, tmp_path, arrive):
    path = file_path("map/transaction/hover")
    table = CurrentFact(str(tmp_path / "job"))
    twice = {"hoverDataList": districts(elm=(2, 20))["hoverDataList"] * 2}
    oldest = make_delivery(path, districts(ash=(9, 90)), hour=0, delay=5_000)
    first = make_delivery(path, districts(oak=(1, 10)), hour=1)
    second = make_delivery(path, twice, hour=2)
    corrupt = make_delivery(path, b"", hour=3)

    def names(*deliveries):
        return [
            name for (name,) in as_tuples(arrive(table, *deliveries).select("district"))
        ]

    assert names(first, first) == ["Oak"]
    assert names(second) == ["Elm", "Elm"]
    assert names(oldest, second) == ["Elm", "Elm"]
    assert names(corrupt) == []
    assert names(second, corrupt) == []
    problems = table.problem_deliveries(spark).select("delivery_id", "reason")
    assert as_tuples(problems) == [(corrupt.delivery_id, "zero bytes")]


def test_totals_lose_the_figures_of_a_withdrawn_file(tmp_path, arrive):
    def version(state, hour, **figures):
        return make_delivery(
            file_path("aggregated/transaction", state),
            make_transaction_payload(**figures),
            hour,
        )

    table = NationalTotals(str(tmp_path / "job"))

    totals = arrive(
        table, version("a", 0, x=(1, 10), y=(1, 5)), version("b", 0, x=(2, 20))
    )
    assert_same_rows(totals, [(2024, 1, "x", 3, 30, 2), (2024, 1, "y", 1, 5, 1)])
    assert_same_rows(arrive(table, version("a", 1)), [(2024, 1, "x", 2, 20, 1)])


@pytest.mark.parametrize("kind", TABLES, ids=lambda kind: kind.__name__)
def test_a_batch_that_is_repeated_after_a_stop_counts_once(tmp_path, arrive, kind):
    class StopsAfterWriting(kind):
        def publish(self, batch, batch_id):
            super().publish(batch, batch_id)
            raise RuntimeError("stopped before the batch was marked as done")

    folder = str(tmp_path / "job")
    deliveries = make_edge_case_tables()["raw_files"]

    assert_matches_sql(arrive(kind(folder), *deliveries[200:]), TABLES[kind], tmp_path)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        arrive(StopsAfterWriting(folder), *deliveries[:100])
    assert_matches_sql(
        arrive(kind(folder), *deliveries[90:200]), TABLES[kind], tmp_path
    )


@pytest.mark.parametrize("kind", TABLES, ids=lambda kind: kind.__name__)
def test_a_backfill_of_a_single_file_resumes_after_a_stop(
    spark, tmp_path, monkeypatch, kind
):
    publish = kind.publish

    def stop_in_the_second_batch(table, batch, batch_id):
        if batch_id == 1:
            patch.setattr(staging, "replace_partitions", lose_the_table_and_stop)
            patch.setattr(monitors, "replace_partitions", lose_the_table_and_stop)
        publish(table, batch, batch_id)

    shuffled = random.Random(0).sample(
        make_edge_case_tables()["raw_files"], len(make_edge_case_tables()["raw_files"])
    )
    source = write_warehouse(tmp_path / "log", raw_files=shuffled)
    target = str(tmp_path / "job")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(kind, "publish", stop_in_the_second_batch)
        JOBS[kind](spark, source, target)

    assert_matches_sql(JOBS[kind](spark, source, target), TABLES[kind], source)


def test_a_second_backfill_takes_in_what_the_log_has_gained(spark, tmp_path):
    deliveries = make_edge_case_tables()["raw_files"]
    target = str(tmp_path / "job")
    for known in (deliveries[::2], deliveries, deliveries):
        source = write_warehouse(tmp_path / "log", raw_files=known)
        assert_matches_sql(
            JOBS[CurrentFact](spark, source, target), TABLES[CurrentFact], source
        )


@pytest.mark.parametrize("kind", [CurrentFact, NationalTotals, PeriodCompleteness])
def test_a_batch_of_one_file_rewrites_one_bucket(tmp_path, arrive, kind):
    def stored_files():
        files = tmp_path.glob("job/**/bucket=*/*.parquet")
        return {file for file in files if "_staged" not in file.parts}

    quarters = [
        file
        for state in "abcdefgh"
        for file in make_deliveries(make_valid_quarter_files(state))
    ]
    arrive(kind(str(tmp_path / "job"), buckets=16), *quarters)
    before = stored_files()
    section = (
        "map/transaction/hover" if kind is CurrentFact else "aggregated/transaction"
    )
    correction = make_delivery(
        file_path(section),
        make_valid_quarter_files(amount=7)[file_path(section)],
        hour=1,
    )

    assert_matches_sql(
        arrive(kind(str(tmp_path / "job")), correction), TABLES[kind], tmp_path
    )

    assert len({file.parent.name for file in before}) > 4
    assert len({file.parent.name for file in before ^ stored_files()}) == 1
    assert len(stored_files()) == len(before)


@pytest.mark.parametrize("kind", [CurrentFact, NationalTotals, PeriodCompleteness])
def test_new_files_are_appended_and_a_correction_rewrites_only_its_quarter(
    tmp_path, arrive, kind
):
    def stored_files():
        files = tmp_path.glob("job/**/bucket=*/*.parquet")
        return {file for file in files if "kind=sums" not in file.parts}

    def quarters(states, quarter, hour=0):
        files = [
            make_valid_quarter_files(str(state), quarter=quarter, amount=hour)
            for state in states
        ]
        return [file for each in files for file in make_deliveries(each, hour)]

    table = kind(str(tmp_path / "job"), buckets=2)
    arrive(table, *quarters(range(9), 1), *quarters(range(9), 2))
    first = stored_files()
    arrive(table, *quarters(range(9, 109), 2))
    second = stored_files()
    assert_matches_sql(
        arrive(table, *quarters(range(9), 1, hour=1)), TABLES[kind], tmp_path
    )

    assert first < second and {file.parts[-3] for file in second - first} == {
        "quarter=2"
    }
    assert {file.parts[-3] for file in second ^ stored_files()} == {"quarter=1"}
    assert not any("_staged" in file.parts for file in stored_files())


def test_an_inbox_file_with_an_old_timestamp_is_not_ignored(tmp_path, arrive):
    table = PeriodCompleteness(str(tmp_path / "job"))
    arrive(table, make_delivery(file_path("top/user", "a"), {}))
    restored = tmp_path / "raw_files.parquet/restored.parquet"
    pq.write_table(
        as_arrow(RAW_FILES, [make_delivery(file_path("top/user", "b"), {})]), restored
    )
    os.utime(restored, (86_400, 86_400))

    assert_same_rows(arrive(table).select("state"), [("a",), ("b",)])


def test_days_are_utc_whatever_the_session_says(spark, tmp_path, arrive):
    late_evening = make_delivery(file_path("top/user"), {"a": 1}, hour=23.5)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        health = arrive(DeliveryHealth(str(tmp_path / "job")), late_evening)
        assert as_tuples(health.select("day")) == [(date(2025, 1, 1),)]


def test_a_backfill_runs_in_several_batches(spark, odd, tmp_path):
    NationalTotals(str(tmp_path)).backfill(spark, odd, batches=3)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


@pytest.mark.parametrize("kind", TABLES, ids=lambda kind: kind.__name__)
def test_a_small_batch_writes_one_file_per_partition(spark, tmp_path, arrive, kind):
    table = kind(str(tmp_path / "job"))
    quarters = [
        file
        for state in range(30)
        for file in make_deliveries(make_valid_quarter_files(str(state)))
    ]

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(arrive(table, *quarters), TABLES[kind], tmp_path)

    folders = [os.path.dirname(file) for file in table.read(spark).inputFiles()]
    assert folders and len(folders) == len(set(folders))
