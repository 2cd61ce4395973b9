"""Tests for physical plan properties that matter at scale but do not show up in query results."""

import re
from types import SimpleNamespace

import pytest

from paylens.analytics import (
    districts,
    national,
    planning,
    regions,
    states,
    users,
    views,
)
from paylens.catalogue.states import latest_quarter_leaders
from paylens.ingest import flatten
from paylens.ingest.documents import read_tree_documents
from paylens.ingest.feeds import FEEDS
from paylens.operators import skew
from paylens.operators.periods import PeriodFilter
from paylens.plans import incremental
from paylens.runtime import scratch_folder, get_shared_folder
from paylens.sources.files import exists
from paylens.sources.tables import write_by_year
from paylens.sources.warehouse import read_table, table_path
from tests.builders import make_valid_quarter_files, write_tree
from tests.settings import session_settings


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_period_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(regions.region_share(spark, sample, PeriodFilter(2023, 2)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(year,2023\), EqualTo\(quarter,2\)", plan
    )


def test_unused_columns_are_pruned(spark, sample, plan_of):
    plan = plan_of(national.peak_quarters(spark, sample))
    assert "ReadSchema: struct<year:int,quarter:int,txn_amount:decimal(20,2)>" in plan


def test_fact_partitions_are_pruned_by_year(spark, sample, tmp_path, plan_of):
    table_name = "map_transaction"
    write_by_year(
        read_table(spark, sample, table_name), table_path(tmp_path, table_name)
    )

    single_year_plan = plan_of(
        districts.top_districts(spark, tmp_path, PeriodFilter(2023))
    )
    boundary_years_plan = plan_of(districts.fastest_districts(spark, tmp_path))

    assert re.search(r"PartitionFilters: .*year#\d+ = 2023", single_year_plan)
    assert re.search(r"PartitionFilters: .*year#\d+ IN", boundary_years_plan)


def test_state_dimension_is_not_broadcast_unconditionally(
    spark, sample, cluster_like, plan_of
):
    assert "Broadcast" not in plan_of(states.state_extremes(spark, sample))


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10, True), (11, False)])
def test_keys_are_broadcast_only_within_row_limit(
    spark, cluster_like, plan_of, monkeypatch, keys, is_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(skew.broadcast_if_small(spark.range(keys)), "id")
    assert ("Broadcast" in plan_of(joined_df), joined_df.count()) == (
        is_broadcast,
        keys,
    )


@pytest.mark.parametrize(
    "query",
    [districts.top_districts, districts.top_districts_per_state, flatten.flatten_users],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, sample)))


def test_top_states_function_takes_top_n_per_partition(spark, sample, plan_of):
    views.register_views(spark, sample)
    assert "TakeOrderedAndProject" in plan_of(
        spark.sql("SELECT * FROM sp_top_states(2024, 4, 3)")
    )


@pytest.mark.parametrize("origin", ["log", "tree"])
def test_standard_file_shuffles_once_and_skips_python_parser(
    spark, sample, tmp_path, origin
):
    if origin == "log":
        df = flatten.flatten_district_transactions(spark, sample)
    else:
        documents = read_tree_documents(
            spark, write_tree(tmp_path, make_valid_quarter_files())
        )
        df = flatten.flatten(documents, "map_transaction")
    empty_relation_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.optimizer.excludedRules": empty_relation_rule}
    ):
        df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )

    native_plan, _, fallback_plan = plan.partition("ArrowEvalPython")
    post_shuffle, _, pre_shuffle = native_plan.partition("Exchange ")
    assert "Arrow" not in post_shuffle and native_plan.count("parseJson") == 1
    assert native_plan.count("$.metric[0].amount, StringType") == 1
    assert "ReusedExchange" in fallback_plan and "Scan" not in fallback_plan
    if origin == "log":
        assert "Exchange" not in pre_shuffle and "Arrow" not in pre_shuffle
        assert "StringStartsWith(path,map/transaction/hover/)" in pre_shuffle


@pytest.mark.parametrize(
    ("module", "step", "job"),
    [
        (incremental, "flatten", incremental.merge_corrections),
    ],
)
def test_each_fact_scans_only_its_section_partition(
    spark, odd, monkeypatch, module, step, job
):
    plans = {}

    def record_plan(documents, table_name):
        df = getattr(flatten, step)(documents, table_name)
        plans[table_name] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(module, step, record_plan)
    job(spark, odd)

    for table_name, feed in FEEDS.items():
        assert re.search(
            rf"PartitionFilters: [^\]]*section#\d+ = {feed.section}\)",
            plans[table_name],
        )


@pytest.mark.parametrize(
    "query",
    [latest_quarter_leaders, users.signup_heavy_states, planning.regional_headroom],
)
def test_latest_quarter_query_prunes_year_partitions(
    spark, sample, tmp_path, plan_of, monkeypatch, query
):
    for table_name in ("agg_transaction", "agg_user"):
        write_by_year(
            read_table(spark, sample, table_name), table_path(tmp_path, table_name)
        )
    read_table(spark, sample, "dim_state").write.parquet(
        table_path(tmp_path, "dim_state")
    )
    for module in (users, planning):
        monkeypatch.setattr(module, "pin", lambda df: df)

    assert re.search(
        r"PartitionFilters: .*year#\d+ = \w*Subquery", plan_of(query(spark, tmp_path))
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_uses_shared_storage_and_is_cleaned_up(spark):
    with scratch_folder(spark, "test") as folder:
        assert folder.startswith(get_shared_folder(spark)) and exists(spark, folder)
    assert not exists(spark, folder)
