"""Test the CLI commands and their exit codes."""

import pytest

from paylens.cli import main
from paylens.runtime import unique_name
from paylens.sources.warehouse import read_table
from tests.builders import make_valid_quarter_files, write_tree
from tests.comparison import as_tuples


def _run(command, *args, **options):
    flags = [f"--{name}={value}" for name, value in options.items()]
    return main([command, *args, *flags])


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from a directory tree, using the default states."""
    base_dir = tmp_path_factory.mktemp("cli")
    tree = write_tree(base_dir / "tree", make_valid_quarter_files("goa"))
    assert (
        _run(
            "build", tree=tree, warehouse=base_dir / "out", database=unique_name("cli")
        )
        == 0
    )
    return str(base_dir / "out")


def test_build_fails_on_rule_violation(spark, odd, tmp_path, caplog):
    status = _run(
        "build",
        deliveries=f"{odd}/raw_files.parquet",
        states=f"{odd}/dim_state.parquet",
        warehouse=tmp_path,
        database=unique_name("cli"),
    )
    assert status == 1
    assert (
        "quarter_in_range FAILED" in caplog.text
        and "18 of 20 rules passed" in caplog.text
    )


def test_validate_checks_without_loading(built, odd):
    assert (_run("validate", warehouse=built), _run("validate", warehouse=odd)) == (
        0,
        1,
    )


@pytest.mark.parametrize(("state", "status"), [("a", 0), ("unknown", 1)])
def test_refresh_writes_report_only_if_validation_passes(
    spark, tmp_path, state, status
):
    states_csv = tmp_path / "states.csv"
    states_csv.write_text("state,state_display,region,zone\na,A,North,Hills\n")
    tree = write_tree(tmp_path / "tree", make_valid_quarter_files(state))
    outputs = {"warehouse": tmp_path / "out", "target": tmp_path / "report"}

    database = unique_name("cli")
    assert (
        _run("refresh", tree=tree, states=states_csv, database=database, **outputs)
        == status
    )
    assert (tmp_path / "report/report.md").exists() == (status == 0)


def test_merge_writes_complete_warehouse(spark, built, tmp_path):
    tree = write_tree(tmp_path / "tree", make_valid_quarter_files("goa", quarter=2))

    assert _run("merge", tree=tree, warehouse=built, target=tmp_path / "merged") == 0

    assert _run("validate", warehouse=tmp_path / "merged") == 0
    assert read_table(spark, tmp_path / "merged", "map_user").count() == 2


def test_inventory_replaces_directory_listing(spark, tmp_path):
    files = make_valid_quarter_files("goa")
    inventory_path = str(tmp_path / "inventory")
    tree = write_tree(tmp_path / "tree", files | make_valid_quarter_files("bihar"))
    spark.createDataFrame([(path,) for path in files], "path string").write.parquet(
        inventory_path
    )

    assert (
        _run("audit", tree=tree, inventory=inventory_path, target=tmp_path / "audit")
        == 0
    )

    counts_df = spark.read.parquet(str(tmp_path / "audit/section_counts"))
    assert as_tuples(counts_df.select("files_seen", "files_ok")) == [(1, 1)] * 8


def test_inventory_without_tree_is_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        _run(
            "audit",
            deliveries=tmp_path / "log",
            inventory=tmp_path / "paths",
            target=tmp_path,
        )


def test_sql_binds_parameters(built, capsys):
    statement = "SELECT * FROM sp_top_states(2024, 1, 3) WHERE state_display = :name"
    assert _run("sql", statement, warehouse=built, set="name=Goa") == 0
    assert "|Goa" in capsys.readouterr().out


def test_run_executes_analysis_by_name(spark, built, tmp_path):
    name = "analytics.districts.top_districts_per_state"
    assert (
        _run("run", name, warehouse=built, set="limit=1", output=tmp_path / "top") == 0
    )
    assert as_tuples(spark.read.parquet(str(tmp_path / "top"))) == [
        ("goa", 1, "Goa", "Oak", 100)
    ]


def test_run_accepts_period_filter(built, capsys):
    assert (
        _run("run", "analytics.regions.region_share", warehouse=built, set="year=2024")
        == 0
    )
    assert capsys.readouterr().out.count("West") == 1


def test_unknown_analysis_is_usage_error(built):
    with pytest.raises(SystemExit, match="2"):
        _run("run", "analytics.states.nothing", warehouse=built)


def test_missing_tree_does_not_truncate_warehouse(spark, built, tmp_path):
    with pytest.raises(FileNotFoundError):
        _run(
            "load",
            tree=tmp_path / "mistyped",
            warehouse=built,
            database=unique_name("cli"),
        )
    assert read_table(spark, built, "agg_user").count() == 1


def test_stream_processes_inbox_files(spark, odd, tmp_path):
    read_table(spark, odd, "raw_files").write.parquet(str(tmp_path / "inbox"))
    assert (
        _run(
            "stream", "completeness", inbox=tmp_path / "inbox", target=tmp_path / "job"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "job/table")).count() > 0


@pytest.mark.parametrize("command", ["audit", "quarantine"])
def test_file_audit_commands_write_results(spark, odd, tmp_path, command):
    assert _run(command, deliveries=f"{odd}/raw_files.parquet", target=tmp_path) == 0
    assert any(tmp_path.rglob("*.parquet"))
