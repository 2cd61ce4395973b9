"""Jobs must never overwrite their input, regardless of the target path."""

from pathlib import Path
from shutil import copytree

import pytest

from paylens.cli import main
from paylens.operators.totals import scalar_aggregate
from paylens.plans.catalogue_run import query_catalogue_run
from paylens.plans.history import revision_history
from paylens.plans.publish import publish
from paylens.plans.release import warehouse_quarantine
from paylens.plans.repair import warehouse_repair
from paylens.runtime import pin
from paylens.sources.tables import write_by_year, write_table
from paylens.sources.warehouse import read_table
from tests.builders import (
    make_valid_quarter_files,
    make_deliveries,
    make_state_rows,
    write_tree,
    write_warehouse,
)

TARGETS = (
    ".",
    "..",
    "raw_files.parquet",
    "map_user.parquet",
    "agg_transaction.parquet/inside",
)


@pytest.fixture
def source(tmp_path):
    """Create a warehouse in Spark's output layout, with one directory of part files per table."""
    table_rows = {
        "dim_state": make_state_rows("a"),
        "agg_transaction": [("a", 2023, 1, "Others", 1, 10)],
        "raw_files": make_deliveries(make_valid_quarter_files()),
    }
    files = Path(write_warehouse(tmp_path / "flat", **table_rows)).iterdir()
    part_files = {f"{file.name}/part-0.parquet": file.read_bytes() for file in files}
    return Path(write_tree(tmp_path / "ware house", part_files))


def _snapshot_folder(folder, pattern="*.parquet/**/*"):
    return {
        path: path.is_file() and path.read_bytes()
        for path in Path(folder).glob(pattern)
    }


@pytest.mark.parametrize("write", [write_table, write_by_year])
def test_writer_rejects_target_overlapping_dataframe_inputs(
    spark, tmp_path, source, write
):
    (tmp_path / "link").symlink_to(source)
    state_count = scalar_aggregate(read_table(spark, source, "dim_state"), "count(*)")
    df = read_table(spark, source, "agg_transaction").withColumn("states", state_count)
    snapshot = _snapshot_folder(source)

    for table in (
        "agg_transaction.parquet",
        "dim_state.parquet",
        "dim_state.parquet/new",
        "",
    ):
        for folder in (source, f"file://{source}/../{source.name}/", tmp_path / "link"):
            with pytest.raises(ValueError, match="must differ"):
                write(df, f"{folder}/{table}")

    assert _snapshot_folder(source) == snapshot
    write(df, f"{source}/agg_transaction.parquet2")


def test_writer_only_overwrites_tables(spark, tmp_path, source):
    df = pin(read_table(spark, source, "agg_transaction"))
    write_tree(tmp_path / "home [1]", {"notes.txt": b"keep"})

    for path in (source, tmp_path / "home [1]", tmp_path / "home [1]/notes.txt"):
        with pytest.raises(ValueError, match="new, empty or a table"):
            write_table(df, str(path))
    for write in (write_table, write_by_year, write_table):
        write(df, str(tmp_path / "table"))
    write_tree(tmp_path, {"foreign.parquet/data_0.parquet": b""})
    for table in ("foreign.parquet", "flat/map_user.parquet"):
        write_table(df, str(tmp_path / table))


@pytest.mark.parametrize(
    "target", [".", "..", "top", "top/user/country/india/state/a/2024"]
)
def test_input_file_tree_is_never_overwritten(spark, tmp_path, source, target):
    tree = write_tree(tmp_path / "files/tree", make_valid_quarter_files())
    snapshot = _snapshot_folder(tree, "**/*")
    path_args = [f"--tree={tree}", f"--target={tree}/{target}"]

    for command in (["quarantine"], ["summary", f"--warehouse={source}"]):
        with pytest.raises(ValueError, match="The target must"):
            main([*command, *path_args])

    assert _snapshot_folder(tree, "**/*") == snapshot


def test_stream_rejects_inbox_as_target(spark, source):
    inbox = source / "raw_files.parquet"
    with pytest.raises(ValueError, match="must differ"):
        main(["stream", "national-totals", f"--inbox={inbox}", f"--target={inbox}"])
