"""Test file discovery and reading, using either a directory listing or an inventory."""

import pytest
from pyspark.sql.functions import spark_partition_id

from paylens.ingest import documents as parsing
from paylens.ingest.documents import STATES_FOLDER, read_tree_documents
from paylens.ingest.flatten import flatten
from paylens.runtime import pin
from paylens.sources.file_tree import list_tree, stat_files, open_tree, read_files
from tests.builders import districts, file_path, write_tree
from tests.comparison import as_tuples, assert_same_rows

SECTION = "map/transaction/hover"
FOLDERS = [f"{SECTION}/{STATES_FOLDER}"]


def make_inventory(spark, paths):
    return spark.createDataFrame(
        [(path, "stale") for path in paths], "path string, size string"
    )


def rows_per_task(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_reads_from_one_directory_are_distributed_across_tasks(spark, tmp_path):
    files = {file_path(SECTION, "hot", year): b"{}" for year in range(1900, 2000)}
    tree = open_tree(spark, write_tree(tmp_path, files))

    partition_sizes = rows_per_task(read_files(list_tree(spark, tree, FOLDERS), tree))

    assert sum(partition_sizes) == 100 and max(partition_sizes) < 30


def test_stat_files_is_distributed_and_matches_listing(spark, tmp_path):
    files = {file_path(SECTION, f"state & {i}"): b" " * i for i in range(100)}
    tree = open_tree(spark, write_tree(tmp_path, files))

    metadata_df = stat_files(make_inventory(spark, files), tree)

    assert_same_rows(metadata_df, as_tuples(list_tree(spark, tree, FOLDERS)))
    assert max(rows_per_task(metadata_df)) < 30


def test_reads_only_files_in_inventory(spark, tmp_path, monkeypatch):
    small, large, unlisted, missing, folder, outside = (
        file_path(SECTION, state)
        for state in ("small", "large", "x", "absent", "folder", "..")
    )
    payload = districts(oak=(1, 1))
    large_payload = districts(**{f"d{i}": (1, 1) for i in range(30)})
    files = {
        small: payload,
        large: large_payload,
        unlisted: payload,
        f"{folder}/inner": payload,
        outside: payload,
    }
    inventory_df = make_inventory(
        spark, [small, small, large, missing, folder, outside, None, "stray"]
    )
    monkeypatch.delattr(parsing, "list_tree")

    root = write_tree(tmp_path, files)
    docs_df = pin(
        read_tree_documents(spark, root, range_bytes=1000, inventory=inventory_df)
    )

    assert_same_rows(
        docs_df.filter("piece = 0").select("state", "reason"),
        [("small", None), ("large", None), ("absent", "listed but missing")],
    )
    counts_df = flatten(docs_df, "map_transaction").groupBy("state").count()
    assert_same_rows(counts_df, [("small", 1), ("large", 30)])


@pytest.mark.parametrize(
    "paths", [[], [f"/{file_path(SECTION)}"], [file_path(SECTION, "other")]]
)
def test_rejects_inventory_with_no_matching_files(spark, tmp_path, paths):
    root = write_tree(tmp_path, {file_path(SECTION): districts(oak=(1, 1))})
    with pytest.raises(FileNotFoundError, match="inventory"):
        read_tree_documents(spark, root, inventory=make_inventory(spark, paths))
