"""Fault injection stubs that simulate worst-case job failures."""

from pathlib import Path


def lose_the_table_and_stop(rows, path, keys, partitions=()):
    """Simulate ``replace_partitions`` failing after deleting old files, before writing new ones."""
    for partition_values in partitions:
        for file in Path(path, *map("{}={}".format, keys, partition_values)).glob(
            "*.parquet"
        ):
            file.unlink()
    raise RuntimeError("stopped")
