"""Test that salted joins match unsalted joins and spread skewed keys across tasks."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from paylens.llm import hot_keys
from paylens.llm.hot_keys import HotKeys, materialize_key_counts, filter_duplicate_keys
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(hot_keys, "PART_ROWS", 5)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 3)
    keys = [1] * 40 + [None] * 30 + [2] * 20 + [3] * 10 + [4, 5]
    skewed_df = spark.createDataFrame(
        pa.table({"id": [0, *range(len(keys) - 1)], "key": keys})
    )
    lookup_df = spark.createDataFrame(
        pa.table({"value": range(6), "key": [1, 1, None, 3, 4, 9]})
    )

    _, skewed_keys = materialize_key_counts(skewed_df.groupBy("key").count(), "key")

    assert_same_rows(
        skewed_keys.join(skewed_df, lookup_df, how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_spread_across_partitions(spark, cluster_like, monkeypatch):
    monkeypatch.setattr(hot_keys, "PART_ROWS", 100)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id < 10000, -1, id % 999) AS key"
    )
    partition_sizes = dict(
        filter_duplicate_keys(skewed_df, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ).values()
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_skips_key_counts_when_no_key_can_be_hot(spark):
    failing_counts_df = spark.range(3).selectExpr(
        "id", "bigint(raise_error('read')) AS count"
    )
    assert (
        HotKeys(failing_counts_df, "id", most=3)
        .join(spark.range(3), spark.range(2))
        .count()
        == 2
    )
