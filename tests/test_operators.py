"""Test distributed operators against brute-force implementations."""

import re
import statistics
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from paylens.operators import skew
from paylens.operators.medians import find_middle_values
from paylens.operators.ranking import rank_all, top_n_per_group
from paylens.operators.totals import combine_single_rows
from tests.comparison import as_tuples, assert_same_rows


def _reference_ranks(rows):
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: (row[2] is None, -(row[2] or 0), row[1] is None, row[1]),
        )
        values = [row[2] for row in group_rows]
        running_totals = list(accumulate(value or 0 for value in values))
        for index, row in enumerate(group_rows):
            rank = values.index(row[2]) + 1
            max_rank = rank + values.count(row[2]) - 1
            yield (
                *row,
                index + 1,
                rank,
                max_rank,
                running_totals[index],
                len(group_rows),
                running_totals[-1],
            )


@pytest.mark.parametrize(
    "values",
    [range(-500, 500), [0] * 8 + [-1, 1, 2, None], [5]],
    ids=["distinct", "mostly_tied", "all_tied"],
)
def test_rank_all_matches_reference_sort(spark, cluster_like, values):
    rng = Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), name, rng.choice(values))
        for name in [None, *range(600)]
    ]
    df = spark.createDataFrame(rows, "bucket int, name int, value bigint")

    ranked_df = rank_all(df, "value", ties=["name"], within=["bucket"])

    assert_same_rows(ranked_df, list(_reference_ranks(rows)))


def test_rank_all_distributes_ties_across_partitions(spark, cluster_like):
    ranked_df = rank_all(
        spark.range(8_000).withColumn("value", lit(0)), "value", ties=["id"]
    )
    sizes = [
        size for _, size in as_tuples(ranked_df.groupBy(spark_partition_id()).count())
    ]
    assert max(sizes) < 2_000


def test_middle_values_are_exact_with_low_accuracy_sketch(spark, cluster_like):
    rng = Random(5)
    groups = {
        "single": [3],
        "pair": [1, 4],
        "odd": [rng.randrange(-(10**6), 10**6) for _ in range(3_001)],
        "even": [rng.randrange(10**6) for _ in range(3_000)],
        "mostly_zero": [0] * 2_000 + list(range(1_000)),
        "two_heaps": [1] * 1_000 + [9] * 1_000,
        "finer_than_a_double": [
            10**17 + Decimal(paise) / 100 for paise in range(5_000)
        ],
    }
    rows = [
        (name, Decimal(value)) for name, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(rows, "name string, amount decimal(30,2)").repartition(7)

    assert_same_rows(
        find_middle_values(df, ["name"], "amount", accuracy=20),
        [
            (name, statistics.median_low(values), statistics.median_high(values))
            for name, values in groups.items()
        ],
    )


def test_split_hot_groups_keeps_groups_intact(spark):
    df = spark.range(30).selectExpr("IF(id < 20, 0, id div 5) AS key")

    normal_df, hot_df = skew.split_hot_groups(df, ["key"], limit=5)

    assert (normal_df.count(), as_tuples(hot_df)) == (10, [(0,)] * 20)
    assert skew.split_hot_groups(df, ["key"], limit=20)[1] is None


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_avoids_skew_above_broadcast_limit(
    spark, cluster_like, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(0, 4_000, 1, 8).selectExpr(key_expr, "id")
    keys_df = spark.range(0, 4_000, 3).toDF("key")

    filtered_df = skew.filter_by_keys(df, keys_df, how, limit=50)

    assert_same_rows(filtered_df, df.join(keys_df, "key", how))
    partition_counts_df = filtered_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in as_tuples(partition_counts_df)) < 500


def _with_totals(spark):
    df = spark.range(0, 1_000, 1, 8).selectExpr(
        "IF(id < 900, NULL, id div 10) key", "1 n"
    )
    return skew.with_group_total(df, ["key"], "n", "total", limit=50)


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_computes_totals_for_hot_and_normal_keys(
    spark, cluster_like, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    expected = [(None, 1, 900)] * 900 + [(key, 1, 10) for key in range(90, 100)] * 10
    assert_same_rows(_with_totals(spark), expected)


def test_group_total_avoids_skew_with_duplicate_rows(spark, cluster_like):
    partition_counts_df = (
        _with_totals(spark).groupBy(spark_partition_id()).agg(count("total"))
    )
    assert max(size for _, size in as_tuples(partition_counts_df)) < 300


def test_combine_single_rows_uses_nulls_for_empty_input(spark):
    combined_df = combine_single_rows(
        spark.range(7, 8).toDF("a"), spark.range(0).toDF("b")
    )
    assert as_tuples(combined_df) == [(7, None)]


def test_top_n_per_group_computes_partial_top_n_for_large_n(spark, capsys):
    df = spark.range(30_000).selectExpr("id % 2 AS side", "id % 997 AS value", "id")

    top_n_df = top_n_per_group(df, ["side"], 1001, "value", ties=["id"])

    ranked = [
        sorted(range(side, 30_000, 2), key=lambda n: (-(n % 997), n)) for side in (0, 1)
    ]
    expected = [
        (n % 2, n % 997, n, rank)
        for ids in ranked
        for rank, n in enumerate(ids[:1001], 1)
    ]
    assert_same_rows(top_n_df, expected)
    top_n_df.explain()
    assert re.search(r"Exchange hashpartitioning\(.*_part#", capsys.readouterr().out)
