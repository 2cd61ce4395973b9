"""Tests for fact table repair: deduplicate, correct state names, then aggregate by key."""

from decimal import Decimal

import pytest

from paylens.cli import main
from paylens.operators import skew
from paylens.plans import repair
from paylens.plans.repair import repaired, find_state_corrections, warehouse_repair
from paylens.quality.constraints import key_uniqueness_check
from paylens.schema import FACTS
from paylens.sources.warehouse import read_table
from tests.builders import make_state_rows, write_warehouse
from tests.comparison import as_tuples, assert_same_rows

DEVICES = FACTS["agg_user_device"]


def _repair_devices(spark, folder, rows):
    state_rows = make_state_rows("oak-&-elm", "twin-a", "twin a")
    device_rows = [(state, 2024, 5, *values) for state, *values in rows]
    source = write_warehouse(folder, dim_state=state_rows, agg_user_device=device_rows)
    devices_df = read_table(spark, source, DEVICES.name)
    return repaired(devices_df, DEVICES, find_state_corrections(spark, source)).drop(
        "year", "quarter"
    )


def test_deduplicates_before_correcting_states_and_aggregating(spark, tmp_path):
    rows = [
        *[("oak-&-elm", "Acme", 1, 0.25)] * 2,
        *[("Oak and Elm", "Acme", 1, 0.25)] * 3,
        ("oak-&-elm-state", "Acme", -5, None),
        ("oak-&-elm", "Acme ", 1, None),
        ("TWIN_A", "Acme", 1, 1),
        (None, None, 1, None),
        (None, None, 2, None),
    ]
    assert_same_rows(
        _repair_devices(spark, tmp_path, rows),
        [
            ("oak-&-elm", "Acme", -3, Decimal("0.5"), 6, 3, 2),
            ("oak-&-elm", "Acme ", 1, None, 1, 1, 0),
            ("TWIN_A", "Acme", 1, 1, 1, 1, 0),
            (None, None, 3, None, 2, 2, 0),
        ],
    )


def test_sum_overflow_raises_instead_of_returning_null(spark, tmp_path):
    with pytest.raises(Exception, match="percentage is too large"):
        _repair_devices(
            spark, tmp_path, [("a", "b", 1, 9000), ("a", "b", 2, 9000)]
        ).collect()


def test_repair_produces_unique_keys_and_is_idempotent(spark, odd, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    (first_dir / "map_user.parquet/year=2030").mkdir(parents=True)
    (first_dir / "map_user.parquet/year=2030/part-0.parquet").write_text(
        "left by a stopped run"
    )

    assert main(["repair", f"--warehouse={odd}", f"--target={first_dir}"]) == 0
    rerun_stats_df = warehouse_repair(spark, str(first_dir), str(second_dir))

    assert key_uniqueness_check(spark, str(first_dir)).filter("NOT passed").isEmpty()
    assert rerun_stats_df.filter(
        "repeats_dropped + rows_corrected + rows_merged > 0"
    ).isEmpty()
    assert_same_rows(
        read_table(spark, second_dir, "map_user"),
        read_table(spark, first_dir, "map_user"),
    )
    corrections_df = spark.read.parquet(str(first_dir / "corrections.parquet"))
    assert as_tuples(corrections_df.select("old_state", "new_state")) == [("S1", "s1")]


def test_repair_shuffles_once_into_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "TASK_ROWS", 2)
    repaired_df = _repair_devices(
        spark, tmp_path, [(f"s{n}", "Acme", n, None) for n in range(22)]
    )

    plan = repaired_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert repaired_df.rdd.getNumPartitions() == 11


def test_state_skewed_only_after_correction_is_fully_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3)
    skewed_rows = [
        (state, "Acme", 1, None) for state in ("oak-&-elm", "Oak and Elm", None, None)
    ] * 2
    assert_same_rows(
        _repair_devices(spark, tmp_path, [*skewed_rows, ("twin-a", "Acme", 5, None)]),
        [
            ("oak-&-elm", "Acme", 2, None, 4, 2, 1),
            (None, "Acme", 1, None, 4, 1, 0),
            ("twin-a", "Acme", 5, None, 1, 1, 0),
        ],
    )
