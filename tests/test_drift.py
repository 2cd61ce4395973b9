"""Test schema drift detection against a plain recursive count, using synthetic documents."""

import json
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from paylens.cli import main
from paylens.ingest import documents, drift
from paylens.ingest.drift import LEVELS, payload_schema_drift
from paylens.operators import skew
from paylens.runtime import pin
from tests.builders import START, make_delivery, file_path, write_warehouse
from tests.comparison import assert_same_rows

PATH = file_path("map/user/hover")
TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def _random_json_value(rng: Random, depth: int) -> object:
    children = [
        _random_json_value(rng, depth - 1)
        for _ in range(rng.randrange(4) if depth else 0)
    ]
    names = rng.sample(
        ["hoverData", "a", "a.a", "a[]", "", "É\n", "data"], len(children)
    )
    leaf = rng.choice([None, True, False, 7, -1.5, 1e22, "7", ""])
    return rng.choice([leaf, *[children, dict(zip(names, children))] * 2])


def _walk_json_types(value: object, path: str = "$"):
    if isinstance(value, dict):
        children = [
            (".*" if path == "$.hoverData" else f".{name}", value[name])
            for name in value
        ]
    else:
        children = [("[]", child) for child in value] if isinstance(value, list) else []
    for segment, child in children:
        yield path + segment, TYPES.get(type(child), "number")
        yield from _walk_json_types(child, path + segment)


@pytest.mark.parametrize("large_file_bytes", [-1, documents.LARGE_FILE_BYTES])
def test_counts_values_at_any_depth_and_file_size(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(documents, "LARGE_FILE_BYTES", large_file_bytes)
    rng = Random(0)
    payloads = [{"hoverData": _random_json_value(rng, LEVELS + 3)} for _ in range(60)]
    files = [make_delivery(PATH, payload) for payload in payloads]
    source = write_warehouse(tmp_path, raw_files=[*files, *files[:9], *files[:3]])

    drift_df = payload_schema_drift(spark, source).drop(
        "section", "first_seen", "last_seen"
    )

    counters = [Counter(_walk_json_types(payload)) for payload in payloads]
    totals = sum(counters, Counter()).items()
    assert_same_rows(
        drift_df, [(*key, n, sum(key in c for c in counters)) for key, n in totals]
    )


def test_first_and_last_seen_reveal_renamed_field(spark, tmp_path):
    files = [
        make_delivery(PATH, {"appOpens": 1}, hour=0, delay=900),
        make_delivery(PATH, json.dumps({"appOpens": 2}).encode(), hour=1),
        make_delivery(PATH, {"app_opens": "3"}, hour=2),
        make_delivery(PATH, b'{"data": {"cut short": 1}', hour=3),
        make_delivery(f"{PATH}.bak", {"stray": 1}),
    ]
    log_path = f"{write_warehouse(tmp_path, raw_files=files)}/raw_files.parquet"

    assert (
        main(["drift", f"--deliveries={log_path}", f"--target={tmp_path}/shapes"]) == 0
    )

    timestamps = [START + timedelta(hours=hour) for hour in range(3)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shapes").drop("section"),
        [
            ("$.appOpens", "number", 2, 2, timestamps[0], timestamps[1]),
            ("$.app_opens", "string", 1, 1, timestamps[2], timestamps[2]),
        ],
    )


def test_rows_per_partition_are_bounded(spark, tmp_path, monkeypatch):
    def pin_and_record_sizes(counts_df):
        pinned_df = pin(counts_df)
        sizes_df = (
            pinned_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(row["count"] for row in sizes_df.collect())
        return pinned_df

    partition_sizes = []
    monkeypatch.setattr(drift, "pin", pin_and_record_sizes)
    monkeypatch.setattr(drift, "TASK_BYTES", 10 << 10)
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 5)
    files = [make_delivery(PATH, {"appOpens": i}) for i in range(200)]
    source = write_warehouse(tmp_path, raw_files=[*files, *files[:1] * 9, files[1]])

    drift_df = payload_schema_drift(spark, source).drop(
        "section", "first_seen", "last_seen"
    )

    assert_same_rows(drift_df, [("$.appOpens", "number", 200, 200)])
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 30
