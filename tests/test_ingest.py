"""Test versioning, paths, parsing and flattening. All files, even corrupt ones, are synthetic."""

import json
from decimal import Decimal

import pytest

from paylens.ingest import flatten
from paylens.ingest.documents import extract_documents, read_tree_documents
from paylens.ingest.documents_sql import EXTRACT_DOCUMENTS
from paylens.sources.warehouse import read_csv_table
from tests.builders import (
    make_transaction_payload,
    make_valid_quarter_files,
    make_delivery,
    file_path,
    metric,
    write_tree,
    write_warehouse,
)
from tests.comparison import as_tuples, assert_same_rows, run_sql

TRANSACTIONS = "aggregated/transaction"
PATH = file_path(TRANSACTIONS)

FILES_BY_REASON = {
    "zero bytes": b"",
    "not UTF-8": b'{"data": {"name": "\xff"}}',
    "not JSON": b'{"data": {"transactionData": [',
    "not a JSON object": b"[{}]",
    "no data in the document": b'{"data": null, "success": false}',
}


def test_documents_match_reference_sql(spark, warehouse):
    def parse_payloads(rows):
        return {
            row[0]: (*row[1:-1], row[-1] and json.loads(row[-1]))
            for row in as_tuples(rows)
        }

    assert parse_payloads(extract_documents(spark, warehouse)) == parse_payloads(
        run_sql(EXTRACT_DOCUMENTS, warehouse)
    )


def test_keeps_latest_version_even_if_corrupt(spark, tmp_path):
    same_hour = make_delivery(PATH, make_transaction_payload(a=(1, 1)), hour=2)
    latest = make_delivery(PATH, b"<html>", hour=2)
    late_arriving = make_delivery(
        PATH, make_transaction_payload(a=(2, 2)), hour=1, delay=500
    )
    source = write_warehouse(
        tmp_path, raw_files=[latest, late_arriving, same_hour, latest]
    )

    documents_df = extract_documents(spark, source).select(
        "delivery_id", "status", "payload"
    )

    assert as_tuples(documents_df) == [(latest.delivery_id, "corrupt", None)]


def test_ignores_paths_not_matching_layout(spark, tmp_path):
    invalid_paths = [
        file_path(TRANSACTIONS, year="latest"),
        file_path(TRANSACTIONS, year="1234567890"),
        file_path(TRANSACTIONS, quarter="notes"),
        file_path(TRANSACTIONS, quarter="-1"),
        file_path(TRANSACTIONS, state="a/extra"),
        file_path("top/insurance"),
        f"{PATH}.bak",
        f"{PATH}\n",
        f"/{PATH}",
    ]
    valid_path = file_path(TRANSACTIONS, "A & b%20c", "999999999", "03")
    files = [make_delivery(path, {"a": 1}) for path in (*invalid_paths, valid_path)]

    documents_df = extract_documents(spark, write_warehouse(tmp_path, raw_files=files))

    assert as_tuples(documents_df.select("state", "year", "quarter")) == [
        ("A & b%20c", 999999999, 3)
    ]


def test_flattens_each_fact_table_from_its_json_path(spark, tmp_path):
    expected = {
        "agg_transaction": ("Others", 4, 100),
        "agg_user": (5, 20),
        "agg_user_device": ("Acme", 5, 1),
        "agg_insurance": (1, 7),
        "map_transaction": ("Oak", 4, 100),
        "map_user": ("Oak", 5, 20),
        "map_insurance": ("Oak", 1, 7),
        "top_transaction_district": ("Oak", 4, 100),
        "top_transaction_pincode": ("012345", 4, 100),
        "top_user_pincode": ("012345", 5),
    }
    documents_df = read_tree_documents(
        spark, write_tree(tmp_path, make_valid_quarter_files())
    )
    for table, row in expected.items():
        assert as_tuples(flatten.flatten(documents_df, table)) == [("a", 2024, 1, *row)]


def test_pincodes_are_parsed_as_strings(spark, tmp_path):
    names = b'"012345"', b"560001", b"5.6E5", b'"5.6E5"', b"null"
    entries = b", ".join([*(b'{"name": %b}' % name for name in names), b"{}"])
    files = [make_delivery(file_path("top/user"), b'{"pincodes": [%b]}' % entries)]

    df = flatten.flatten_top_user_pincodes(
        spark, write_warehouse(tmp_path, raw_files=files)
    )

    assert_same_rows(
        df.select("pincode"),
        [("012345",), ("560001",), ("560000",), ("5.6E5",), (None,), ("",)],
    )


def test_keeps_device_rows_with_invalid_percentage(spark, tmp_path):
    shares = {
        "half": -0.00005,
        "text": "0.25",
        "word": "n/a",
        "large": 10_000,
        "null": None,
    }
    devices = [{"brand": name, "percentage": share} for name, share in shares.items()]
    files = [
        make_delivery(file_path("aggregated/user"), {"usersByDevice": [*devices, {}]})
    ]
    source = write_warehouse(tmp_path, raw_files=files)

    devices_df = flatten.flatten_devices(spark, source)

    assert dict(as_tuples(devices_df.select("brand", "percentage"))) == {
        "half": Decimal("-0.0001"),
        "text": Decimal("0.25"),
        "word": None,
        "large": None,
        "null": None,
        None: 0,
    }
    assert as_tuples(flatten.flatten_users(spark, source)) == [("a", 2024, 1, 0, 0)]


def test_read_csv_table_applies_schema_and_validates_header(spark, tmp_path):
    valid_csv = tmp_path / "right.csv"
    invalid_csv = tmp_path / "wrong.csv"
    valid_csv.write_text(
        "state,year,quarter,policy_count,premium_amount\na,2024,1,3,10.50\n"
    )
    invalid_csv.write_text(
        "state,quarter,year,policy_count,premium_amount\na,1,2024,3,10.50\n"
    )

    df = read_csv_table(spark, str(valid_csv), "agg_insurance")

    assert as_tuples(df) == [("a", 2024, 1, 3, Decimal("10.50"))]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv_table(spark, str(invalid_csv), "agg_insurance").collect()
