"""Test files that exceed VARIANT limits. All files, even corrupt ones, are synthetic."""

import json
import tracemalloc
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from paylens.ingest import documents as parsing
from paylens.ingest.documents import SECTIONS, extract_documents, read_documents
from paylens.ingest.feeds import FEEDS
from paylens.ingest.flatten import (
    flatten,
    flatten_district_transactions,
    get_rejected_entries,
)
from paylens.ingest.json_cursor import Cursor
from paylens.ingest.large_files import index_file, iter_chunks
from paylens.operators.totals import union_by_name
from paylens.runtime import pin
from paylens.streaming.facts import stream_file_ingest
from paylens.streaming.monitors import stream_delivery_health
from tests.builders import (
    make_deliveries,
    make_delivery,
    districts,
    file_path,
    write_tree,
    write_warehouse,
)
from tests.comparison import as_tuples, assert_same_rows

DISTRICTS = "map/transaction/hover"


def make_edge_case_files() -> dict[str, bytes]:
    """Build files for each section with every JSON type in place of lists, labels and measures."""
    values = (
        b'7, "text", null, true, [], 5.6E5, 12.50, 0, -3, "\\ud800", {"a": null}'.split(
            b", "
        )
    )
    names = b"name entityName brand count percentage registeredUsers metric".split()
    entries = [
        *values,
        *(b'{"%b": %b}' % (name, value) for name in names for value in values),
    ]
    shapes = [
        b"7",
        b'{"a": [1], "b": {"appOpens": 1e400}}',
        b"[%b]" % b", ".join(entries),
    ]
    keys = b"transactionData aggregated usersByDevice hoverDataList hoverData districts pincodes"
    members = [[b'"%b": %b' % (key, shape) for key in keys.split()] for shape in shapes]
    contents = [b"{%b}" % b",".join(fields) for fields in members]
    contents += [b'{"a": NaN}', b'{"a": 1,}', b'{"a": 1} x', b' {"data": {"data": 1}}']
    return {
        file_path(s, "x", 2000, n): body
        for s in SECTIONS
        for n, body in enumerate(contents)
    }


def test_fallback_parser_is_skipped_when_jvm_parsing_succeeds(spark, sample):
    valid_df = read_documents(spark, sample).filter("status = 'ok'")
    assert (
        valid_df.count() > 0
        and valid_df.filter("payload IS NULL OR entries IS NOT NULL").isEmpty()
    )


def test_oversized_valid_files_are_not_marked_corrupt(spark, tmp_path):
    entry = districts(oak=(1, 10))["hoverDataList"][0]
    prefix = b'{"hoverDataList": [%b], ' % json.dumps(entry).encode()
    payloads = {
        "beyond a variant": {
            "hoverDataList": [{**entry, "note": "x" * 1_000_000}] * 140
        },
        "long text": {"hoverDataList": [entry], "note": "x" * 21_000_000},
        "long name": {"hoverDataList": [{**entry, "n" * 60_000: 1}]},
        "long number": prefix + b'"n": %b}' % (b"7" * 5000),
        "deep": prefix + b'"n": %b}' % (b"[" * 1500 + b"]" * 1500),
        "repeated name": prefix + b'"n": 1, "n": 2}',
    }
    files = {
        file_path(DISTRICTS, state): payload for state, payload in payloads.items()
    }
    source = write_warehouse(tmp_path / "log", raw_files=make_deliveries(files))
    tree_df = parsing.read_tree_documents(spark, write_tree(tmp_path / "tree", files))

    expected = [(state, "Oak", 140 if "variant" in state else 1) for state in payloads]
    batch_dfs = flatten_district_transactions(spark, source), flatten(
        tree_df, "map_transaction"
    )
    for df in (*batch_dfs, stream_file_ingest(spark, source)):
        assert_same_rows(df.groupBy("state", "district").sum("txn_count"), expected)
    assert as_tuples(stream_delivery_health(spark, source).select("files_ok")) == [(6,)]


def test_keeps_row_with_very_long_district_name(spark, tmp_path):
    payload = {"hoverData": {"n" * 60_000: {"appOpens": 3}}}
    source = write_warehouse(
        tmp_path, raw_files=[make_delivery(file_path("map/user/hover"), payload)]
    )
    df = flatten(read_documents(spark, source), "map_user")
    assert as_tuples(df) == [("a", 2024, 1, ("n" * 60_000).title(), 0, 3)]
    assert json.loads(extract_documents(spark, source).first().payload) == payload


def test_payload_preserves_numbers_outside_double_range(spark, tmp_path):
    payload = '{"é🙂": 1e400}'
    files = [
        make_delivery(file_path(DISTRICTS), f'{{"🙂": 0, "data": {payload}}}'.encode())
    ]
    source = write_warehouse(tmp_path, raw_files=files)
    assert extract_documents(spark, source).first().payload == payload


@pytest.mark.usefixtures("cluster_like")
def test_large_file_is_flattened_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parsing, "LARGE_FILE_BYTES", 10_000)
    monkeypatch.setattr(parsing, "PIECE_ENTRIES", 10)
    payload = districts(**{f"d{i}": (1, 1) for i in range(1000)})
    source = write_warehouse(
        tmp_path, raw_files=[make_delivery(file_path(DISTRICTS), payload)]
    )

    partition_counts_df = (
        flatten_district_transactions(spark, source)
        .groupBy(spark_partition_id())
        .count()
    )

    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(sizes) == 1000 and max(sizes) < 300


def _entries_in_small_and_large_files(spark, directory, entries: dict[str, str]):
    """Load each synthetic entry from a small file and one padded past the large-file threshold."""
    files = {}
    for quarter, padding in enumerate([0, parsing.LARGE_FILE_BYTES]):
        for state, entry in entries.items():
            content = f'{{"hoverDataList": [{entry}]{" " * padding}}}'
            files[file_path(DISTRICTS, state, quarter=quarter)] = content.encode()
    return pin(
        read_documents(
            spark, write_warehouse(directory, raw_files=make_deliveries(files))
        )
    )


def test_numbers_are_parsed_exactly_at_any_file_size(spark, tmp_path):
    expected_by_literals = {
        ("6.9999999999999999999e0", "0"): (6, 0),
        ("9007199254740993e0", "0"): (9007199254740993, 0),
        ("282879384806159e3", "1.005E0"): (282879384806159000, Decimal("1.01")),
        ("0", "1.23456789012345678e15"): (0, Decimal("1234567890123456.78")),
        (f"0.{'9' * 40}", "4.999999999999e-3"): (0, 0),
        ("0", "-1e-400"): "negative",
        ("1e400", "0"): "too_large",
    }
    format_entry = '{{"metric": [{{"count": {}, "amount":{}}}]}}'.format
    entries = {
        " ".join(literals): format_entry(*literals) for literals in expected_by_literals
    }

    documents_df = _entries_in_small_and_large_files(spark, tmp_path, entries)

    assert documents_df.filter("payload IS NOT NULL").count() == len(entries)
    outcomes = [*zip(entries, expected_by_literals.values())] * 2
    assert_same_rows(
        flatten(documents_df, "map_transaction").select(
            "state", "txn_count", "txn_amount"
        ),
        [
            (state, *outcome)
            for state, outcome in outcomes
            if isinstance(outcome, tuple)
        ],
    )
    assert_same_rows(
        get_rejected_entries(documents_df, "map_transaction").select("reason"),
        [("negative",), ("too_large",)] * 2,
    )


@st.composite
def nearly_json(draw) -> str:
    """Generate a JSON string with at most one character inserted, deleted or replaced."""
    leaves = st.sampled_from([0, -1.5e30, None, True, '\\"é\n'])
    keys = st.sampled_from(["", "a"])
    values = st.recursive(
        leaves,
        lambda child: st.lists(child, max_size=2) | st.dictionaries(keys, child),
        max_leaves=9,
    )
    text = json.dumps([draw(values)], indent=draw(st.sampled_from([None, 1])))
    pos = draw(st.integers(0, len(text)))
    num_deleted = draw(st.integers(0, 1))
    return (
        text[:pos]
        + draw(st.sampled_from(["", *'[]{},:"\\0e.\t']))
        + text[pos + num_deleted :]
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(nearly_json())
def test_cursor_traversal_and_skip_match_decoder(text):
    def get_end_offset(read_fn):
        cursor = Cursor(text)
        try:
            read_fn(cursor)
        except ValueError:
            return None
        return cursor.at

    assert get_end_offset(lambda cursor: list(cursor.descendants())) == get_end_offset(
        Cursor.value
    )
    assert get_end_offset(Cursor.skip) == get_end_offset(Cursor.value)


def test_chunking_peak_memory_is_well_below_file_size():
    entry = districts(oak=(1, 10))["hoverDataList"][0]
    text = json.dumps(
        {"data": {"hoverDataList": [entry] * 20_000, "unused": [entry] * 20_000}}
    )

    tracemalloc.start()
    num_chunks = sum(
        1 for _ in iter_chunks(text, index_file(text, [FEEDS["map_transaction"]]), 100)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert num_chunks == 200 and peak_bytes < len(text) / 3


@pytest.mark.parametrize("large_file_bytes", [-1, 1000])
def test_duplicate_json_keys_keep_last_value(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(parsing, "LARGE_FILE_BYTES", large_file_bytes)
    monkeypatch.setattr(parsing, "PIECE_ENTRIES", 1)
    usage = r'{"é": {"appOpens": 1}, "b": {"appOpens": 2}, "\u00e9": {"appOpens": 3}}'
    content = f'{{"hoverData": {{"c": {{}}}}, "hoverData": {usage}}}'.encode()
    source = write_warehouse(
        tmp_path, raw_files=[make_delivery(file_path("map/user/hover"), content)]
    )

    df = flatten(read_documents(spark, source), "map_user")

    assert_same_rows(df.select("district", "app_opens"), [("É", 3), ("B", 2)])
