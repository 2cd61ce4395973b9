"""Test byte-range reads against whole-file reads, using synthetic files."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from paylens.ingest import byte_ranges
from paylens.ingest.documents import STATES_FOLDER, read_tree_documents, with_path_keys
from paylens.ingest.feeds import get_section_feeds
from paylens.ingest.flatten import flatten
from paylens.operators.totals import union_by_name
from paylens.runtime import pin
from paylens.sources.file_tree import list_tree, open_tree
from tests.builders import encode_payload, districts, file_path, write_tree
from tests.comparison import assert_same_rows

PAYMENTS = "map/transaction/hover"
USERS = "map/user/hover"
# Strings that resemble JSON syntax, end in escapes or contain multibyte characters.
EDGE_CASE_STRINGS = [
    "oak",
    "é🙂",
    '],"data":{',
    "\\",
    '\\\\"',
    '"hoverData": {',
    "a,b",
    "\\" * 40,
    "",
]


def random_document(rng: random.Random, section: str) -> bytes:
    """Generate JSON with duplicate and misplaced keys at any depth, sometimes corrupting a byte."""

    def join_in_brackets(brackets, parts):
        padding = rng.choice(["", "", " ", "\r\n\t"])
        return f"{brackets[0]}{padding}{f'{padding},{padding}'.join(parts)}{padding}{brackets[1]}"

    def make_string():
        return json.dumps(
            rng.choice(EDGE_CASE_STRINGS), ensure_ascii=rng.random() < 0.5
        )

    def make_entry():
        measures = f'{{"count": {rng.randint(-1, 99)}, "amount": {rng.randint(0, 99)}}}'
        members = [
            f'"{name}": {make_string()}' for name in ("name", "entityName", "brand")
        ]
        members += [f'"{name}": {rng.randint(0, 99)}' for name in ("count", "appOpens")]
        metric = measures if section.startswith("top") else f"[{measures}]"
        return join_in_brackets("{}", [*rng.sample(members, 4), f'"metric": {metric}'])

    def make_container(feed):
        shape = (
            feed.shape
            if rng.random() < 0.9
            else rng.choice(["list", "members", "object"])
        )
        entries = [make_entry() for _ in range(rng.randint(0, 6))]
        if shape == "members":
            return join_in_brackets(
                "{}", [f"{make_string()}: {entry}" for entry in entries]
            )
        return join_in_brackets("[]", entries) if shape == "list" else make_entry()

    def make_member(depth):
        if depth < 2 and rng.random() < 0.4 - 0.25 * depth:
            name = rng.choice(["data", "data", "d\\u0061ta", "other", 'x\\"data'])
            return f'"{name}" : {make_payload(depth + 1) if rng.random() < 0.9 else "null"}'
        feed = rng.choice(get_section_feeds(section))
        return f'"{feed.member}":{make_container(feed)}'

    def make_payload(depth):
        return join_in_brackets(
            "{}", [make_member(depth) for _ in range(rng.randint(0, 3))]
        )

    content = (make_payload(0) + rng.choice(["", "", "", make_payload(0)])).encode()
    if rng.random() < 0.3:
        offset = rng.randrange(len(content))
        bad_byte = rng.choice(b'[]{},"\\\xff ')
        content = (
            content[:offset] + bytes([bad_byte]) + content[offset + rng.randint(0, 1) :]
        )
    return content


def list_section_files(spark, root, section=PAYMENTS):
    tree = open_tree(spark, root)
    return (
        pin(with_path_keys(list_tree(spark, tree, [f"{section}/{STATES_FOLDER}"]))),
        tree,
    )


def test_syntax_error_at_split_boundary_marks_whole_file_corrupt(spark, tmp_path):
    bad_arrays = [
        "[,1]",
        "[1,]",
        "[1,,2]",
        "[1, ,2]",
        "[1,2",
        "[1,2}",
        "[1,2 3]",
        '[1,"a,2]',
    ]
    contents = {text: f'{{"hoverDataList": {text}}}' for text in bad_arrays}
    files = {
        file_path(PAYMENTS, state): content.encode()
        for state, content in contents.items()
    }

    docs_df = pin(
        read_tree_documents(spark, write_tree(tmp_path, files), range_bytes=1)
    )

    assert_same_rows(
        docs_df.select("state", "reason"), [(text, "not JSON") for text in bad_arrays]
    )
    assert flatten(docs_df, "map_transaction").isEmpty()


@pytest.mark.parametrize("section", [PAYMENTS, USERS])
def test_segment_size_is_roughly_bounded_by_range_size(spark, tmp_path, section):
    payload = districts(**{f"d{i}": (1, 1) for i in range(2000)})
    if section == USERS:
        payload = {"hoverData": {f"d{i}": {"appOpens": 1, "a": 2} for i in range(5000)}}
    contents = {
        "wrapped": encode_payload(payload),
        "bare": json.dumps(payload).encode(),
    }
    root = write_tree(
        tmp_path, {file_path(section, state): c for state, c in contents.items()}
    )
    files_df, tree = list_section_files(spark, root, section)

    splits_df = byte_ranges._cuts(
        byte_ranges._split_byte_ranges(files_df, tree, 4096), tree
    )
    sizes = [
        row.end - row.start
        for row in byte_ranges._build_segments(files_df, splits_df).collect()
    ]

    assert max(sizes) < 4096 + 300
    assert sum(sizes) + len(sizes) - len(contents) == sum(map(len, contents.values()))


def test_file_modified_or_deleted_after_listing_is_marked_corrupt(spark, tmp_path):
    payload = districts(**{f"d{i}": (1, 1) for i in range(20)})
    paths = [file_path(PAYMENTS, state) for state in ("changed", "gone", "same")]
    files_df, tree = list_section_files(
        spark, write_tree(tmp_path, dict.fromkeys(paths, payload))
    )
    Path(tmp_path, paths[0]).write_bytes(
        encode_payload(districts(oak=(2, 2), elm=(3, 3)))
    )
    Path(tmp_path, paths[1]).unlink()

    docs_df = byte_ranges.parse_by_ranges(files_df, tree, 500, 10)

    outcomes_df = docs_df.groupBy("path", "reason").agg(F.sum(size("entries")))
    reasons = ["changed while it was read", "listed but missing", None]
    assert_same_rows(outcomes_df, list(zip(paths, reasons, [0, 0, 20])))
