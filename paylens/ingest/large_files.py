"""Chunked parsing for the few files that do not fit in a single variant.

Spark's JSON parser reads a whole file in one task, and rejects deep nesting and very long strings and
names. For such a file, ``index_file`` only validates the syntax and records each entry's offset
range. The ranges are distributed in chunks to other tasks, which call ``parse_chunk``, so no task
ever materialises all the entries of a file.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from functools import cache
from typing import NamedTuple

import numpy as np

from paylens.ingest.feeds import Feed
from paylens.ingest.json_cursor import Cursor, Number, replace_lone_surrogates
from paylens.ingest.json_numbers import INEXACT

BRACKETS = {"list": "[]", "members": "{}", "object": "[]"}
# Spark SQL return type of ``parse_chunk``.
ENTRIES_TYPE = (
    "array<struct<fact: string, label: string, is_text: boolean, texts: array<string>>>"
)

_MISSING = object()
# Numeric labels beyond this magnitude keep their exponent instead of expanding to fixed-point.
_MAX_NUMERIC_LABEL = 1e38


class PayloadIndex(NamedTuple):
    """A file's status, its payload range, and the start and end offsets of each feed's entries.

    Also records the start offsets of the ``data`` value and each feed's container, if present.
    """

    status: str
    reason: str | None = None
    start: int = 0
    end: int = 0
    ranges: Mapping[Feed, np.ndarray] = {}
    containers_at: Mapping[Feed, int] = {}
    data_at: int = -1


def index_file(text: str, feeds: Sequence[Feed] = ()) -> PayloadIndex:
    """Validate a file and locate its payload and the entries of ``feeds``."""
    cursor = Cursor(text)
    try:
        is_object = cursor.peek() == "{"
        index = _index_payload(cursor, text, feeds, may_wrap=True)
    except ValueError:
        return PayloadIndex("corrupt", "not JSON")
    return index if is_object else PayloadIndex("corrupt", "not a JSON object")


def iter_chunks(text: str, index: PayloadIndex, size: int) -> Iterator[tuple[str, str]]:
    """Yield the fact table name and JSON text of each chunk of up to ``size`` entries."""
    for feed, ranges in index.ranges.items():
        opening, closing = BRACKETS[feed.shape]
        for chunk_start in range(0, max(len(ranges), 1), size):
            entries = (
                text[start:end]
                for start, end in ranges[chunk_start : chunk_start + size].tolist()
            )
            yield feed.table, f"{opening}{','.join(entries)}{closing}"


def parse_chunk(text: str, feed: Feed) -> list[tuple]:
    """Parse each entry in a chunk into its fact table, label, string-label flag and measures."""
    cursor = Cursor(text)
    entries = [_parse_entry(feed, cursor.value(), name) for name in cursor.children()]
    return (
        [_parse_entry(feed, _MISSING)]
        if feed.shape == "object" and not entries
        else entries
    )


def _index_payload(
    cursor: Cursor, text: str, feeds: Sequence[Feed], may_wrap: bool
) -> PayloadIndex:
    empty_index = PayloadIndex("empty", "no data in the document")
    if cursor.peek() != "{":
        cursor.skip()
        return empty_index
    feed_by_member = {feed.member: feed for feed in feeds}
    ranges = dict.fromkeys(feeds, np.empty((0, 2), np.int64))
    start = cursor.at
    name = None
    wrapped_index = None
    container_offsets = {}
    for name in cursor.children():
        if may_wrap and name == "data":
            data_offset = cursor.at
            wrapped_index = _index_payload(
                cursor, text, feeds, may_wrap=False
            )._replace(data_at=data_offset)
        elif name in feed_by_member:
            container_offsets[feed_by_member[name]] = cursor.at
            ranges[feed_by_member[name]] = _find_entry_ranges(
                cursor, text, feed_by_member[name].shape
            )
        else:
            cursor.skip()
    index = (
        empty_index
        if name is None
        else PayloadIndex("ok", None, start, cursor.at, ranges, container_offsets)
    )
    return wrapped_index or index


def _find_entry_ranges(cursor: Cursor, text: str, shape: str) -> np.ndarray:
    """Return each entry's range, including its member name. For duplicate names, keep the last."""
    first_char, start = cursor.peek(), cursor.at
    if shape == "object" or first_char != BRACKETS[shape][0]:
        cursor.skip()
        return np.array([[start, cursor.at]] if shape == "object" else [])
    boundaries = array("q", [start])
    name_hashes = array("q")
    for name, end in cursor.skipped_children():
        boundaries.append(end)
        name_hashes.append(hash(name))
    ranges = np.column_stack(
        [np.asarray(boundaries)[:-1] + 1, np.asarray(boundaries)[1:]]
    )
    if shape == "list":
        return ranges
    _, inverse_indices, counts = np.unique(
        name_hashes, return_inverse=True, return_counts=True
    )
    keep_mask = counts[inverse_indices] == 1
    last_index_by_name = {
        Cursor(text, ranges[i, 0]).value(): i for i in np.flatnonzero(~keep_mask)
    }
    keep_mask[list(last_index_by_name.values())] = True
    return ranges[keep_mask]


def _parse_entry(feed: Feed, entry: object, name: str | None = None) -> tuple:
    label = _resolve_json_path(entry, feed.label) if feed.label else name
    raw_values = [
        _as_text(_resolve_json_path(entry, path), "0") for path in feed.values
    ]
    # Treat inexact numeric labels as strings, consistent with the variant parsing path.
    if isinstance(label, Number) and re.match(INEXACT, label):
        label = str(label)
    is_text = type(label) is str
    if (
        isinstance(label, Number)
        and 1 / _MAX_NUMERIC_LABEL < abs(float(label)) < _MAX_NUMERIC_LABEL
    ):
        label = re.sub(r"\.0*$|(\.\d*?)0+$", r"\1", format(Decimal(label), "f"))
    return feed.table, _as_text(label, feed.missing_label), is_text, raw_values


def _resolve_json_path(value: object, path: str) -> object:
    for segment in _parse_json_path(path):
        if isinstance(value, dict):
            value = value.get(segment, _MISSING)
        elif isinstance(value, list) and segment in range(len(value)):
            value = value[segment]
        else:
            return _MISSING
    return value


@cache
def _parse_json_path(path: str) -> list[str | int]:
    return [
        int(segment) if segment.isdigit() else segment
        for segment in re.findall(r"\w+", path)
    ]


def _as_text(value: object, default: str | None) -> str | None:
    if value is _MISSING:
        return default
    if value is None:
        return None
    if isinstance(value, str):
        return replace_lone_surrogates(value)
    try:
        return replace_lone_surrogates(
            json.dumps(value, ensure_ascii=False, separators=",:", sort_keys=True)
        )
    except RecursionError:
        return "[]"
