"""Locate quotes, brackets and commas in a byte range of a JSON file without parsing it.

Syntax is not validated here. Results for a corrupt file are meaningless; the parser rejects it later.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Nesting depths of entry containers: in an unwrapped payload, and in one wrapped in ``data``.
ENTRY_LEVELS = (2, 3)

_BYTES = np.arange(256)
_IS_DELIMITER = np.isin(_BYTES, list(b'"[]{},'))
_DEPTH_DELTA = np.isin(_BYTES, list(b"[{")).astype(np.int8) - np.isin(
    _BYTES, list(b"]}")
)
_LOOKBACK_BYTES = 1024
_MEMBER_NAME = re.compile(rb'[^\\]("(?:\w|\\u[0-9a-fA-F]{4})+")\s*:\s*\Z')


def count_quotes_and_depth(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, int, int]:
    """Return a range's quote count and its net depth changes when starting outside and inside a string."""
    _, delimiters = _find_delimiters(file, start, end)
    is_quote = delimiters == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    depth_deltas = _DEPTH_DELTA[delimiters]
    return (
        int(is_quote.sum()),
        int(depth_deltas[~quote_parity].sum()),
        int(depth_deltas[quote_parity].sum()),
    )


def find_split_candidates(
    file: pa.NativeFile, start: int, end: int, starts_in_string: bool, start_depth: int
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield the offset, depth, character and member name of delimiters that determine split points.

    For each depth in ``ENTRY_LEVELS`` these are the range's first comma, and the last opening bracket
    before each such comma and before the end of the range. The end of the document has depth 0.
    """
    offsets, delimiters = _find_delimiters(file, start, end)
    is_quote = delimiters == ord('"')
    is_structural = ~is_quote & (
        np.logical_xor.accumulate(is_quote) == starts_in_string
    )
    offsets = offsets[is_structural]
    delimiters = delimiters[is_structural]
    depth_deltas = _DEPTH_DELTA[delimiters]
    depths = np.maximum(start_depth + np.cumsum(depth_deltas), 0)

    def find_at_depth(depth: int, delta: int) -> np.ndarray:
        return np.flatnonzero((depths == depth) & (depth_deltas == delta))

    comma_indices = [
        index for depth in ENTRY_LEVELS for index in find_at_depth(depth, 0)[:1]
    ]
    candidates = {*comma_indices, *np.flatnonzero(depths == 0)[:1]}
    for opening_indices in (find_at_depth(depth, 1) for depth in ENTRY_LEVELS):
        for limit in (*comma_indices, len(delimiters)):
            candidates.update(opening_indices[opening_indices < limit][-1:])
    for index in sorted(candidates):
        offset = int(offsets[index])
        name = (
            _find_preceding_member_name(file, offset)
            if depth_deltas[index] == 1
            else None
        )
        yield offset, int(depths[index]), chr(delimiters[index]), name


def _find_delimiters(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of brackets, commas and unescaped quotes."""
    start -= _count_preceding_backslashes(file, start) % 2
    masked = (
        file.read_at(end - start, start).replace(b"\\\\", b"__").replace(b'\\"', b"__")
    )
    data = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(_IS_DELIMITER[data])
    return start + offsets, data[offsets]


def _count_preceding_backslashes(file: pa.NativeFile, offset: int) -> int:
    count = 0
    while (preceding := _read_preceding_bytes(file, offset - count)).endswith(b"\\"):
        count += len(preceding) - len(preceding.rstrip(b"\\"))
    return count


def _find_preceding_member_name(file: pa.NativeFile, offset: int) -> str | None:
    """Return the member name for the value at ``offset``, if it is one word within the lookback window."""
    match = _MEMBER_NAME.search(_read_preceding_bytes(file, offset))
    return match and json.loads(match[1])


def _read_preceding_bytes(file: pa.NativeFile, offset: int) -> bytes:
    size = min(offset, _LOOKBACK_BYTES)
    return file.read_at(size, offset - size)
