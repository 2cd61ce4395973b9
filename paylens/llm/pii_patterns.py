"""Rule-based PII detection using regex patterns and validators, with no model required."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paylens.llm.span_model import Span


class _PiiPattern(NamedTuple):
    """A pattern matching ``lead`` then ``rest``. If a lead fails, so would any suffix of it."""

    lead: str
    rest: str
    is_valid: Callable[[str], bool]


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_valid_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_valid_card(match: str) -> bool:
    reversed_digits = _extract_digits(match)[::-1]
    if not 13 <= len(reversed_digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in reversed_digits[1::2])
    return (sum(map(int, reversed_digits[::2])) + sum(doubled)) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


PII_PATTERNS = {
    "email": _PiiPattern(
        r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": _PiiPattern(r"[0-9]+", r"(?:\.[0-9]+){3}", _is_valid_ip),
    "card": _PiiPattern(r"[0-9]", r"(?:[ -]?[0-9])+", _is_valid_card),
    "phone": _PiiPattern(r"\+[0-9]", r"[ ().0-9-]+[0-9]", _is_valid_phone),
}


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the valid matches in each text, ordered by kind and then by start offset.

    Matches of one kind are leftmost and non-overlapping, and invalid matches are never rescanned.
    ``lead`` is consumed even when ``rest`` fails, which keeps matching linear on very long words.
    """
    spans = [[] for _ in range(len(texts))]
    for kind, (lead, rest, is_valid) in PII_PATTERNS.items():
        pattern = re.compile(f"{lead}({rest})?")
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, lead + rest)
        ).tolist():
            matches = pattern.finditer(texts[row].as_py())
            spans[row] += [
                Span(kind, *m.span()) for m in matches if m[1] and is_valid(m[0])
            ]
    return spans
