"""Incremental parsing of JSON that is too large or too deeply nested to decode in one call."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from functools import cache

from paylens.ingest.json_numbers import NUMBER

_WHITESPACE = re.compile(r"[ \t\n\r]*+")
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_SCALAR = rf"{_STRING}|{NUMBER}|true|false|null"
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
# Maximum nesting depth of a label or measure within its entry.
_MAX_RETAINED_DEPTH = 3


class Number(str):
    """A JSON number stored as its source text to preserve precision."""


class Cursor:
    """A read position in a JSON string. Reading invalid JSON raises ``ValueError``."""

    def __init__(self, text: str, offset: int = 0):
        self._text, self.at = text, offset
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        self._decoder = json.JSONDecoder(
            parse_int=Number, parse_float=Number, parse_constant=int
        )

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it."""
        self.at = _WHITESPACE.match(self._text, self.at).end()
        return self._text[self.at : self.at + 1]

    def value(self) -> object:
        """Decode the next value, keeping only its top levels if it exceeds the recursion limit."""
        self.peek()
        try:
            value, self.at = self._decoder.raw_decode(self._text, self.at)
        except RecursionError:
            return self._upper_levels(_MAX_RETAINED_DEPTH)
        return value

    def skip(self) -> None:
        """Validate and skip the next value."""
        if self.peek() in _CLOSING_BRACKETS:
            deque(self.skipped_children(), maxlen=0)
        else:
            self.value()

    def skipped_children(self) -> Iterator[tuple[str | None, int]]:
        """Skip a container, yielding each child's name and the offset of its trailing delimiter.

        Typical children are validated with a regex, which is several times faster than decoding.
        """
        closing = _CLOSING_BRACKETS[self._take("{[")]
        delimiter = self._take(closing) if self.peek() == closing else ","
        match_child = _child_pattern(closing).match
        text = self._text
        while delimiter == ",":
            if match := match_child(text, self.at):
                name = (
                    json.decoder.scanstring(text, match.start(1) + 1)[0]
                    if match[1]
                    else None
                )
                delimiter, self.at = match[2], match.end()
            else:
                name = self._name(closing)
                _ = self.value()
                delimiter = self._take("," + closing)
            yield name, self.at - 1

    def children(self) -> Iterator[str | None]:
        """Yield each child's name (``None`` in an array). The caller must consume each value."""
        closing = _CLOSING_BRACKETS[self._take("{[")]
        if self.peek() == closing:
            self._take(closing)
            return
        while True:
            yield self._name(closing)
            if self._take("," + closing) == closing:
                return

    def descendants(self) -> Iterator[tuple[int, str | None, str]]:
        """Yield the depth, name and first character of the next value and every nested value.

        Open containers are tracked on an explicit stack to support any nesting depth.
        """
        bracket_stack, name = [], None
        while True:
            first_char = self.peek()
            yield len(bracket_stack), name, first_char
            if first_char in _CLOSING_BRACKETS:
                bracket_stack.append(_CLOSING_BRACKETS[self._take(first_char)])
            else:
                self.value()
            if first_char not in _CLOSING_BRACKETS or self.peek() == bracket_stack[-1]:
                while bracket_stack and self._take("," + bracket_stack[-1]) != ",":
                    bracket_stack.pop()
            if not bracket_stack:
                return
            name = self._name(bracket_stack[-1])

    def _upper_levels(self, max_depth: int) -> object:
        first_char = self.peek()
        if first_char not in _CLOSING_BRACKETS:
            return self.value()
        if not max_depth:
            deque(self.descendants(), maxlen=0)
            return []
        children = [
            (name, self._upper_levels(max_depth - 1)) for name in self.children()
        ]
        return dict(children) if first_char == "{" else [child for _, child in children]

    def _name(self, closing: str) -> str | None:
        if closing == "]":
            return None
        self._take('"')
        name, self.at = json.decoder.scanstring(self._text, self.at)
        self._take(":")
        return name

    def _take(self, expected_chars: str) -> str:
        char = self.peek()
        if not char or char not in expected_chars:
            raise ValueError(
                f"Expected one of {expected_chars} at character {self.at}."
            )
        self.at += 1
        return char


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which are valid in JSON but not in UTF-8, with ``?``."""
    return text.encode(errors="replace").decode()


@cache
def _child_pattern(closing: str) -> re.Pattern:
    """Compile a regex for a child: its name (objects only), a shallow value and the next delimiter."""
    ws, value = _WHITESPACE.pattern, _SCALAR
    for _ in range(_MAX_RETAINED_DEPTH):
        members = rf"\{{{ws}(?:{_STRING}{ws}:{ws}(?>{value}){ws}(?:,{ws}(?!\}})|(?=\}})))*+\}}"
        elements = rf"\[{ws}(?:(?>{value}){ws}(?:,{ws}(?!\])|(?=\])))*+\]"
        value = f"{members}|{elements}|{_SCALAR}"
    name = f"({_STRING}){ws}:{ws}" if closing == "}" else "()"
    return re.compile(rf"{ws}{name}(?>{value}){ws}([,\{closing}])")
