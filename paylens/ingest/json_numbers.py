"""Spark SQL expressions over JSON strings that prevent precision loss in the JVM's JSON parser.

A variant stores a number with an exponent, or with over 38 digits, as a double. A double preserves
only fifteen digits and a short exponent, so numbers beyond that must be handled before parsing.
"""

from __future__ import annotations

INEXACT = r"-?(?:[0-9.]{39}|[0-9.]{16,}+[eE]|[0-9.]++[eE][+-]?[0-9]{3})"
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_STRING = r'"(?:(?>[^"\\]+)|\\.)*+"'
_SAFE_TOKEN = rf'(?>[^"0-9-]+)|{_STRING}|(?!{INEXACT})[0-9-][0-9.eE+-]*+'
_NEXT_INEXACT_NUMBER = rf"r'\G((?:{_SAFE_TOKEN})*+)({NUMBER})(?=\s*+[,\]}}])'"
# Fast path: most files have no exponents or long digit sequences, which is much cheaper to check.
_ONLY_SHORT_NUMBERS = r"r'\A(?:(?>\D*)\d{1,18}+(?![0-9eE]))*+(?>\D*)\z'"


def has_inexact_number(json_expr: str) -> str:
    """Build a SQL predicate for whether ``json_expr`` contains a number that a variant would round."""
    return f"({json_expr} NOT RLIKE {_ONLY_SHORT_NUMBERS} AND {json_expr} RLIKE {_NEXT_INEXACT_NUMBER})"


def replace_inexact_numbers(json_expr: str, template: str) -> str:
    """Build SQL that replaces each inexact number with ``template``, where ``{}`` is the number."""
    replaced = f"regexp_replace({json_expr}, {_NEXT_INEXACT_NUMBER}, '$1 {template.format('$2')}')"
    return f"IF({json_expr} RLIKE {_ONLY_SHORT_NUMBERS}, {json_expr}, {replaced})"
