"""Lenient number parsing. Both public functions take a string expression and return Spark SQL."""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_NEGATIVE_PREFIX = r"-[0.]*+[1-9]"
_ANY_NUMBER = rf"r'\A\s*+{_NUMBER}\s*+\z'"
_NON_NEGATIVE_NUMBER = rf"r'\A\s*+(?!{_NEGATIVE_PREFIX}){_NUMBER}\s*+\z'"
# Common formats that can be cast directly without losing precision.
_SHORT_INTEGER = r"r'\A[0-9]{1,18}+\z'"
_SHORT_DECIMAL = r"r'\A[0-9]{1,18}+(\.[0-9]{1,18}+)?\z'"
# Exceeds the maximum precision of every supported type.
_OVERFLOW_DIGITS = 40


def parse_number(text: str, data_type: str, signed: bool = False) -> str:
    """Build SQL to parse ``text`` as a ``bigint`` (truncated) or decimal (ties away from zero).

    The result is null if the input is not numeric, overflows the type, or is negative when ``signed``
    is false. The mantissa and exponent may have any number of digits.
    """
    if data_type == "bigint":
        fast_path_pattern = _SHORT_INTEGER
        truncated = _truncate_digits(text, 0)
    else:
        # Keep one digit beyond the type's scale so the cast rounds correctly.
        places = int(data_type.rstrip(")").rpartition(",")[2]) + 1
        fast_path_pattern = _SHORT_DECIMAL
        truncated = f"{_truncate_digits(text, places)} || 'e-{places}'"
    return f"""try_cast(CASE WHEN {text} RLIKE {fast_path_pattern} THEN {text}
                             WHEN {text} RLIKE {_ANY_NUMBER if signed else _NON_NEGATIVE_NUMBER} THEN {truncated}
                        END AS {data_type})"""


def number_rejection_reason(text: str) -> str:
    """Build SQL for the reason ``parse_number`` yields null for ``text``."""
    return f"""CASE WHEN {text} IS NULL THEN 'null'
                    WHEN {text} NOT RLIKE {_ANY_NUMBER} THEN 'not_numeric'
                    WHEN {text} NOT RLIKE {_NON_NEGATIVE_NUMBER} THEN 'negative'
                    ELSE 'too_large' END"""


def _truncate_digits(text: str, places: int) -> str:
    """Build SQL for the sign and digits up to ``places`` decimals, with no decimal point or exponent."""

    def extract_group(pattern: str) -> str:
        return f"regexp_extract({text}, r'{pattern}', 1)"

    digits = f"trim(LEADING '0' FROM replace({extract_group('([0-9.]+)')}, '.'))"
    exponent = f"coalesce(try_cast({extract_group('[eE]([+-]?[0-9]+)')} AS double), 0)"
    target_length = f"length({digits}) - length({extract_group('[.]([0-9]*)')}) + {exponent} + {places}"
    clamped_length = f"int(greatest(0, least({target_length}, {_OVERFLOW_DIGITS})))"
    return f"{extract_group('^[^0-9.]*?(-)')} || '0' || rpad({digits}, {clamped_length}, '0')"
