"""Normalise place names that are spelled inconsistently in the source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lit, regexp_replace, replace, when

_WHITESPACE = r"\p{IsWhite_Space}"
_SURROUNDING_WHITESPACE = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"
_PLAIN_WORDS = r"\A[A-Za-z][A-Za-z ]*+(?<! )\z"
_UNCASED = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def title_case(text: Column) -> Column:
    """Capitalise every letter that does not follow a cased letter, and lower-case the others.

    ``initcap`` only treats spaces as word boundaries and would return ``Y.s.r.`` for ``y.s.r.``, so
    a temporary space is inserted after each uncased character and removed afterwards.
    """
    spaced = regexp_replace(text, _UNCASED, "$1 ")
    return regexp_replace(initcap(spaced), f"{_UNCASED} ", "$1")


def clean_district(name: Column) -> Column:
    """Normalise a district name: remove every lower-case `` district``, trim and title-case it."""
    base_name = replace(name, lit(" district"))
    cleaned = title_case(regexp_replace(base_name, _SURROUNDING_WHITESPACE, ""))
    # Fast path: most names are plain ASCII words, so one cheap match avoids three regex replacements.
    return when(base_name.rlike(_PLAIN_WORDS), initcap(base_name)).otherwise(cleaned)
