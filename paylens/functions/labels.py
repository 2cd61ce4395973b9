"""Display labels for periods, and for rupees and counts on the lakh and crore scale.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from paylens.functions.arithmetic import RoundingMode, rounded_percent


class Unit(NamedTuple):
    """Divisor, decimal places and suffix used to format numbers of a given magnitude."""

    size: float
    decimals: int
    suffix: str


ONES = Unit(1, 0, "")
THOUSAND = Unit(1e3, 1, " K")
LAKH = Unit(1e5, 2, " L")
LAKH_SPELT_OUT = Unit(1e5, 2, " lakh")
CRORE = Unit(1e7, 2, " Cr")
WHOLE_CRORE = Unit(1e7, 0, " Cr")
BILLION = Unit(1e9, 2, " billion")
LAKH_CRORE = Unit(1e12, 2, " lakh crore")


def period_label(year: str = "year", quarter: str = "quarter") -> Column:
    """Format a year and quarter, e.g. ``Q3 2022``."""
    return expr(f"concat('Q', {quarter}, ' ', {year})")


def crore_label(amount: str) -> Column:
    """``Rs 1,234.50 Cr``."""
    return _add_rupee_prefix(_format_in_unit(amount, CRORE))


def whole_crore_label(amount: str) -> Column:
    """Format an amount in whole crores, e.g. ``Rs 1,234 Cr``."""
    return _add_rupee_prefix(_format_in_unit(amount, WHOLE_CRORE))


def lakh_crore_label(amount: str) -> Column:
    """Format a national total in lakh crores, e.g. ``Rs 1.23 lakh crore``."""
    return _add_rupee_prefix(_format_in_unit(amount, LAKH_CRORE))


def amount_label(amount: str) -> Column:
    """Format an amount in crores, lakhs or whole rupees, depending on its magnitude."""
    return _add_rupee_prefix(
        _format_by_magnitude(amount, f"abs({amount})", CRORE, LAKH)
    )


def count_label(count: str) -> Column:
    """Format a count in crores, lakhs, thousands or ones, depending on its magnitude."""
    return expr(
        _format_by_magnitude(count, f"abs(double({count}))", CRORE, LAKH, THOUSAND)
    )


def report_count_label(count: str) -> Column:
    """Format a count for report text in billions, crores, lakhs or ones. Negatives are not scaled."""
    return expr(_format_by_magnitude(count, count, BILLION, CRORE, LAKH_SPELT_OUT))


def zero_safe_percent(part: str, total: str) -> Column:
    """Return a display percentage rounded to 2 decimals, with 0 instead of null when ``total`` is 0."""
    return coalesce(rounded_percent(part, total, 2, RoundingMode.EVEN), lit(0.0))


def _add_rupee_prefix(text: str) -> Column:
    return expr(f"concat('Rs ', {text})")


def _format_in_unit(number: str, unit: Unit) -> str:
    formatted_number = (
        f"format_number(double({number}) / {unit.size}D, {unit.decimals})"
    )
    return f"concat({formatted_number}, '{unit.suffix}')"


def _format_by_magnitude(number: str, magnitude: str, *units: Unit) -> str:
    when_clauses = " ".join(
        f"WHEN {magnitude} >= {unit.size}D THEN {_format_in_unit(number, unit)}"
        for unit in units
    )
    return f"CASE {when_clauses} ELSE {_format_in_unit(number, ONES)} END"
