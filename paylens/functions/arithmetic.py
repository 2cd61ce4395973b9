"""Ratios, percentages and growth rates that return null on division by zero.

Operands are counts or monetary amounts, passed as column names or SQL expressions. The rounded
variants use the exact remainder, so a tie such as 20.01 / 2 is unaffected by floating-point error.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr


class RoundingMode(Enum):
    """Tie-breaking rule for values exactly halfway between two rounded results."""

    AWAY = "away from zero"
    EVEN = "to the even digit"


def ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double.

    Operands are scaled to whole paise, so 0.30 / 3 and 0.10 / 1 give the same double and rank equally.
    """
    return expr(
        f"try_divide(double(({numerator}) * 100BD), double(({denominator}) * 100BD))"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return 100 * ratio(part, total)


def growth(current: str, previous: str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(f"({current}) - ({previous})", previous)


def rounded_ratio(
    numerator: str,
    denominator: str,
    places: int,
    halves: RoundingMode = RoundingMode.AWAY,
) -> Column:
    """Return ``numerator / denominator``, rounded to ``places`` decimals."""
    return expr(rounded_quotient(numerator, denominator, 1, places, halves))


def rounded_percent(
    part: str, total: str, places: int = 2, halves: RoundingMode = RoundingMode.AWAY
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to ``places`` decimals."""
    return expr(rounded_quotient(part, total, 100, places, halves))


def rounded_growth(
    current: str,
    previous: str,
    places: int = 2,
    halves: RoundingMode = RoundingMode.AWAY,
) -> Column:
    """Return the percentage change from ``previous`` to ``current``, rounded to ``places`` decimals."""
    return rounded_percent(f"({current}) - ({previous})", previous, places, halves)


def compound_growth(
    end_value: str,
    start_value: str,
    periods: str,
    halves: RoundingMode = RoundingMode.AWAY,
) -> Column:
    """Return the compound growth rate per period as a percentage, rounded to 2 decimals.

    The result is null if the values have opposite signs, or if ``start_value`` or ``periods`` is zero.
    """
    growth_factor = f"try_divide(double({end_value}), double({start_value}))"
    rate = f"100 * (pow({growth_factor}, try_divide(1D, {periods})) - 1)"
    round_function = "round" if halves is RoundingMode.AWAY else "bround"
    # Round to nine decimals first so floating-point error from pow() cannot affect an exact tie.
    return expr(
        f"CASE WHEN {growth_factor} >= 0 THEN {round_function}(round({rate}, 9), 2) END"
    )


def midpoint(lower: str, upper: str) -> Column:
    """Return the exact mean of two monetary totals."""
    return expr(f"CAST(({lower} + {upper}) * 0.5 AS decimal(31,3))")


def rounded_quotient(
    numerator: str,
    denominator: str,
    factor: int,
    places: int,
    halves: RoundingMode = RoundingMode.AWAY,
) -> str:
    """Build Spark SQL for ``factor * numerator / denominator``, rounded to ``places`` decimals."""
    divisor = f"abs(CAST({denominator} AS decimal(36,2)))"
    # Add half the divisor and truncate to round half up; doubling both operands keeps this exact.
    adjusted_numerator = f"(abs(CAST({numerator} AS decimal(36,2))) * {2 * factor * 10**places} + {divisor})"
    doubled_divisor = f"(2 * {divisor})"
    quotient = f"rint(try_divide(double({adjusted_numerator} - try_mod({adjusted_numerator}, {doubled_divisor})), double({doubled_divisor})))"
    if halves is RoundingMode.EVEN:
        # Subtract one if a tie was rounded up to an odd number.
        quotient = f"({quotient} - double(try_mod({adjusted_numerator}, 2 * {doubled_divisor}) = {doubled_divisor}))"
    # Adding zero normalises -0.0 to 0.0.
    return f"sign({numerator}) * sign({denominator}) * {quotient} / {10**places} + 0D"
