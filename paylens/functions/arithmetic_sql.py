"""DuckDB equivalents of the arithmetic helpers, used in the tests' reference queries."""

from __future__ import annotations


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an unrounded quotient that is null on division by zero."""
    return (
        f"((({numerator}) * 100)::DOUBLE / nullif((({denominator}) * 100)::DOUBLE, 0))"
    )


def percent(part: str, total: str) -> str:
    """Build SQL for an unrounded percentage that is null on division by zero."""
    return f"(100 * {ratio(part, total)})"


def rounded_ratio(
    numerator: str, denominator: str, places: int, even: bool = False
) -> str:
    """Build SQL to round a quotient using integer arithmetic, with ties away from zero or to even."""
    dividend = f"(({numerator})::DECIMAL(34,2) * 100)::HUGEINT * {10**places}"
    divisor = f"nullif((({denominator})::DECIMAL(34,2) * 100)::HUGEINT, 0)"
    adjusted_numerator = f"(2 * abs({dividend}) + abs({divisor}))"
    quotient = f"{adjusted_numerator} // (2 * abs({divisor}))"
    if even:
        quotient += f" - ({adjusted_numerator} % (4 * abs({divisor})) = 2 * abs({divisor}))::INT"
    return (
        f"((sign({dividend}) * sign({divisor}) * ({quotient}))::DOUBLE / {10**places})"
    )


def rounded_percent(part: str, total: str, places: int = 2, even: bool = False) -> str:
    """Build SQL for a percentage with the same rounding as ``rounded_ratio``."""
    return rounded_ratio(f"100 * ({part})::DECIMAL(34,2)", total, places, even)
