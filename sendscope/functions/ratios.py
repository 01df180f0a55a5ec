"""Exact arithmetic on counts.

Published rates must not depend on floating point: 57 replies in 8,000 sends is 0.7125%, which
must round to 0.713 even though the nearest double is just below the midpoint. Rounding and
threshold comparisons therefore use 38-digit integers, which trillions of sends cannot overflow.

Operands are integer-valued column names or SQL expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

# Smaller magnitudes are treated as floating-point summation error.
FLOAT_TOLERANCE = 1e-9


def _rounded_ratio_sql(numerator: str, denominator: str, factor: int) -> str:
    doubled_ratio = f"(CAST({numerator} AS DECIMAL(38, 0)) * {2 * factor} DIV nullif({denominator}, 0))"
    return f"({doubled_ratio} - {doubled_ratio} DIV 2)"


def rounded_ratio(numerator: str, denominator: str, factor: int = 1) -> Column:
    """Round `factor * numerator / denominator` half away from zero to a bigint; null if undefined."""
    return expr(_rounded_ratio_sql(numerator, denominator, factor))


def percent(numerator: str, denominator: str, decimals: int) -> Column:
    """Return a percentage rounded half away from zero to `decimals` places; null if undefined."""
    return expr(
        f"{_rounded_ratio_sql(numerator, denominator, 100 * 10**decimals)} / {10**decimals}"
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio as a double, or null if `denominator` is 0."""
    return expr(f"try_divide(CAST({numerator} AS DOUBLE), {denominator})")


def exact_share(numerator: str, denominator: str) -> Column:
    """Return the ratio to 25 places, so unequal rates never tie for counts up to a trillion."""
    return expr(
        f"try_divide(CAST({numerator} AS DECIMAL(24, 11)), CAST({denominator} AS DECIMAL(13, 0)))"
    )


def exact_product(*factors: str | float | Decimal) -> Column:
    """Multiply counts and constants as decimals, for comparing rates by cross-multiplication."""
    terms = [
        f"({factor})" if isinstance(factor, str) else format(Decimal(str(factor)), "f")
        for factor in factors
    ]
    return expr(" * ".join(["CAST(1 AS DECIMAL(38, 0))", *terms]))


def snap_to_zero(value: Column) -> Column:
    """Replace values within `FLOAT_TOLERANCE` of zero with 0."""
    return when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)
