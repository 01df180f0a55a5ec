"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit

# Placeholder for null values.
DASH = "\N{EM DASH}"


def format_count(count_col: str) -> Column:
    """Format an integer with commas as thousands separators."""
    return coalesce(format_number(count_col, 0), lit(DASH))


def format_percent(rate_col: str, decimals: int, prefix: str = "") -> Column:
    """Format an already rounded percentage with exactly `decimals` decimal places."""
    formatted = concat(lit(prefix), format_number(rate_col, decimals), lit("%"))
    return coalesce(formatted, lit(DASH))
