"""Column expressions for parsing and normalizing email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    lower,
    nullif,
    replace,
    substring_index,
    trim,
    when,
)

# The only non-ASCII character that lowercases to an ASCII letter.
KELVIN_SIGN = "\N{KELVIN SIGN}"


def domain_of(address: Column | str) -> Column:
    """Return the text after the last `@` unchanged, or null if there is no `@`."""
    return when(contains(address, lit("@")), substring_index(address, "@", -1))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def provider_domain(address: Column | str) -> Column:
    """Return the lowercased domain for provider lookups, keeping Unicode homoglyphs distinct."""
    return lower(replace(domain_of(address), lit(KELVIN_SIGN), lit("?")))
