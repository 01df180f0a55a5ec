"""Row-level business rules for eligibility and classification."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
)

from sendscope.dimensions import INTENT, OTHER_INDUSTRY, PROSPECTING
from sendscope.functions.addresses import provider_domain
from sendscope.settings import Settings

_SQL_TYPES = {str: "string", int: "int", float: "double"}


def was_sent() -> Column:
    return expr("send_status = 'sent'")


def is_outreach() -> Column:
    """Check that a send is neither warm-up nor test mail. A null flag does not pass."""
    return expr("is_warmup = false AND is_internal_test = false")


def is_eligible() -> Column:
    """Check whether a send counts towards metrics."""
    return was_sent() & is_outreach()


def outcome_flags() -> dict[str, Column]:
    """Return the four non-null outcome flags. A human reply requires `has_auto_reply = false`."""
    return {
        "human_reply": expr("(has_human_reply AND NOT has_auto_reply) IS TRUE"),
        "auto_reply": expr("has_auto_reply IS TRUE"),
        "opportunity": expr("has_opportunity IS TRUE"),
        "bounced": expr("is_bounced IS TRUE"),
    }


def classify_cohort(source_col: str, settings: Settings) -> Column:
    is_intent = col(source_col).isin(list(settings.intent_sources))
    return when(is_intent, INTENT).otherwise(PROSPECTING)


def classify_vertical(industry_col: str, settings: Settings) -> Column:
    vertical = map_lookup(col(industry_col), settings.vertical_of_text)
    return coalesce(vertical, lit(OTHER_INDUSTRY))


def classify_recipient(
    address_col: str, mx_provider_col: str, settings: Settings
) -> Column:
    """Classify a recipient by consumer domain, falling back to the MX provider."""
    class_by_domain = {
        **{domain.lower(): "gmail_personal" for domain in settings.gmail_domains},
        **{domain.lower(): "personal" for domain in settings.consumer_domains},
    }
    class_by_provider = {
        "google": "gmail_workspace_business",
        "microsoft": "ms_m365_business",
    }
    return coalesce(
        map_lookup(provider_domain(address_col), class_by_domain),
        map_lookup(col(mx_provider_col), class_by_provider),
        lit("business"),
    )


def map_lookup(key: Column, mapping: Mapping[str, str | int | float]) -> Column:
    """Look up `key` in a small mapping, returning null if it is absent."""
    if not mapping:
        return lit(None)
    value_type = _SQL_TYPES[type(next(iter(mapping.values())))]
    # Spark constant-folds the JSON, and one literal is far cheaper to build than many.
    return try_element_at(
        from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>"), key
    )


def is_null_or_not_in(column: str, allowed: Sequence[str]) -> Column:
    """Check for values outside `allowed`, including nulls, which a plain `NOT IN` would drop."""
    return ~col(column).isin(list(allowed)).eqNullSafe(True)


def has_id(column: str) -> Column:
    """Check that an ID column is neither null nor empty."""
    return expr(f"{column} IS NOT NULL AND {column} <> ''")
