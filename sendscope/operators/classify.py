"""Classification of leads and sends into the cube's dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, weekofyear, when, year

from sendscope.functions.addresses import domain_of, normalize_text
from sendscope.functions.rules import (
    classify_cohort,
    is_null_or_not_in,
    classify_recipient,
    classify_vertical,
)
from sendscope.functions.weeks import week_of
from sendscope.operators.joins import fits_broadcast, lookup_join
from sendscope.operators.screening import hash_keys, split_by_bloom_filter
from sendscope.settings import DEFAULT_SETTINGS, Settings


def classify_leads(
    leads: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Add `lead_source`, `cohort_type` and `industry`.

    The cohort is derived from the current source mapping, not from the stored `cohort_flag`.
    If analyst `reviews` are given, industry values unmapped in settings use the reviewed vertical.
    """
    classified = leads.withColumns(
        {
            "lead_source": col("lead_source_raw"),
            "cohort_type": classify_cohort("lead_source_raw", settings),
            "industry": classify_vertical("industry_raw", settings),
        }
    )
    if reviews is None:
        return classified
    reviewed = lookup_join(
        classified, filter_valid_reviews(reviews, settings), "industry_raw", "left"
    )
    industry = coalesce("reviewed_industry", "industry")
    return reviewed.withColumn("industry", industry).select(*classified.columns)


def filter_valid_reviews(
    reviews: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The reviews that give a valid vertical to a text outside the vocabulary."""
    is_unmapped = is_null_or_not_in("industry_raw", list(settings.vertical_of_text))
    is_valid = col("reviewed_industry").isin(list(settings.verticals))
    return reviews.filter(is_unmapped & is_valid).select(
        "industry_raw", "reviewed_industry"
    )


def classify_sends(
    sends: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `recipient_class`, `send_week`, `send_year` and `send_iso_week`.

    Only `send_week` uniquely identifies a week: `send_year` is the calendar year, so 2024-12-30
    is in year 2024 and ISO week 1.
    """
    recipient_class = classify_recipient(
        "recipient_email", "recipient_mx_provider", settings
    )
    return sends.withColumns(
        {
            "recipient_class": recipient_class,
            "send_week": week_of("send_date"),
            "send_year": year("send_date"),
            "send_iso_week": weekofyear("send_date"),
        }
    )


def tag_internal_traffic(sends: DataFrame, internal_recipients: DataFrame) -> DataFrame:
    """Set `is_internal_test` on sends to listed addresses and domains, and add `on_list`.

    Case and surrounding spaces are ignored; subdomains do not match. Existing flags stay set.
    """
    address = normalize_text("recipient_email")
    tagged = sends.withColumns({"_address": address, "_domain": domain_of(address)})
    normalized_sends = tagged
    for kind in ("address", "domain"):
        entries = (
            internal_recipients.filter(col("entry_kind") == kind)
            .select(normalize_text("entry_text").alias(f"_{kind}"))
            .distinct()
            .withColumn(f"_{kind}_listed", lit(True))
        )
        tagged = lookup_join(
            tagged, entries, f"_{kind}", "left", sample_from=normalized_sends
        )
    on_list = coalesce("_address_listed", "_domain_listed", lit(False))
    is_internal = when(on_list, True).otherwise(col("is_internal_test"))
    return tagged.withColumns(
        {"on_list": on_list, "is_internal_test": is_internal}
    ).select(*sends.drop("on_list").columns, "on_list")


def tag_internal_sends(sends: DataFrame, internal_recipients: DataFrame) -> DataFrame:
    """Set `is_internal_test` on all rows of a send if any is flagged or has a listed recipient."""
    tagged = tag_internal_traffic(sends, internal_recipients).filter("is_internal_test")
    internal_ids = tagged.select("send_id", lit(True).alias("_internal")).distinct()
    is_internal = coalesce("_internal", "is_internal_test")

    def propagate_flag(df: DataFrame) -> DataFrame:
        joined = df.join(internal_ids, "send_id", "left")
        return joined.withColumn("is_internal_test", is_internal).select(*sends.columns)

    if fits_broadcast(sends):
        return propagate_flag(sends)
    candidates, unmatched = split_by_bloom_filter(
        sends, {"send_id": hash_keys(internal_ids, "send_id")}
    )
    return unmatched.union(propagate_flag(candidates))
