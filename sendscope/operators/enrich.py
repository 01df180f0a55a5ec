"""Star join that enriches each eligible send with six dimensions and four outcome flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sendscope.functions.rules import outcome_flags
from sendscope.operators.classify import classify_leads, classify_sends
from sendscope.operators.filters import eligible_sends
from sendscope.operators.joins import lookup_join
from sendscope.settings import DEFAULT_SETTINGS, Settings


def select_lead_dimensions(
    leads: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Classify leads and select the columns used to enrich sends."""
    return classify_leads(leads, settings, reviews).select(
        "lead_id",
        "cohort_type",
        "lead_source",
        "industry",
        col("created_at").alias("lead_created_at"),
    )


def join_senders(
    sends: DataFrame, senders: DataFrame, column: str = "sender_esp"
) -> DataFrame:
    """Join `column` from the sender account, dropping sends with no matching account."""
    return lookup_join(
        sends, senders.select("sender_account_id", column), "sender_account_id"
    )


def attribute_sends(
    sends: DataFrame, senders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return eligible sends from known accounts, with all lead-independent columns added.

    Per-lead jobs can pre-aggregate these rows before joining to leads.
    """
    classified = classify_sends(eligible_sends(sends), settings).withColumns(
        outcome_flags()
    )
    return join_senders(classified, senders)


def enrich_sends(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Inner join eligible sends to their lead and sender account, keeping all send columns.

    The send log is shuffled at most once, and only with the columns used downstream. Duplicate
    sends are not deduplicated; the reconciliation checks report them.
    """
    return lookup_join(
        attribute_sends(sends, senders, settings),
        select_lead_dimensions(leads, settings, reviews),
        "lead_id",
        sample_from=sends,
    )
