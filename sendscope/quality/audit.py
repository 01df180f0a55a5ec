"""Trace failed data quality checks to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from sendscope.dimensions import COHORTS
from sendscope.functions.rules import is_outreach, is_null_or_not_in, was_sent
from sendscope.functions.weeks import week_of
from sendscope.operators.classify import classify_leads
from sendscope.operators.joins import lookup_join
from sendscope.operators.metrics import union_and_sum, union_all
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.schemas import LEADS, SENDERS, SENDS
from sendscope.sources.scratch import materialize

# Documented values for the send log's two categorical columns.
SEND_STATUSES = ("sent", "failed", "queued")
MX_PROVIDERS = ("google", "microsoft", "other")

RULES = {
    SENDS: (
        "repeated_key",
        "unknown_lead",
        "unknown_sender",
        "bad_status",
        "bad_mx_provider",
    ),
    LEADS: ("repeated_key", "bad_cohort_flag"),
    SENDERS: ("repeated_key",),
}

ORPHAN_REASONS = ("unknown_lead", "unknown_sender")


def flag_orphans(sends: DataFrame, leads: DataFrame, senders: DataFrame) -> DataFrame:
    """Add `unknown_lead` and `unknown_sender` flags for null or unmatched foreign keys.

    Unmatched keys are computed from the key columns alone. There are usually few, in which case
    the wide send rows are not shuffled.
    """
    flagged = sends
    for flag, key, dimension_df in (
        ("unknown_lead", "lead_id", leads),
        ("unknown_sender", "sender_account_id", senders),
    ):
        unmatched_keys = (
            sends.select(key).dropna().distinct().join(dimension_df, key, "left_anti")
        )
        orphan_lookup = materialize(unmatched_keys.withColumn(flag, lit(True)))
        flagged = lookup_join(
            flagged, orphan_lookup, key, "left", sample_from=sends
        ).withColumn(flag, col(flag).isNotNull() | col(key).isNull())
    return flagged.select(*sends.columns, *ORPHAN_REASONS)


def with_exclusion_reason(
    sends: DataFrame, leads: DataFrame, senders: DataFrame
) -> DataFrame:
    """Add a `reason` column: the first rule that excludes the send from the cube, or `counted`."""
    reason = (
        when(~was_sent().eqNullSafe(True), "not_sent")
        .when(col("is_warmup"), "warmup")
        .when(col("is_internal_test"), "internal_test")
        .when(is_outreach().isNull(), "null_flag")
        .when(col("unknown_lead"), "unknown_lead")
        .when(col("unknown_sender"), "unknown_sender")
        .otherwise("counted")
    )
    return flag_orphans(sends, leads, senders).select(
        *sends.columns, reason.alias("reason")
    )


def exclusion_breakdown(sends_with_reason: DataFrame) -> DataFrame:
    """Count `with_exclusion_reason` rows by week and reason; the counts sum to the log's total."""
    return sends_with_reason.groupBy(
        week_of("send_date").alias("send_week"), "reason"
    ).agg(count("*").alias("row_count"))


def find_cohort_flag_drift(
    leads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, by source, the leads whose stored `cohort_flag` differs from their derived cohort.

    The creation times show whether a labeling bug has stopped or the source lists have changed.
    """
    return (
        classify_leads(leads, settings)
        .filter("cohort_flag IS DISTINCT FROM cohort_type")
        .groupBy("lead_source", "cohort_type", "cohort_flag")
        .agg(
            count("*").alias("lead_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def find_rule_violations(
    sends: DataFrame, leads: DataFrame, senders: DataFrame
) -> DataFrame:
    """Return the `table_name`, `rule` and `row_key` of each violation of the documented data model.

    `violations` is 1 for an invalid value, or the number of extra rows for a duplicate key.
    """

    def find_duplicate_keys(table: str, df: DataFrame, key: str) -> DataFrame:
        duplicates = df.groupBy(col(key).alias("row_key")).count().filter("count > 1")
        return duplicates.selectExpr(
            f"'{table}' AS table_name",
            "'repeated_key' AS rule",
            "row_key",
            "count - 1 AS violations",
        )

    def find_invalid_values(
        table: str, df: DataFrame, key: str, **rules: Column
    ) -> DataFrame:
        violated_rules = array(
            *(when(is_violated, rule) for rule, is_violated in rules.items())
        )
        return df.select(
            lit(table).alias("table_name"),
            explode(violated_rules).alias("rule"),
            col(key).alias("row_key"),
            lit(1).alias("violations"),
        ).filter("rule IS NOT NULL")

    return union_all(
        [
            find_duplicate_keys(SENDS, sends, "send_id"),
            find_duplicate_keys(LEADS, leads, "lead_id"),
            find_duplicate_keys(SENDERS, senders, "sender_account_id"),
            find_invalid_values(
                SENDS,
                flag_orphans(sends, leads, senders),
                "send_id",
                unknown_lead=col("unknown_lead"),
                unknown_sender=col("unknown_sender"),
                bad_status=is_null_or_not_in("send_status", SEND_STATUSES),
                bad_mx_provider=is_null_or_not_in(
                    "recipient_mx_provider", MX_PROVIDERS
                ),
            ),
            find_invalid_values(
                LEADS,
                leads,
                "lead_id",
                bad_cohort_flag=is_null_or_not_in("cohort_flag", COHORTS),
            ),
        ]
    )


def summarize_rule_violations(
    violations: DataFrame, sends: DataFrame, leads: DataFrame, senders: DataFrame
) -> DataFrame:
    """Return each rule's table row count and its `find_rule_violations` total, including zeros."""
    row_counts = [
        df.agg(count("*").alias("row_count")).select(
            lit(table).alias("table_name"),
            explode(lit(list(RULES[table]))).alias("rule"),
            "row_count",
        )
        for table, df in ((SENDS, sends), (LEADS, leads), (SENDERS, senders))
    ]
    return union_and_sum(
        ["table_name", "rule"], *row_counts, violations.drop("row_key")
    )
