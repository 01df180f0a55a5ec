"""Predefined queries over the cube and its intermediate transformations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendscope.dimensions import CELL, DIMENSIONS, OUTCOME_COUNTS
from sendscope.functions.weeks import sunday_of, weeks_before
from sendscope.operators import classify, cube, filters, metrics
from sendscope.operators.windows import rank_by_rate
from sendscope.presets import (
    AS_OF,
    REPORT_WINDOW,
    SMALL_VOLUME,
    SMALL_VOLUME_CELL_SENDS,
    YEAR_START,
    load_cube,
    load_enriched_sends,
)
from sendscope.settings import DEFAULT_SETTINGS
from sendscope.sources.warehouse import Warehouse

COHORT_SLICE = """
SELECT sender_esp, recipient_class, lead_source,
       sum(sends) AS sends,
       sum(human_replies) AS human_replies,
       sum(opportunities) AS opportunities,
       CAST(round(try_divide(sum(sends), sum(opportunities))) AS BIGINT) AS emails_per_opp
FROM outreach_cube
WHERE cohort_type = :cohort AND send_week BETWEEN :start AND :end
GROUP BY ALL
"""


def classify_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's source, cohort and industry vertical."""
    classified = classify.classify_leads(Warehouse(spark, data_dir).leads)
    return classified.select("lead_id", "lead_source", "cohort_type", "industry")


def classify_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each send's recipient class and week."""
    return classify.classify_sends(Warehouse(spark, data_dir).sends).select(
        "send_id",
        "recipient_class",
        "send_date",
        "send_week",
        "send_year",
        "send_iso_week",
    )


def eligible_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails that were actually sent, excluding warm-up and test emails."""
    return filters.eligible_sends(Warehouse(spark, data_dir).sends)


def full_weeks_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sends in complete weeks from January through May."""
    sends = filters.full_weeks_only(
        Warehouse(spark, data_dir).sends, YEAR_START, date(2025, 5, 31)
    )
    return sends.select("send_id", "send_date", "send_week")


def active_sender_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sends from sender accounts that are still active."""
    warehouse = Warehouse(spark, data_dir)
    active_sends = filters.active_sender_sends(warehouse.sends, warehouse.senders)
    return active_sends.select("send_id", "sender_account_id", "send_date")


def recent_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads created in the last 90 days."""
    return filters.filter_trailing_days(
        Warehouse(spark, data_dir).leads, "created_at", AS_OF, 90
    )


def leads_of_unlisted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads that default to the prospecting cohort because their source is unlisted."""
    leads = Warehouse(spark, data_dir).leads
    return filters.filter_unlisted_values(
        leads, "lead_source_raw", DEFAULT_SETTINGS.known_sources
    )


def enrich_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each send counted in the cube, with its six dimensions and four outcome flags."""
    send_cols = ["send_id", "lead_id", "campaign_id", "recipient_email", "send_date"]
    return load_enriched_sends(spark, data_dir).select(
        *send_cols, *DIMENSIONS, *OUTCOME_COUNTS.values()
    )


def build_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full cube and register it as the SQL view `outreach_cube`."""
    return cube.register_cube_view(load_cube(spark, data_dir))


def cube_with_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube with the copy variant as a seventh dimension."""
    return cube.build_cube(
        *Warehouse(spark, data_dir).star, extra_dimensions=["copy_variant"]
    )


def cube_of_report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube rows within the reporting window."""
    return load_cube(spark, data_dir, DIMENSIONS, *REPORT_WINDOW)


def cube_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the intent cohort's cells for the latest week using parameterized SQL."""
    week_start = weeks_before(AS_OF, 1)
    week_params = {"start": week_start, "end": sunday_of(week_start)}
    return cube.cube_sql(
        load_cube(spark, data_dir), COHORT_SLICE, {"cohort": "intent", **week_params}
    )


def rollup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cube to each of the 32 grains that include the cohort."""
    return metrics.rollup_all_grains(load_cube(spark, data_dir))


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five counts over the entire cube."""
    return metrics.sum_counts(load_cube(spark, data_dir, ["cohort_type"]))


def well_sampled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all counts and metrics for cells that meet the minimum sample size."""
    cells = load_cube(spark, data_dir, CELL)
    return metrics.filter_min_sample(
        cells, SMALL_VOLUME_CELL_SENDS, SMALL_VOLUME.cell_opps
    )


def industry_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sends and opportunities per industry, pivoted by cohort."""
    industries = load_cube(spark, data_dir, ["cohort_type", "industry"])
    return metrics.pivot_cohorts(industries, ["industry"], ["sends", "opportunities"])


def industry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by opportunity rate within each cohort."""
    industries = load_cube(spark, data_dir, ["cohort_type", "industry"])
    return industries.withColumn(
        "rank_in_cohort", rank_by_rate("opportunities", ["cohort_type"])
    )
