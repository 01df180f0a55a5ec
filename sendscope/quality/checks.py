"""Reconciliation checks. Each returns its violations, so an empty result means the check passed.

The cube is passed in, so the same checks can validate a newly built cube or a persisted one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from sendscope.dimensions import COHORT_WEEK, COHORTS, OTHER_INDUSTRY, RECIPIENT_CLASSES
from sendscope.functions.ratios import exact_product, percent
from sendscope.functions.rules import is_outreach, outcome_flags, was_sent
from sendscope.functions.weeks import week_of
from sendscope.operators.filters import (
    between,
    eligible_sends,
    filter_sends_by_week_range,
    filter_trailing_days,
    filter_unlisted_values,
    filter_week_range,
)
from sendscope.operators.metrics import count_outcomes, union_and_sum, sum_counts
from sendscope.operators.windows import asc_nulls_last
from sendscope.settings import DEFAULT_SETTINGS, Settings

# Display names of the ten standard checks, in order.
TOTAL_SENDS = "CHECK 1: Total sends mismatch"
COHORT_SPLIT = "CHECK 2: Cohort split leakage"
COHORT_DOMAIN = "CHECK 3: Unclassified cohort"
RECIPIENT_DOMAIN = "CHECK 4: Unclassified recipient class"
DUPLICATE_SENDS = "CHECK 5: Duplicate send_ids"
DATE_COVERAGE = "CHECK 6: Missing dates"
EXCLUSIONS = "CHECK 7: Warmup/internal leaking into cube"
RATE_BOUNDS = "CHECK 8: Rate out of bounds"
INDUSTRY_COVERAGE = 'CHECK 9: Too many leads in industry "other"'
SOURCE_MAPPING = "CHECK 10: Unmapped lead source"

# Additional checks run in strict mode.
OUTCOME_TOTALS = "STRICT: Outcome totals mismatch"
DIMENSION_TOTALS = "STRICT: Cohort or week totals mismatch"
WEEKLY_OUTCOMES = "STRICT: Weekly figures mismatch"
STRICT_MEASURES = ("sends", "human_replies", "opportunities")

_ROW_COUNT_COLUMN = "tallied_rows"


def _with_check_name(check_name: str, violations: DataFrame) -> DataFrame:
    return violations.select(lit(check_name).alias("check_name"), "*")


def compute_totals(*dfs: DataFrame) -> DataFrame:
    """Return a single row with the sum of every column in `dfs`.

    An empty DataFrame sums to 0 rather than null, so an empty cube cannot silently pass a check.
    """
    return union_and_sum([], *dfs)


def aggregate_daily_counts(sends: DataFrame) -> DataFrame:
    """Pre-aggregate the send log into daily counts for the total, coverage and exclusion checks."""
    grouped = sends.groupBy("send_date", "send_status", "is_warmup", "is_internal_test")
    return grouped.agg(count("*").alias(_ROW_COUNT_COLUMN))


def _row_count_expr(sends: DataFrame) -> str:
    return _ROW_COUNT_COLUMN if _ROW_COUNT_COLUMN in sends.columns else "1"


def check_total_sends(cube: DataFrame, sends: DataFrame) -> DataFrame:
    """Check that the cube's total sends match the number of eligible rows in the send log."""
    totals = compute_totals(
        cube.selectExpr("sends AS cube_sends"),
        eligible_sends(sends).selectExpr(f"{_row_count_expr(sends)} AS source_sends"),
    )
    comparison = totals.selectExpr("*", "source_sends - cube_sends AS difference")
    return _with_check_name(TOTAL_SENDS, comparison.filter("difference <> 0"))


def check_cohort_split(cube: DataFrame) -> DataFrame:
    """Check that the two cohorts' sends add up to the cube's total."""
    totals = compute_totals(
        cube.selectExpr(
            *(
                f"if(cohort_type = '{cohort}', sends, 0) AS {cohort}_sends"
                for cohort in COHORTS
            ),
            f"if(cohort_type IN {COHORTS}, sends, 0) AS sum_of_cohorts",
            "sends AS total_sends",
        )
    )
    comparison = totals.selectExpr("*", "total_sends - sum_of_cohorts AS leaked_sends")
    return _with_check_name(COHORT_SPLIT, comparison.filter("leaked_sends <> 0"))


def check_cohort_domain(cube: DataFrame) -> DataFrame:
    """Return lead sources with a null or unknown cohort in the cube, by descending send count."""
    unclassified_sources = (
        filter_unlisted_values(cube, "cohort_type", COHORTS)
        .groupBy("lead_source")
        .agg(
            count("*").alias("unclassified_rows"),
            F.sum("sends").alias("unclassified_sends"),
        )
        .orderBy(desc("unclassified_sends"), *asc_nulls_last("lead_source"))
    )
    return _with_check_name(COHORT_DOMAIN, unclassified_sources)


def check_recipient_domain(cube: DataFrame) -> DataFrame:
    """Return recipient classes that are null or not in `RECIPIENT_CLASSES`."""
    invalid_classes = (
        filter_unlisted_values(cube, "recipient_class", RECIPIENT_CLASSES)
        .groupBy("recipient_class")
        .agg(count("*").alias("rows_affected"), F.sum("sends").alias("sends_affected"))
    )
    return _with_check_name(RECIPIENT_DOMAIN, invalid_classes)


def check_duplicate_sends(sends: DataFrame) -> DataFrame:
    """Return duplicate send IDs among outreach rows, regardless of send status."""
    outreach = sends.filter(is_outreach())
    id_counts = outreach.groupBy("send_id").agg(count("*").alias("duplicate_count"))
    return _with_check_name(DUPLICATE_SENDS, id_counts.filter("duplicate_count > 1"))


def find_missing_dates(sends: DataFrame, cube: DataFrame) -> DataFrame:
    """Return the distinct send dates whose week is missing from the cube, as `missing_date`."""
    dates = sends.select(col("send_date").alias("missing_date")).dropna().distinct()
    weeks = cube.select("send_week").distinct()
    return dates.join(weeks, week_of("missing_date") == col("send_week"), "left_anti")


def check_date_coverage(
    cube: DataFrame,
    sends: DataFrame,
    as_of: date,
    days: int = 30,
    *,
    align_weeks: bool = True,
) -> DataFrame:
    """Return recent eligible send dates whose week is not in the cube, e.g. after a failed sync.

    A week starting before the cutoff still covers its later days, unless `align_weeks` is False.
    """
    recent_sends = filter_trailing_days(eligible_sends(sends), "send_date", as_of, days)
    scoped_cube = (
        cube if align_weeks else filter_trailing_days(cube, "send_week", as_of, days)
    )
    return _with_check_name(
        DATE_COVERAGE, find_missing_dates(recent_sends, scoped_cube)
    )


def check_exclusions(cube: DataFrame, sends: DataFrame) -> DataFrame:
    """Check that cube sends do not exceed the source count excluding warm-up and test emails."""
    totals = compute_totals(
        cube.selectExpr("sends AS cube_sends"),
        sends.filter(was_sent()).selectExpr(
            f"{_row_count_expr(sends)} AS all_sent",
            f"if(is_warmup OR is_internal_test, {_row_count_expr(sends)}, 0) AS warmup_in_source",
        ),
    ).selectExpr("*", "all_sent - warmup_in_source AS expected_cube_sends")
    return _with_check_name(
        EXCLUSIONS, totals.filter("cube_sends > expected_cube_sends")
    )


def check_rate_bounds(cube: DataFrame) -> DataFrame:
    """Return cube rows with reply or opportunity rates outside 0-100, or counts exceeding sends."""
    invalid = cube.filter(
        "least(hrr_pct, opp_rate_pct) < 0 OR greatest(hrr_pct, opp_rate_pct) > 100"
        " OR greatest(human_replies, opportunities) > sends"
    )
    dim_cols = ["cohort_type", "sender_esp", "lead_source"]
    return _with_check_name(
        RATE_BOUNDS,
        invalid.select(*dim_cols, "sends", "human_replies", "hrr_pct", "opp_rate_pct"),
    )


def check_industry_coverage(
    cube: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that the "other" industry's share of sends is at most `settings.max_other_share`."""
    totals = compute_totals(
        cube.selectExpr(
            f"if(industry = '{OTHER_INDUSTRY}', sends, 0) AS other_sends",
            "sends AS total_sends",
        )
    ).withColumn("other_pct", percent("other_sends", "total_sends", 1))
    threshold = exact_product(settings.max_other_share, "total_sends")
    return _with_check_name(
        INDUSTRY_COVERAGE, totals.filter(col("other_sends") > threshold)
    )


def check_source_mapping(
    leads: DataFrame, as_of: date, days: int = 90, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sources of recent leads that are not in `settings`. These default to prospecting."""
    recent_leads = filter_trailing_days(leads, "created_at", as_of, days)
    unmapped = filter_unlisted_values(
        recent_leads, "lead_source_raw", settings.known_sources
    )
    return _with_check_name(
        SOURCE_MAPPING, unmapped.select("lead_source_raw").distinct()
    )


def check_window_sends(
    cube: DataFrame,
    sends: DataFrame,
    start: date,
    end: date,
    *,
    align_weeks: bool = True,
) -> DataFrame:
    """Run `check_total_sends` on a report window, filtering both sides to whole weeks.

    If `align_weeks` is False, the log is filtered by day, so a partial week also fails the check.
    """
    week_filtered = filter_sends_by_week_range(sends, start, end)
    day_filtered = between(sends, "send_date", start, end)
    return check_total_sends(
        filter_week_range(cube, start, end),
        week_filtered if align_weeks else day_filtered,
    )


def check_window_cohorts(cube: DataFrame, start: date, end: date) -> DataFrame:
    """Run `check_cohort_split` on a report window."""
    return check_cohort_split(filter_week_range(cube, start, end))


def check_outcome_totals(cube: DataFrame, sends: DataFrame) -> DataFrame:
    """Check that human reply and opportunity totals match between the cube and the send log."""
    measures = ["human_replies", "opportunities"]
    source_totals = count_outcomes(
        eligible_sends(sends).withColumns(outcome_flags()), []
    )
    return union_and_sum(
        ["measure"],
        sum_counts(cube).unpivot([], measures, "measure", "cube_value"),
        source_totals.unpivot([], measures, "measure", "source_value"),
    ).filter("cube_value <> source_value")


def compare_weekly_totals(cube: DataFrame, source_totals: DataFrame) -> DataFrame:
    """Return `cube_value` and the recomputed `source_value` per cohort, week and `measure`."""
    measures = list(STRICT_MEASURES)
    return union_and_sum(
        [*COHORT_WEEK, "measure"],
        cube.unpivot(list(COHORT_WEEK), measures, "measure", "cube_value"),
        source_totals.unpivot(list(COHORT_WEEK), measures, "measure", "source_value"),
    )


def check_dimension_totals(
    cube: DataFrame, sends: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return cohorts and weeks whose send counts differ between the cube and the send log.

    The log is grouped by the `cohort_flag` assigned at ingestion, so this also detects leads whose
    source has since been reassigned to the other cohort.
    """
    eligible = eligible_sends(sends)
    sends_per_lead = eligible.groupBy("lead_id").count()
    with_cohort = sends_per_lead.join(
        leads.select("lead_id", "cohort_flag"), "lead_id", "left"
    )

    def select_counts(
        df: DataFrame, dimension: str, value_expr: str, count_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{dimension}' AS dimension",
            f"CAST({value_expr} AS STRING) AS dimension_value",
            count_expr,
        )

    cube_counts = cube.selectExpr(
        "stack(2, 'cohort', cohort_type, 'week', CAST(send_week AS STRING))"
        " AS (dimension, dimension_value)",
        "sends AS cube_sends",
    )
    return union_and_sum(
        ["dimension", "dimension_value"],
        cube_counts,
        select_counts(with_cohort, "cohort", "cohort_flag", "count AS source_sends"),
        select_counts(
            eligible, "week", "trunc(send_date, 'week')", "1 AS source_sends"
        ),
    ).filter("cube_sends <> source_sends")
