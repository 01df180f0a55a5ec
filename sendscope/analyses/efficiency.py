"""Send-to-opportunity conversion efficiency by cohort, cell and source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from sendscope.dimensions import CELL, COHORTS
from sendscope.functions.ratios import exact_product, percent, share
from sendscope.operators.filters import filter_trailing_weeks, filter_week_range
from sendscope.operators.metrics import (
    emails_per_opp,
    headline_metrics,
    filter_min_sample,
    pivot_cohorts,
    sum_counts,
)
from sendscope.operators.windows import asc_nulls_last, with_group_totals

# Opportunities are rare, so a cell needs this minimum sample size for its rate to be reliable.
MIN_CELL_SENDS = 50_000
MIN_CELL_OPPS = 10

_YIELD_COLUMNS = ("sends", "opportunities")


def cohort_efficiency(
    cube: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute emails per opportunity for each cohort, most efficient first."""
    return (
        sum_counts(filter_week_range(cube, start, end), ["cohort_type"])
        .select(
            "cohort_type",
            col("sends").alias("total_sends"),
            col("human_replies").alias("total_replies"),
            col("opportunities").alias("total_opps"),
            *headline_metrics(),
        )
        .orderBy(*asc_nulls_last("emails_per_opp", "cohort_type"))
    )


def cells_with_min_sample(cube: DataFrame, min_sends: int, min_opps: int) -> DataFrame:
    """Return efficiency metrics for each cell that meets the minimum sample size."""
    return filter_min_sample(sum_counts(cube, CELL), min_sends, min_opps).select(
        *CELL,
        "sends",
        col("opportunities").alias("opps"),
        emails_per_opp(),
        percent("opportunities", "sends", 4).alias("opp_rate_pct"),
    )


def top_cells(
    cube: DataFrame,
    start: date | None = None,
    min_sends: int = MIN_CELL_SENDS,
    min_opps: int = MIN_CELL_OPPS,
    k: int = 20,
) -> DataFrame:
    """Return the `k` cells with the fewest emails per opportunity, breaking ties by cell key.

    Only cells that meet the minimum sample size are ranked.
    """
    cells = cells_with_min_sample(filter_week_range(cube, start), min_sends, min_opps)
    return cells.orderBy(*asc_nulls_last("emails_per_opp", *CELL)).limit(k)


def recipient_by_cohort(
    cube: DataFrame, as_of: date | None = None, weeks: int = 4
) -> DataFrame:
    """Return send volume and human reply rate per recipient class, pivoted by cohort."""
    recent = filter_trailing_weeks(cube, as_of, weeks)
    columns = [col("recipient_class")]
    for cohort in COHORTS:
        rate = percent(f"{cohort}_human_replies", f"{cohort}_sends", 3)
        columns += [col(f"{cohort}_sends"), rate.alias(f"{cohort}_hrr_pct")]
    pivoted = pivot_cohorts(recent, ["recipient_class"], ["sends", "human_replies"])
    return pivoted.select(*columns).orderBy(*asc_nulls_last("recipient_class"))


def cohort_gap_trend(cube: DataFrame) -> DataFrame:
    """Compute the weekly intent-to-prospecting conversion ratio and intent's share of sends."""
    weekly = pivot_cohorts(
        cube.filter("send_week IS NOT NULL"), ["send_week"], _YIELD_COLUMNS
    )
    intent_rate = share("intent_opportunities", "intent_sends")
    prospecting_rate = share("prospecting_opportunities", "prospecting_sends")
    return weekly.select(
        "send_week",
        *(f"{cohort}_sends" for cohort in COHORTS),
        *(
            emails_per_opp(f"{cohort}_sends", f"{cohort}_opportunities").alias(
                f"{cohort}_emails_per_opp"
            )
            for cohort in COHORTS
        ),
        try_divide(intent_rate, prospecting_rate).alias("gap_ratio"),
        share("100 * intent_sends", "intent_sends + prospecting_sends").alias(
            "intent_share_pct"
        ),
    )


def outlier_cells(
    cube: DataFrame, min_multiple: float, min_sends: int, min_opps: int
) -> DataFrame:
    """Return cells with at least `min_multiple` times their cohort's rate, with cohort totals.

    Only cells that meet the minimum sample size are returned, but the totals cover all cells.
    """
    cells = with_group_totals(
        sum_counts(cube, CELL, _YIELD_COLUMNS),
        "cohort",
        ["cohort_type"],
        _YIELD_COLUMNS,
    )
    is_outlier = exact_product("opportunities", "cohort_sends") >= exact_product(
        min_multiple, "cohort_opportunities", "sends"
    )
    return filter_min_sample(cells, min_sends, min_opps).filter(
        is_outlier & (col("cohort_opportunities") > 0)
    )


def efficiency_outliers(
    cube: DataFrame,
    min_multiple: float = 5,
    min_sends: int = MIN_CELL_SENDS,
    min_opps: int = MIN_CELL_OPPS,
) -> DataFrame:
    """Return cells that convert at least `min_multiple` times as well as their cohort's average."""
    multiple = share("opportunities", "sends") / share(
        "cohort_opportunities", "cohort_sends"
    )
    return outlier_cells(cube, min_multiple, min_sends, min_opps).select(
        *CELL, *_YIELD_COLUMNS, multiple.alias("multiple")
    )


def opportunity_concentration(cube: DataFrame) -> DataFrame:
    """Compute each cohort's cumulative share of sends and opportunities, best cells first.

    A cell's cumulative shares include all cells in its cohort with an equal or higher conversion
    rate.
    """
    cells = with_group_totals(
        sum_counts(cube, CELL, _YIELD_COLUMNS),
        "cohort",
        ["cohort_type"],
        _YIELD_COLUMNS,
    )
    rate_window = Window.partitionBy("cohort_type").orderBy(
        share("opportunities", "sends").desc()
    )

    def cumulative_pct(column: str) -> Column:
        pct = try_divide(100 * F.sum(column).over(rate_window), col(f"cohort_{column}"))
        return pct.alias(f"cumulative_{column}_pct")

    return cells.select(*CELL, *_YIELD_COLUMNS, *map(cumulative_pct, _YIELD_COLUMNS))


def source_kill_review(cube: DataFrame, min_sends: int = MIN_CELL_SENDS) -> DataFrame:
    """Assign a verdict to each cell of every source that converts below its cohort's rate.

    A low source average can hide a good cell, which dropping the source would lose. The verdict
    is `keep` at or above the cohort's rate, `drag` below it, and `too_small` under `min_sends`.
    """
    cells = with_group_totals(
        sum_counts(cube, CELL, _YIELD_COLUMNS),
        "cohort",
        ["cohort_type"],
        _YIELD_COLUMNS,
    )
    cells = with_group_totals(
        cells, "source", ["cohort_type", "lead_source"], _YIELD_COLUMNS
    )

    def is_below_cohort_rate(prefix: str) -> Column:
        scaled_opps = exact_product(f"{prefix}opportunities", "cohort_sends")
        return scaled_opps < exact_product("cohort_opportunities", f"{prefix}sends")

    verdict = (
        when(col("sends") < min_sends, "too_small")
        .when(is_below_cohort_rate(""), "drag")
        .otherwise("keep")
    )
    return cells.filter(is_below_cohort_rate("source_")).select(
        *CELL,
        *_YIELD_COLUMNS,
        share("100 * opportunities", "sends").alias("cell_rate_pct"),
        share("100 * source_opportunities", "source_sends").alias("source_rate_pct"),
        share("100 * cohort_opportunities", "cohort_sends").alias("cohort_rate_pct"),
        verdict.alias("verdict"),
    )
