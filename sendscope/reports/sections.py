"""Report sections. Each covers the weeks whose Monday falls between `start` and `end`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from sendscope.analyses import decay, efficiency, routing
from sendscope.dimensions import CELL, CELL_WEEK, COHORT_WEEK, PLATFORM, SOURCE
from sendscope.functions.ratios import share
from sendscope.functions.weeks import last_settled_week, monday_of
from sendscope.operators.filters import filter_week_range
from sendscope.operators.joins import null_safe_join
from sendscope.operators.metrics import headline_metrics, sum_counts, union_all
from sendscope.operators.windows import asc_nulls_last, rank_by_rate

# Grouping keys for the three sections of the weekly report.
SUMMARY_KEYS = {
    "snapshot": (),
    "cohort_split": ("cohort_type",),
    "weekly_trend": ("cohort_type", "send_week"),
}
SUMMARY_COUNTS = ("sends", "human_replies", "opportunities", "bounces")


@dataclass(frozen=True)
class Thresholds:
    """Minimum thresholds for reporting a finding. The defaults assume millions of sends per week.

    Attributes:
        cell_sends: Minimum sends in the window for a cell to be listed as efficient.
        cell_opps: Minimum opportunities in the window for a cell to be listed as efficient.
        standout_multiple: Multiple of the cohort's rate at which a cell counts as an outlier.
        industry_sends: Minimum sends in the window for a platform to be ranked in an industry.
        cell_weekly_sends: Minimum sends for a cell's week to be included in decay detection.
        source_weekly_sends: Minimum sends for a source's week to count toward a decline streak.
    """

    cell_sends: int = efficiency.MIN_CELL_SENDS
    cell_opps: int = efficiency.MIN_CELL_OPPS
    standout_multiple: float = 5
    industry_sends: int = routing.MIN_GROUP_SENDS
    cell_weekly_sends: int = decay.MIN_WEEKLY_SENDS
    source_weekly_sends: int = decay.MIN_WEEKLY_SENDS


DEFAULT_THRESHOLDS = Thresholds()


def summary(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the four summary counts by `keys` and add the three headline metrics."""
    return sum_counts(cube, keys, SUMMARY_COUNTS).select("*", *headline_metrics())


def build_summary_section(
    name: str, cube: DataFrame, start: date, end: date
) -> DataFrame:
    """Build a section from `SUMMARY_KEYS`, sorted by key. Only the snapshot combines cohorts."""
    keys = SUMMARY_KEYS[name]
    section = summary(filter_week_range(cube, start, end), keys)
    return section.orderBy(*asc_nulls_last(*keys)) if keys else section


def build_summary_sections(
    cube: DataFrame, start: date, end: date
) -> dict[str, DataFrame]:
    return {
        name: build_summary_section(name, cube, start, end) for name in SUMMARY_KEYS
    }


def source_breakdown(cube: DataFrame, start: date, end: date) -> DataFrame:
    """Rank lead sources by opportunity rate within each cohort, never across cohorts."""
    sources = sum_counts(
        filter_week_range(cube, start, end),
        ["cohort_type", "lead_source"],
        ["sends", "human_replies", "opportunities"],
    )
    rank = rank_by_rate("opportunities", ["cohort_type"]).alias("rank_in_cohort")
    return sources.select("*", *headline_metrics(), rank)


def best_combinations(
    cube: DataFrame,
    start: date,
    end: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    k: int = 20,
) -> DataFrame:
    """Return the `k` cells per cohort with the fewest emails per opportunity, ranked in `place`.

    Cells below the minimum sample size are excluded.
    """
    cells = efficiency.cells_with_min_sample(
        filter_week_range(cube, start, end), thresholds.cell_sends, thresholds.cell_opps
    )
    rank_window = Window.partitionBy("cohort_type").orderBy(
        *asc_nulls_last("emails_per_opp", *CELL[1:])
    )
    return cells.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )


def patterns(
    cube: DataFrame, start: date, end: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find cells with weekly reply rate drops (`decay`) or outlier opportunity rates (`standout`).

    `cube` should include 12 weeks of history before `start` to compute the decay baseline.
    """
    alerts = decay.cell_decay_alerts(cube, min_sends=thresholds.cell_weekly_sends)
    decaying = filter_week_range(alerts, start, end).filter("status = 'decay'")
    outliers = efficiency.outlier_cells(
        filter_week_range(cube, start, end),
        thresholds.standout_multiple,
        thresholds.cell_sends,
        thresholds.cell_opps,
    )
    return union_all(
        [
            decaying.selectExpr(
                "'decay' AS kind",
                *CELL,
                "send_week",
                "hrr_pct AS observed_pct",
                "baseline AS expected_pct",
            ),
            outliers.select(
                lit("standout").alias("kind"),
                *CELL,
                share("100 * opportunities", "sends").alias("observed_pct"),
                share("100 * cohort_opportunities", "cohort_sends").alias(
                    "expected_pct"
                ),
            ),
        ]
    )


def recommendations(
    cube: DataFrame, start: date, end: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return sources still declining in the window's last week, and suggested platform migrations.

    `cube` should include two weeks of history before `start`, since a streak can begin earlier.
    """
    streaks = decay.source_decline_streaks(cube, thresholds.source_weekly_sends)
    declining = filter_week_range(streaks, max(start, monday_of(end)), end).filter(
        "flagged"
    )
    migrations = routing.sender_migration_impact(filter_week_range(cube, start, end))
    return union_all(
        [
            declining.selectExpr(
                "cohort_type", "'review_source' AS action", "lead_source AS subject"
            ),
            migrations.selectExpr(
                "cohort_type",
                "'move_platform' AS action",
                "from_esp AS subject",
                "to_esp AS target",
                "impact_low",
                "impact_high",
            ),
        ]
    )


def build_settled_sections(
    settled_cube: DataFrame,
    start: date,
    end: date,
    rates_through: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, DataFrame]:
    """Build the five settled report sections. Decay detection uses only fully settled weeks.

    `settled_cube` should include 12 weeks of history before `start`.
    """
    window_cube = filter_week_range(settled_cube, start, end)
    rank = when(col("sends") > 0, rank_by_rate("opportunities", ["cohort_type"]))

    def build_section(keys: Sequence[str], ranked: bool = False) -> DataFrame:
        totals = sum_counts(
            window_cube,
            keys,
            ["volume_sends", "sends", "human_replies", "opportunities"],
        )
        return totals.select(
            "*",
            *headline_metrics(),
            (rank if ranked else lit(None).cast("int")).alias("rank_in_cohort"),
            lit(rates_through).alias("rates_through"),
        )

    fully_settled = filter_week_range(
        settled_cube, end=last_settled_week(rates_through, 0)
    )
    alerts = decay.cell_decay_alerts(
        fully_settled, min_sends=thresholds.cell_weekly_sends
    )
    decaying = alerts.filter("status = 'decay'").select(*CELL_WEEK)
    return {
        "cohort_split": build_section(["cohort_type"]),
        "weekly_trend": build_section(COHORT_WEEK),
        "sender_performance": build_section(PLATFORM, ranked=True),
        "source_breakdown": build_section(SOURCE, ranked=True),
        "decay": null_safe_join(
            build_section(CELL_WEEK), decaying, CELL_WEEK, "left_semi"
        ),
    }
