"""Predefined report queries for the last three weeks. They skip the quality gate and publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sendscope.analyses import decay, efficiency, routing
from sendscope.dimensions import CELL, PLATFORM, SOURCE
from sendscope.functions.weeks import weeks_before
from sendscope.presets import REPORT_WINDOW, SMALL_VOLUME, load_cube
from sendscope.reports import sections, tables
from sendscope.sources.scratch import materialize


def _load_window_cube(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("cohort_type",),
    history_weeks: int = 0,
) -> DataFrame:
    start, end = REPORT_WINDOW
    return load_cube(
        spark, data_dir, [*keys, "send_week"], weeks_before(start, history_weeks), end
    )


def report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report window's totals and headline metrics."""
    return sections.build_summary_section(
        "snapshot", _load_window_cube(spark, data_dir), *REPORT_WINDOW
    )


def report_cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report window's totals and headline metrics per cohort."""
    return sections.build_summary_section(
        "cohort_split", _load_window_cube(spark, data_dir), *REPORT_WINDOW
    )


def report_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report window's totals and headline metrics per cohort and week."""
    return sections.build_summary_section(
        "weekly_trend", _load_window_cube(spark, data_dir), *REPORT_WINDOW
    )


def report_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot formatted for display."""
    return tables.format_snapshot_table(report_snapshot(spark, data_dir))


def report_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort split formatted for display."""
    return tables.format_cohort_table(report_cohort_split(spark, data_dir))


def report_display_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted snapshot and cohort tables, with one row per table cell."""
    cohorts = materialize(
        sections.summary(_load_window_cube(spark, data_dir), ["cohort_type"])
    )
    return tables.display_tables(sections.summary(cohorts, []), cohorts)


def report_sender_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by opportunity rate within each cohort."""
    return routing.sender_ranking(_load_window_cube(spark, data_dir, PLATFORM))


def report_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lead sources by opportunity rate within each cohort."""
    return sections.source_breakdown(
        _load_window_cube(spark, data_dir, SOURCE), *REPORT_WINDOW
    )


def report_best_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most efficient cells per cohort."""
    return sections.best_combinations(
        _load_window_cube(spark, data_dir, CELL), *REPORT_WINDOW, SMALL_VOLUME
    )


def report_recipient_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both cohorts' send volume and reply rate per recipient class."""
    cube = _load_window_cube(spark, data_dir, ["cohort_type", "recipient_class"])
    return efficiency.recipient_by_cohort(cube)


def report_industry_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by reply rate within each cohort and industry."""
    cube = _load_window_cube(spark, data_dir, [*PLATFORM, "industry"])
    return routing.industry_sender_ranking(cube, min_sends=SMALL_VOLUME.industry_sends)


def report_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells with a decaying reply rate or an unusually high opportunity rate."""
    cube = materialize(_load_window_cube(spark, data_dir, CELL, decay.HISTORY_WEEKS))
    return sections.patterns(cube, *REPORT_WINDOW, SMALL_VOLUME)


def report_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead sources to review and suggested platform migrations."""
    cube = materialize(
        _load_window_cube(spark, data_dir, [*SOURCE, "sender_esp"], decay.MIN_DECLINES)
    )
    return sections.recommendations(cube, *REPORT_WINDOW, SMALL_VOLUME)
