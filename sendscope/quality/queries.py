"""Predefined data quality queries for a newly built cube and its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendscope.operators.cube import build_cube
from sendscope.presets import AS_OF, REPORT_WINDOW, YEAR_END, YEAR_START, load_cube
from sendscope.quality import audit, checks, gate
from sendscope.sources.scratch import materialize
from sendscope.sources.warehouse import Warehouse


def check_total_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send count mismatch between the cube and the send log, if any."""
    warehouse = Warehouse(spark, data_dir)
    return checks.check_total_sends(build_cube(*warehouse.star), warehouse.sends)


def check_duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate send IDs."""
    return checks.check_duplicate_sends(Warehouse(spark, data_dir).sends)


def check_industry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the "other" industry's share of sends if it exceeds 30%."""
    return checks.check_industry_coverage(load_cube(spark, data_dir))


def check_source_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources with no cohort mapping among leads created in the last 90 days."""
    return checks.check_source_mapping(Warehouse(spark, data_dir).leads, AS_OF)


def check_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes whose totals differ between the cube and the send log."""
    warehouse = Warehouse(spark, data_dir)
    return checks.check_outcome_totals(build_cube(*warehouse.star), warehouse.sends)


def check_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts and weeks whose send counts differ between the cube and the send log."""
    warehouse = Warehouse(spark, data_dir)
    return checks.check_dimension_totals(
        build_cube(*warehouse.star), warehouse.sends, warehouse.leads
    )


def cohort_flag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources with leads whose ingestion-time cohort differs from their current cohort."""
    return audit.find_cohort_flag_drift(Warehouse(spark, data_dir).leads)


def check_window_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any send count mismatch between the cube and the send log for this year's weeks."""
    warehouse = Warehouse(spark, data_dir)
    cube = build_cube(*warehouse.star, start=YEAR_START, end=YEAR_END)
    return checks.check_window_sends(cube, warehouse.sends, YEAR_START, YEAR_END)


def dates_without_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return send dates whose week is missing from the cube, regardless of send status."""
    warehouse = Warehouse(spark, data_dir)
    return checks.find_missing_dates(warehouse.sends, build_cube(*warehouse.star))


def all_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations of all ten standard checks in a single DataFrame."""
    warehouse = Warehouse(spark, data_dir)
    cube = materialize(build_cube(*warehouse.star))
    return gate.all_violations(
        gate.build_standard_checks(cube, warehouse.sends, warehouse.leads, AS_OF)
    )


def reconciliation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail status of each check required for the report window."""
    warehouse = Warehouse(spark, data_dir)
    start, end = REPORT_WINDOW
    cube = materialize(build_cube(*warehouse.star, start=start, end=end))
    required = gate.build_window_checks(cube, warehouse.sends, start, end)
    return gate.summarize_checks(gate.all_violations(required), list(required)).drop(
        "check_no"
    )
