"""Data quality gate: run groups of checks and fail the job on any violation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    to_json,
)

from sendscope.operators.filters import eligible_sends, filter_sends_by_week_range
from sendscope.operators.metrics import union_all
from sendscope.quality import checks
from sendscope.settings import DEFAULT_SETTINGS, Settings

Checks = Mapping[str, DataFrame]


class ReconciliationError(RuntimeError):
    """Raised when results do not reconcile with the source data and must not be published.

    Attributes:
        failures: Violation details for each failed check, keyed by check name.
    """

    def __init__(self, failures: Mapping[str, str]) -> None:
        self.failures = dict(failures)
        lines = [f"  {name}: {detail}" for name, detail in self.failures.items()]
        super().__init__("\n".join(["Reconciliation failed", *lines]))


def build_standard_checks(
    cube: DataFrame,
    sends: DataFrame,
    leads: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
    daily_counts: DataFrame | None = None,
) -> Checks:
    """Build the ten standard checks over the full history, in order.

    Pass a materialized `aggregate_daily_counts` result as `daily_counts` to avoid scanning the
    send log in three of them.
    """
    daily_counts = sends if daily_counts is None else daily_counts
    return {
        checks.TOTAL_SENDS: checks.check_total_sends(cube, daily_counts),
        checks.COHORT_SPLIT: checks.check_cohort_split(cube),
        checks.COHORT_DOMAIN: checks.check_cohort_domain(cube),
        checks.RECIPIENT_DOMAIN: checks.check_recipient_domain(cube),
        checks.DUPLICATE_SENDS: checks.check_duplicate_sends(sends),
        checks.DATE_COVERAGE: checks.check_date_coverage(cube, daily_counts, as_of),
        checks.EXCLUSIONS: checks.check_exclusions(cube, daily_counts),
        checks.RATE_BOUNDS: checks.check_rate_bounds(cube),
        checks.INDUSTRY_COVERAGE: checks.check_industry_coverage(cube, settings),
        checks.SOURCE_MAPPING: checks.check_source_mapping(
            leads, as_of, settings=settings
        ),
    }


def build_strict_checks(cube: DataFrame, sends: DataFrame, leads: DataFrame) -> Checks:
    """Build checks for stale outcomes and sends assigned to the wrong cohort or week.

    Both can occur even when total send counts match.
    """
    return {
        checks.OUTCOME_TOTALS: checks.check_outcome_totals(cube, sends),
        checks.DIMENSION_TOTALS: checks.check_dimension_totals(cube, sends, leads),
    }


def build_window_checks(
    cube: DataFrame, sends: DataFrame, start: date, end: date
) -> Checks:
    """Build the checks for a report window. Violations in other weeks do not block the report.

    Duplicate sends inflate both the cube and the log, so matching totals alone are not sufficient.
    """
    window_sends = eligible_sends(filter_sends_by_week_range(sends, start, end))
    return {
        checks.TOTAL_SENDS: checks.check_window_sends(cube, sends, start, end),
        checks.COHORT_SPLIT: checks.check_window_cohorts(cube, start, end),
        checks.DUPLICATE_SENDS: checks.check_duplicate_sends(window_sends),
    }


def all_violations(named_checks: Checks) -> DataFrame:
    """Union the violations of all checks into a `check_name` column and a JSON `detail` column."""

    def serialize_violations(name: str, df: DataFrame) -> DataFrame:
        payload = struct(*(column for column in df.columns if column != "check_name"))
        detail = to_json(payload, {"ignoreNullFields": "false"})
        return df.select(lit(name).alias("check_name"), detail.alias("detail"))

    return union_all(
        serialize_violations(name, df) for name, df in named_checks.items()
    )


def summarize_checks(violations: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """Return one row per check, in order, with its `violations` count and a `passed` flag."""
    check_counts = [
        struct(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            count_if(col("check_name") == name).alias("violations"),
        )
        for check_no, name in enumerate(check_names, start=1)
    ]
    summary = violations.agg(array(*check_counts).alias("tallies")).select(
        inline("tallies")
    )
    return summary.withColumn("passed", col("violations") == 0)


def summarize_strict_checks(
    violations: DataFrame, weekly_totals: DataFrame
) -> DataFrame:
    """Return one row for the standard gate and one per measure from `compare_weekly_totals`.

    `row_count` is 0 when an `item` passes. Measure rows also include the cube and source totals.
    """

    def summarize_measure(measure: str) -> DataFrame:
        return weekly_totals.filter(col("measure") == measure).agg(
            lit(measure).alias("item"),
            expr("count_if(cube_value <> source_value) AS row_count"),
            *(
                expr(f"nvl(sum({side}), 0) AS {side}")
                for side in ("cube_value", "source_value")
            ),
        )

    standard = violations.selectExpr(
        "'standard_gate' AS item", "least(count(*), 1) AS row_count"
    )
    return union_all([standard, *map(summarize_measure, checks.STRICT_MEASURES)])


def raise_on_violations(violations: DataFrame) -> None:
    """Raise `ReconciliationError` on any violation, collecting only one example per check."""
    failed = (
        violations.groupBy("check_name").agg(F.count("*"), F.min("detail")).collect()
    )
    if failed:
        raise ReconciliationError(
            {
                name: example if count == 1 else f"{count} rows, such as {example}"
                for name, count, example in sorted(failed)
            }
        )
