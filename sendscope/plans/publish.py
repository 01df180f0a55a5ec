"""Report publishing: run reconciliation, then write all sections atomically.

The cube is computed once and materialized. The quality gate and all sections read that copy, so
the published numbers are the ones that were validated.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sendscope.analyses import decay, efficiency, routing, settling
from sendscope.dimensions import COHORT_WEEK
from sendscope.functions.weeks import weeks_before
from sendscope.operators.cube import CubeRules, build_cube, build_settled_cube
from sendscope.operators.filters import filter_week_range
from sendscope.operators.metrics import union_all
from sendscope.plans.stored_cube import build_rule_metadata
from sendscope.quality import checks, gate
from sendscope.reports import sections
from sendscope.reports.sections import DEFAULT_THRESHOLDS, Thresholds
from sendscope.reports.tables import display_tables
from sendscope.session import map_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import DatasetBundle, VersionMetadata


def _window_metadata(start: date, end: date) -> dict[str, object]:
    if start > end:
        raise ValueError(f"The report window starts on {start}, after its end on {end}")
    return {"start": start, "end": end}


def _enforce_quality_gate(
    cube: DataFrame, sends: DataFrame, start: date, end: date, skip_checks: bool
) -> dict[str, object]:
    """Reconcile the window unless skipped, raising on violations, and return report metadata."""
    metadata = _window_metadata(start, end)
    if skip_checks:
        warnings.warn(
            "Reconciliation was skipped: this report is unverified", stacklevel=2
        )
    else:
        gate.raise_on_violations(
            gate.all_violations(gate.build_window_checks(cube, sends, start, end))
        )
    return metadata | {"reconciled": not skip_checks}


def publish_from_cube(
    cube: DataFrame,
    sends: DataFrame,
    start: date,
    end: date,
    output: str,
    *,
    skip_checks: bool = False,
    notes: VersionMetadata | None = None,
) -> DatasetBundle:
    """Publish the weekly report from a stored cube after reconciling it against `sends`."""
    gate_metadata = _enforce_quality_gate(cube, sends, start, end, skip_checks)
    return DatasetBundle(cube.sparkSession, output).publish(
        sections.build_summary_sections(cube, start, end),
        {**gate_metadata, **(notes or {})},
    )


def publish_weekly_report(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    start: date,
    end: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    skip_checks: bool = False,
) -> DatasetBundle:
    """Publish the snapshot, cohort split and weekly trend of a window, replacing the last report.

    Raises `ReconciliationError` and leaves `output` unchanged if the window does not reconcile.
    """
    window_cube = build_cube(
        sends, leads, senders, settings, start=start, end=end, dimensions=COHORT_WEEK
    )
    with ScratchDir(sends.sparkSession) as scratch:
        cube = scratch.materialize(window_cube)
        return publish_from_cube(
            cube, sends, start, end, output, skip_checks=skip_checks
        )


def publish_full_report(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    start: date,
    end: date,
    as_of: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    settle_days: int = settling.SETTLE_DAYS,
    skip_checks: bool = False,
) -> DatasetBundle:
    """Publish all twelve executive report sections, subject to the weekly report's quality gate.

    The report metadata records the window and the cutoff dates for rates and volume.
    """
    # Keep daily granularity for settled rates, and enough earlier weeks to detect decay.
    history_cube = build_cube(
        sends,
        leads,
        senders,
        settings,
        start=weeks_before(start, decay.HISTORY_WEEKS),
        extra_dimensions=["send_date"],
    )
    with ScratchDir(sends.sparkSession) as scratch:
        cube = scratch.materialize(history_cube)
        metadata = _enforce_quality_gate(
            cube, sends, start, end, skip_checks
        ) | _date_metadata(cube, as_of, settle_days)
        settled_rates = settling.settled_rates(cube, as_of, settle_days)
        datasets = _build_full_sections(cube, settled_rates, start, end, thresholds)
        return DatasetBundle(sends.sparkSession, output).publish(datasets, metadata)


def publish_from_stored_cube(
    cube: DataFrame,
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    start: date,
    end: date,
    as_of: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    settle_days: int = settling.SETTLE_DAYS,
) -> DatasetBundle:
    """Publish all twelve sections from a stored `cube`, subject to the strict quality gate.

    A stored cube can have correct send counts but miss late-arriving replies. In addition to the
    window checks, sends, replies and opportunities per cohort and week must therefore match totals
    recomputed from the log. The recomputation begins at `start` and also provides the daily data
    for settled rates; earlier history is not rebuilt.

    Pass or fail, `read_gate_findings` exposes the `verdicts`, the `differences` with both values,
    and the window checks' `violations`. Any difference or violation raises `ReconciliationError`,
    and the report is not published.
    """
    spark = sends.sparkSession
    metadata = _window_metadata(start, end)
    daily_dimensions = [*COHORT_WEEK, "send_date"]
    recomputed_cube = build_cube(
        sends, leads, senders, settings, start=start, dimensions=daily_dimensions
    )
    window_violations = gate.all_violations(
        gate.build_window_checks(cube, sends, start, end)
    )
    with ScratchDir(spark) as scratch:
        daily_cube, violations = map_concurrently(
            spark, scratch.materialize, [recomputed_cube, window_violations]
        )
        totals = checks.compare_weekly_totals(
            filter_week_range(cube, start, end),
            filter_week_range(daily_cube, start, end),
        )
        totals = scratch.materialize(totals)
        differences = totals.filter("cube_value <> source_value")
        check_results = gate.summarize_strict_checks(violations, totals)
        read_gate_findings(spark, output).publish(
            {
                "verdicts": check_results,
                "differences": differences,
                "violations": violations,
            },
            metadata,
        )
        gate.raise_on_violations(
            violations.union(gate.all_violations({checks.WEEKLY_OUTCOMES: differences}))
        )

        history_cube = filter_week_range(
            cube, weeks_before(start, decay.HISTORY_WEEKS), end
        )
        settled_rates = settling.settled_rates(daily_cube, as_of, settle_days)
        return DatasetBundle(spark, output).publish(
            _build_full_sections(history_cube, settled_rates, start, end, thresholds),
            metadata
            | {"reconciled": True}
            | _date_metadata(daily_cube, as_of, settle_days),
        )


def read_gate_findings(spark: SparkSession, output: str) -> DatasetBundle:
    """Return the findings of the latest strict quality gate run for the report in `output`."""
    return DatasetBundle(spark, f"{output}/gate")


def publish_settled_report(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    start: date,
    end: date,
    as_of: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    settle_days: int = settling.SETTLE_DAYS,
    active_accounts: bool = True,
    whole_weeks: bool = True,
) -> DatasetBundle:
    """Publish rates, rankings and decay alerts from settled sends, if the weekly gate passes.

    Unsettled sends are excluded because a week whose replies are still arriving would look like
    decay and favour the platform with the lowest volume that week. The report metadata records
    the cutoff dates for rates and volume.
    """
    spark = sends.sparkSession
    rules = CubeRules(as_of - timedelta(days=settle_days), active_accounts, whole_weeks)
    history_start = weeks_before(start, decay.HISTORY_WEEKS)
    cubes = [
        build_cube(
            sends,
            leads,
            senders,
            settings,
            start=start,
            end=end,
            dimensions=COHORT_WEEK,
        ),
        build_settled_cube(
            sends, leads, senders, rules, settings, start=history_start, end=end
        ),
    ]
    with ScratchDir(spark) as scratch:
        window_cube, settled_cube = map_concurrently(spark, scratch.materialize, cubes)
        metadata = _enforce_quality_gate(
            window_cube, sends, start, end, False
        ) | build_rule_metadata(settled_cube, rules)
        datasets = sections.build_settled_sections(
            settled_cube, start, end, rules.rates_through, thresholds
        )
        return DatasetBundle(spark, output).publish(
            datasets, metadata | {"as_of": as_of}
        )


def _date_metadata(
    daily_cube: DataFrame, as_of: date, settle_days: int
) -> dict[str, object]:
    return {
        "as_of": as_of,
        "rates_through": as_of - timedelta(days=settle_days),
        "volume_through": daily_cube.agg(F.max("send_date")).first()[0],
    }


def _build_full_sections(
    cube: DataFrame,
    settled_rates: DataFrame,
    start: date,
    end: date,
    thresholds: Thresholds,
) -> dict[str, DataFrame]:
    window_cube = filter_week_range(cube, start, end)
    summaries = sections.build_summary_sections(cube, start, end)
    return summaries | {
        "display_tables": display_tables(
            summaries["snapshot"], summaries["cohort_split"]
        ),
        "sender_performance": routing.sender_ranking(window_cube),
        "source_breakdown": sections.source_breakdown(cube, start, end),
        "best_combinations": sections.best_combinations(cube, start, end, thresholds),
        "recipient_behavior": efficiency.recipient_by_cohort(window_cube),
        "industry_hierarchy": routing.industry_sender_ranking(
            window_cube, min_sends=thresholds.industry_sends
        ),
        "patterns": sections.patterns(cube, start, end, thresholds),
        "recommendations": sections.recommendations(cube, start, end, thresholds),
        "settled_rates": filter_week_range(settled_rates, start, end),
    }


def union_sections(
    report: DatasetBundle, names: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    """Union published sections, with `section` and `keys` first. Missing key columns are null."""
    combined = union_all(
        report.read(name).withColumn("section", lit(name)) for name in names
    )
    return combined.select("section", *keys, *combined.drop("section", *keys).columns)


def union_summary_sections(report: DatasetBundle) -> DataFrame:
    """Union the three published summary sections into one DataFrame."""
    return union_sections(report, sections.SUMMARY_KEYS, COHORT_WEEK)


def build_manifest(report: DatasetBundle) -> DataFrame:
    """Read back each published `section` and return its `row_count`."""
    return union_all(
        report.read(name).agg(lit(name).alias("section"), count("*").alias("row_count"))
        for name in report.names()
    )
