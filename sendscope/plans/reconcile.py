"""Data quality audits that write their findings to tables for follow-up."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sendscope.operators.cube import build_cube
from sendscope.quality import audit, gate
from sendscope.quality.checks import aggregate_daily_counts
from sendscope.session import map_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import VersionedTable
from sendscope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation results: one `summary` row per check, and all `violations`."""

    summary: DataFrame
    violations: DataFrame

    def raise_on_failure(self) -> None:
        gate.raise_on_violations(self.violations)


def run_reconciliation(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    as_of: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    cube: DataFrame | None = None,
    *,
    strict: bool = False,
) -> Reconciliation:
    """Run the ten standard checks as one job and write violations to `<output>/violations`.

    The checks run against `cube` if provided; otherwise a cube is built once and shared by all.
    `strict` adds checks on outcome totals and on totals per cohort and week.
    """
    spark = sends.sparkSession
    table = VersionedTable(spark, f"{output}/violations")
    cube_to_check = (
        build_cube(sends, leads, senders, settings) if cube is None else cube
    )
    with ScratchDir(spark) as scratch:
        cube, daily_counts = map_concurrently(
            spark, scratch.materialize, [cube_to_check, aggregate_daily_counts(sends)]
        )
        checks = gate.build_standard_checks(
            cube, sends, leads, as_of, settings, daily_counts
        )
        if strict:
            checks = {**checks, **gate.build_strict_checks(cube, sends, leads)}
        violations = table.overwrite(
            gate.all_violations(checks), notes={"as_of": as_of}
        ).read()
    return Reconciliation(gate.summarize_checks(violations, list(checks)), violations)


def validate_source_tables(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Count the rows that violate each documented rule, and write them to `<output>/offenders`.

    Raises `SchemaError` before reading any rows if a table does not match its expected schema.
    """
    tables = Warehouse(spark, root, verify=True).star
    violations = VersionedTable(spark, f"{output}/offenders").overwrite(
        audit.find_rule_violations(*tables)
    )
    return audit.summarize_rule_violations(violations.read(), *tables)


def explain_exclusions(
    sends: DataFrame, leads: DataFrame, senders: DataFrame, output: str
) -> DataFrame:
    """Count all send rows by week and exclusion reason.

    Sends excluded only for a missing lead or account are written to `<output>/orphans` for repair.
    """
    sends_with_reason = audit.with_exclusion_reason(sends, leads, senders)
    orphans = sends_with_reason.filter(col("reason").isin(*audit.ORPHAN_REASONS))
    VersionedTable(sends.sparkSession, f"{output}/orphans").overwrite(orphans)
    return audit.exclusion_breakdown(sends_with_reason)
