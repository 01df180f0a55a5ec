"""Backfill historical weekly reports and restate those whose figures have changed.

Weeks are processed in batches. Each batch writes its report sections before committing to the
ledger. The ledger records which version of each section readers see, so a week's three sections
are published, updated and withdrawn atomically.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, when
from pyspark.sql.types import StructType

from sendscope.dimensions import COHORT_WEEK, COHORTS
from sendscope.functions.weeks import week_of
from sendscope.operators.cube import build_cube
from sendscope.operators.filters import eligible_sends, is_sent_in_weeks
from sendscope.operators.metrics import union_and_sum
from sendscope.plans.ingest import collect_send_weeks
from sendscope.plans.stored_cube import CubeInputs
from sendscope.reports.sections import SUMMARY_COUNTS, SUMMARY_KEYS, summary
from sendscope.session import map_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import (
    UNDATED_LABEL,
    Partitioning,
    Version,
    VersionedTable,
    partition_by_week,
    create_empty_df,
)

WEEKS_PER_BATCH = 52

LEDGER_SCHEMA = (
    "send_week date, source_sends bigint, cube_sends bigint, repeated_ids bigint,"
    " published boolean, held_back_for string"
)


def reconcile_by_week(
    cube: DataFrame, sends: DataFrame, known_weeks: DataFrame
) -> DataFrame:
    """Run the report's reconciliation checks per week and return the results as ledger rows.

    Every week in `known_weeks` gets a row, even if it no longer has any eligible sends.
    """
    source_counts = (
        eligible_sends(sends)
        .groupBy(week_of("send_date").alias("send_week"), "send_id")
        .count()
        .selectExpr(
            "send_week", "count AS source_sends", "if(count > 1, 1, 0) AS repeated_ids"
        )
    )
    cube_counts = cube.selectExpr(
        "send_week",
        "sends AS cube_sends",
        f"if(cohort_type IN {COHORTS}, 0, sends) AS leaked_sends",
    )
    reasons = concat_ws(
        ", ",
        when(col("source_sends") != col("cube_sends"), "totals differ"),
        when(col("leaked_sends") != 0, "cohorts do not add up"),
        when(col("repeated_ids") > 0, "repeated send ids"),
        when(col("source_sends") == 0, "no eligible sends"),
    )
    return (
        union_and_sum(
            ["send_week"], source_counts, cube_counts, known_weeks.select("send_week")
        )
        .withColumns(
            {"published": reasons == "", "held_back_for": nullif(reasons, lit(""))}
        )
        .drop("leaked_sends")
    )


class ReportArchive:
    """Weekly reports under `root`: one table per section and a ledger of reconciliation results."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._sections = {
            name: VersionedTable(spark, f"{root}/{name}") for name in SUMMARY_KEYS
        }
        self._ledger = VersionedTable(spark, f"{root}/ledger")
        self._changes = VersionedTable(spark, f"{root}/changes")

    def ledger(self) -> DataFrame:
        """Return each week's totals, publication status and any reasons it was held back."""
        return self._ledger.read()

    def section(self, name: str) -> DataFrame:
        """Return the named section of all published reports, identified by `report_week`."""
        return self._read(name, self._ledger.current())

    def changes(self) -> DataFrame:
        """Return every week changed by `restate`, with its totals and ledger version (`edition`)."""
        return self._changes.read(self._ledger.notes().get("restatements", []))

    def backfill(
        self,
        sends: DataFrame,
        leads: DataFrame,
        senders: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        weeks_per_step: int = WEEKS_PER_BATCH,
    ) -> ReportArchive:
        """Publish missing weeks, retrying any that previously failed reconciliation.

        An interruption loses at most one batch of work.
        """
        self._create()
        published = self._published(self._ledger.current())
        send_weeks = collect_send_weeks(eligible_sends(sends)) - {None}
        for weeks in _batch_weeks(
            [week for week in send_weeks if str(week) not in published], weeks_per_step
        ):
            batch_sends = sends.filter(is_sent_in_weeks(weeks))
            ledger_draft = self._revise(
                batch_sends, leads, senders, settings, list(map(str, weeks))
            )
            self._ledger.commit(ledger_draft, ledger_draft.notes | {"inputs": {}})
        return self

    def restate(
        self, inputs: CubeInputs, weeks_per_step: int = WEEKS_PER_BATCH
    ) -> DataFrame:
        """Update reports to match a fresh backfill from `inputs`, rewriting only those that differ.

        Only weeks whose sends or leads changed since the last restatement are read and reconciled.
        Returns each week's totals before and after, and its `action`: `restated`, `unchanged`,
        `released`, `withdrawn` or `held`.
        """
        self._create()
        before = self._ledger.current()
        input_state = inputs.state()
        changed_weeks = inputs.weeks_changed_since(before.notes.get("inputs", {}))
        if changed_weeks is None:
            changed_weeks = inputs.weeks() | set(before.folders)
        for weeks in _batch_weeks(changed_weeks - {UNDATED_LABEL}, weeks_per_step):
            ledger_draft = self._revise(*inputs.star(weeks), inputs.settings, weeks)
            self._ledger.commit(
                ledger_draft, ledger_draft.notes | self._record_changes(ledger_draft)
            )
        if self._ledger.notes().get("inputs") != input_state:
            metadata = self._ledger.notes() | {"inputs": input_state}
            self._ledger.replace_partitions(self.ledger(), [], metadata)
        return self._differences(before, self._ledger.current())

    def _create(self) -> None:
        if not self._ledger.exists():
            counts_ddl = ", ".join(
                f"{count_col} bigint" for count_col in SUMMARY_COUNTS
            )
            schema_ddl = (
                f"report_week date, cohort_type string, send_week date, {counts_ddl}"
            )
            empty_cube = create_empty_df(self._spark, StructType.fromDDL(schema_ddl))
            for name, table in self._sections.items():
                table.create(
                    _build_section(name, empty_cube).schema,
                    partition_by_week("report_week"),
                )
            self._ledger.create(
                StructType.fromDDL(LEDGER_SCHEMA), partition_by_week("send_week")
            )

    def _version_of(self, name: str, ledger_version: Version) -> Version:
        return self._sections[name].version(
            ledger_version.notes.get("sections", {}).get(name, 1)
        )

    def _read(
        self, name: str, ledger_version: Version, weeks: list[str] | None = None
    ) -> DataFrame:
        return self._sections[name].read(weeks, self._version_of(name, ledger_version))

    def _published(self, ledger_version: Version) -> dict[str, str]:
        """Map each published week to its snapshot partition directory."""
        return self._version_of("snapshot", ledger_version).folders

    def _revise(
        self,
        sends: DataFrame,
        leads: DataFrame,
        senders: DataFrame,
        settings: Settings,
        weeks: list[str],
    ) -> Version:
        """Write section changes for `weeks` and return the draft ledger version to publish them."""
        ledger_version = self._ledger.current()
        published_trend = self._read("weekly_trend", ledger_version, weeks)
        counts_df = build_cube(sends, leads, senders, settings, dimensions=COHORT_WEEK)
        with ScratchDir(self._spark) as scratch:
            cube = scratch.materialize(counts_df.select(*COHORT_WEEK, *SUMMARY_COUNTS))
            reconciliation = scratch.materialize(
                reconcile_by_week(cube, sends, self._ledger.read(weeks))
            )
            valid_weeks = _collect_weeks(reconciliation.filter("published"))
            # The trend has the finest grain, so comparing it detects changes in any section.
            combined = cube.union(published_trend.select(*cube.columns))
            changed_weeks = _collect_weeks(
                combined.groupBy(*cube.columns).count().filter("count = 1")
            )
            weeks_to_write = valid_weeks & changed_weeks
            failed_weeks = set(weeks) - valid_weeks
            report_cube = cube.filter(_is_in_weeks(weeks_to_write)).withColumn(
                "report_week", col("send_week")
            )

            def write_section(name: str) -> int:
                table = self._sections[name]
                base_version = self._version_of(name, ledger_version)
                section_df = _build_section(name, report_cube)
                table.commit(
                    table.draft_partitions(
                        section_df, weeks_to_write | failed_weeks, base_version
                    )
                )
                return table.current().number

            section_versions = map_concurrently(
                self._spark, write_section, SUMMARY_KEYS
            )
            metadata = ledger_version.notes | {
                "sections": dict(zip(SUMMARY_KEYS, section_versions, strict=True))
            }
            return replace(
                self._ledger.draft_partitions(reconciliation, weeks), notes=metadata
            )

    def _record_changes(self, ledger_draft: Version) -> dict[str, list[str]]:
        """Write the diff for `ledger_draft` and return the metadata that exposes it in `changes`."""
        changes_df = (
            self._differences(self._ledger.current(), ledger_draft)
            .filter("action NOT IN ('unchanged', 'held')")
            .withColumn("edition", lit(ledger_draft.number))
        )
        self._changes.create(changes_df.schema, Partitioning("of_edition", "edition"))
        self._changes.replace_partitions(changes_df, [str(ledger_draft.number)])
        return {
            "restatements": [
                *ledger_draft.notes.get("restatements", []),
                str(ledger_draft.number),
            ]
        }

    def _differences(self, before: Version, after: Version) -> DataFrame:
        def read_totals(ledger_version: Version, suffix: str) -> DataFrame:
            snapshots = self._read("snapshot", ledger_version)
            return snapshots.selectExpr(
                "report_week AS send_week",
                f"sends AS sends_{suffix}",
                f"human_replies AS replies_{suffix}",
                f"opportunities AS opps_{suffix}",
            )

        old_partitions = self._published(before)
        new_partitions = self._published(after)
        action = (
            when(
                _is_in_weeks(dict(old_partitions.items() & new_partitions.items())),
                "unchanged",
            )
            .when(
                _is_in_weeks(old_partitions.keys() & new_partitions.keys()), "restated"
            )
            .when(_is_in_weeks(new_partitions), "released")
            .when(_is_in_weeks(old_partitions), "withdrawn")
            .otherwise("held")
        )
        ledgers = self._ledger.read(version=before).union(
            self._ledger.read(version=after)
        )
        weeks = ledgers.filter("source_sends > 0").select("send_week").distinct()
        comparison_cols = map(
            "_".join, product(("sends", "replies", "opps"), ("before", "after"))
        )
        return (
            weeks.join(read_totals(before, "before"), "send_week", "left")
            .join(read_totals(after, "after"), "send_week", "left")
            .select("send_week", action.alias("action"), *comparison_cols)
        )


def _build_section(name: str, cube: DataFrame) -> DataFrame:
    return summary(cube, ["report_week", *SUMMARY_KEYS[name]])


def _batch_weeks(weeks: Collection, batch_size: int) -> list[list]:
    return [
        sorted(weeks)[start : start + batch_size]
        for start in range(0, len(weeks), batch_size)
    ]


def _is_in_weeks(weeks: Collection[str]) -> Column:
    return col("send_week").cast("string").isin(list(weeks))


def _collect_weeks(df: DataFrame) -> set[str]:
    return {str(row.send_week) for row in df.select("send_week").distinct().collect()}
