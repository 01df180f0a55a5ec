"""A materialized cube, partitioned by week and refreshed incrementally.

The cube's metadata records which versions of the sends and leads it reflects. A refresh reads the
rows removed from and added to those tables since then, subtracts the counts of the removed rows
and adds those of the new rows. The result does not depend on the number or order of intervening
syncs and imports, or on whether a job was interrupted after one of them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from sendscope.functions.weeks import monday_of
from sendscope.operators.cube import CubeRules, build_cube, build_settled_cube
from sendscope.operators.deltas import (
    compute_lead_delta,
    compute_send_delta,
    summed_cube,
)
from sendscope.operators.signed import change
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.keyed import KeyedTable
from sendscope.sources.monthly import BY_MONTH, get_week_labels
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import (
    CUBE_BY_WEEK,
    RETAINED_VERSIONS,
    UNDATED_LABEL,
    VersionMetadata,
    VersionedTable,
    partition_by_week,
)

CUBE_TABLE = "cube"

# Metadata keys copied from the sends table to the cube.
_SHARED_METADATA_KEYS = ("synced_through", "internal_list")


class CubeInputs:
    """A snapshot of the cube's input tables in a store, unaffected by later merges."""

    def __init__(
        self,
        send_log: KeyedTable,
        leads: KeyedTable,
        senders: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.log = send_log
        self.leads = leads
        self.senders = senders
        self.settings = settings
        self._log_version = send_log.current()
        self._leads_version = leads.current()
        self._partitioning = send_log.partitioning()

    def state(self) -> dict[str, object]:
        """Return the metadata to save with a result for later change detection."""
        return {
            "basis": self._basis,
            "log_version": self._log_version.number,
            "leads_version": self._leads_version.number,
            **{key: self._log_version.notes.get(key) for key in _SHARED_METADATA_KEYS},
        }

    def delta_since(self, saved_state: VersionMetadata) -> DataFrame | None:
        """Return the signed counts that update a cube built at `saved_state`, or None if unknown.

        `cause` is `leads` where the lead of an existing send changed, and `sends` where the send
        itself changed. All other sends are excluded.
        """
        if not self._follows(saved_state):
            return None
        send_changes = self.log.changes_since(
            saved_state["log_version"], self._log_version
        )
        lead_changes = self.leads.changes_since(
            saved_state["leads_version"], self._leads_version
        )
        if send_changes is None or lead_changes is None:
            return None
        send_delta = compute_send_delta(
            send_changes, self._all_leads(), self.senders, self.settings
        )
        delta = send_delta.selectExpr("'sends' AS cause", "*")
        if lead_changes.isEmpty():
            return delta
        # Send changes were joined to the current leads, so join lead changes to the previous sends.
        previous_sends = self._earlier_sends(
            lead_changes, saved_state["log_version"], send_changes
        )
        lead_delta = compute_lead_delta(
            previous_sends, lead_changes, self.senders, self.settings
        )
        return delta.union(lead_delta.selectExpr("'leads' AS cause", "*"))

    def weeks_changed_since(self, saved_state: VersionMetadata) -> set[str] | None:
        """Return the weeks that may have changed since `saved_state`, or None if all may have."""
        if not self._follows(saved_state):
            return None
        changed_partitions = self._log_version.differs_from(
            self.log.version(saved_state["log_version"])
        )
        if changed_imports := self._leads_version.differs_from(
            self.leads.version(saved_state["leads_version"])
        ):
            imported_leads = self.leads.read(changed_imports, self._leads_version)
            new_leads = imported_leads.filter(
                col("added_in") > saved_state["leads_version"]
            )
            changed_partitions |= self.log.partitions_with(new_leads, "lead_id")
        return self._weeks_in(changed_partitions)

    def weeks(self) -> set[str]:
        return self._weeks_in(self._log_version.folders)

    def star(self, weeks: Collection[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the sends in `weeks`, along with all leads and sender accounts."""
        partitions = self._log_version.folders
        selected_partitions = {
            label
            for label in partitions
            if not self._weeks_in([label]).isdisjoint(weeks)
        }
        sends = self.log.read(selected_partitions, self._log_version)
        in_weeks = partition_by_week("send_date").label().isin(list(weeks))
        return sends.filter(in_weeks), self._all_leads(), self.senders

    @cached_property
    def _basis(self) -> list[str]:
        """A fingerprint that changes with a full table overwrite, the senders or the settings."""
        settings_hash = xxhash64(lit(self.settings.to_json()))
        digest = content_digest(
            self.senders.select(settings_hash, "sender_account_id", "sender_esp")
        )
        return [
            digest,
            self._log_version.layout["lineage"],
            self._leads_version.layout["lineage"],
        ]

    def _follows(self, saved_state: VersionMetadata) -> bool:
        """Return whether these inputs derive from `saved_state` through merges alone."""
        state = self.state()
        version_keys = ("log_version", "leads_version")
        return saved_state.get("basis") == self._basis and all(
            saved_state[key] <= state[key] for key in version_keys
        )

    def _earlier_sends(
        self, leads: DataFrame, version_number: int, changes: DataFrame
    ) -> DataFrame:
        """Return signed rows that, for `leads`, sum to their sends as of `version_number`.

        These are the current rows minus the subsequent `changes`. Partitions created after that
        version are skipped, because their rows and changes cancel out.
        """
        previous_version = self.log.version(version_number)
        partitions = None
        if (
            previous_version.layout["partitioning"]
            == self._log_version.layout["partitioning"]
        ):
            partitions = list(previous_version.folders)
            changes = changes.filter(self._partitioning.label().isin(partitions))
        return change(
            changes,
            self.log.rows_with(leads, ["lead_id"], self._log_version, partitions),
        )

    def _all_leads(self) -> DataFrame:
        return self.leads.read(version=self._leads_version)

    def _weeks_in(self, partitions: Iterable[str]) -> set[str]:
        if self._partitioning == BY_MONTH:
            return {week for month in partitions for week in get_week_labels(month)}
        return {
            day if day == UNDATED_LABEL else str(monday_of(date.fromisoformat(day)))
            for day in partitions
        }


def content_digest(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows in `df`."""
    return str(df.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()[0])


def store_cube(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    path: str,
    settings: Settings = DEFAULT_SETTINGS,
    metadata: VersionMetadata | None = None,
) -> VersionedTable:
    """Build the full cube and publish it at `path`, partitioned by week."""
    cube = build_cube(sends, leads, senders, settings)
    return VersionedTable(sends.sparkSession, path).overwrite(
        cube, CUBE_BY_WEEK, metadata
    )


def refresh_cube(
    inputs: CubeInputs, path: str, keep_versions: int = RETAINED_VERSIONS
) -> VersionedTable:
    """Update the cube at `path` to match a rebuild from `inputs`, dropping emptied rows and weeks.

    The metadata records `refreshed_weeks`, the `synced_through` timestamp and the `method`:

    - `delta` applies the changes to existing cube rows, rewriting the weeks whose counts change.
    - `recount` recomputes the changed weeks if the cube predates the retained change history.
    - `rebuild` replaces a cube that is missing or was built from other tables, senders or settings.
    """
    cube = VersionedTable(inputs.log.spark, path)
    state = inputs.state()
    saved_state = cube.notes()
    if all(saved_state.get(key) == value for key, value in state.items()):
        return cube
    if (delta := inputs.delta_since(saved_state)) is not None:
        with ScratchDir(cube.spark) as scratch:
            method, draft = "delta", cube.draft_adding(
                scratch.materialize(delta), summed_cube
            )
    elif (weeks := inputs.weeks_changed_since(saved_state)) is not None:
        recounted = build_cube(*inputs.star(weeks), inputs.settings)
        method = "recount"
        draft = cube.draft_partitions(recounted, weeks)
    else:
        rebuilt = build_cube(*inputs.star(inputs.weeks()), inputs.settings)
        method = "rebuild"
        draft = cube.draft(rebuilt, CUBE_BY_WEEK)
    refreshed_weeks = sorted(draft.differs_from(cube.latest()))
    cube.commit(draft, state | {"method": method, "refreshed_weeks": refreshed_weeks})
    cube.release(keep_versions)
    return cube


def synced_through(table: VersionedTable) -> datetime | None:
    """Return the latest sync time reflected in a send log or cube, or None if never synced."""
    timestamp = table.notes().get("synced_through")
    return datetime.fromisoformat(timestamp) if timestamp else None


def store_settled_cube(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    path: str,
    rules: CubeRules,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    start: date | None = None,
    end: date | None = None,
) -> VersionedTable:
    """Build the settled cube and publish it at `path` with its date range and rule metadata."""
    table = VersionedTable(sends.sparkSession, path)
    cube = build_settled_cube(
        sends, leads, senders, rules, settings, start=start, end=end
    )
    draft = table.draft(cube, CUBE_BY_WEEK)
    table.commit(
        draft,
        {"start": start, "end": end}
        | build_rule_metadata(table.read(version=draft), rules),
    )
    return table


def build_rule_metadata(settled_cube: DataFrame, rules: CubeRules) -> dict[str, object]:
    """Return the rules, including `rates_through`, and the last send date as `volume_through`."""
    return asdict(rules) | {
        "volume_through": settled_cube.agg(F.max("last_send_date")).first()[0]
    }
