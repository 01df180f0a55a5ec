"""Change log of the cube deltas produced by each sync run.

A run is the set of feed rows with the same `synced_at`. The log is equivalent to applying runs
sequentially in time order, even if they were batched, replayed or delayed. To support this,
recently superseded versions are retained in a history table. A late-arriving row is inserted
between its adjacent versions, and the log entries for its run and the next one are corrected.

Both tables are written first, then the sends commit references their versions. The log and the
sends therefore update atomically, and writes from an interrupted call are never read or reused.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sendscope.operators.deltas import (
    COUNT_CHANGES,
    compute_delta_by_run,
    build_validity_intervals,
)
from sendscope.operators.merge import FEED_ORDER
from sendscope.operators.metrics import union_all
from sendscope.operators.signed import change, net, scale_weights
from sendscope.plans.store import Store
from sendscope.session import run_concurrently, sortable_split_conf
from sendscope.sources.files import COMPRESSION
from sendscope.sources.keyed import split_duplicate_candidates
from sendscope.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, SENDS
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import Version, VersionedTable, partition_by_day

CHANGES_TABLE = "cube_changes"
REPLACED_TABLE = "replaced_versions"

LATE_DAYS = 30

_STATE_COLUMNS = [
    *(name for name in SCHEMAS[SENDS].names if name not in OPTIONAL_COLUMNS),
    *FEED_ORDER,
]


class ChangeLog:
    """Change log for an initialized `store`.

    Covers syncs processed by `apply`, each computed against the leads and accounts at that time.
    Lead imports and new internal lists update the cube but are not attributed to any run.

    Args:
        late_days: Retention period for superseded versions. Rows arriving later are still merged
            and the log totals stay correct, but the change may be attributed to a later run.
    """

    def __init__(self, store: Store, late_days: int = LATE_DAYS) -> None:
        self._store, self._late_days = store, late_days
        self._tables = {
            name: VersionedTable(store.spark, f"{store.root}/{name}")
            for name in (CHANGES_TABLE, REPLACED_TABLE)
        }

    def read(self) -> DataFrame:
        """Return count deltas by `synced_at` and the six dimensions, omitting unchanged groups."""
        return self._tables[CHANGES_TABLE].read(version=self._in_effect(CHANGES_TABLE))

    def apply(self, feed: DataFrame, senders: DataFrame) -> ChangeLog:
        """Log one or more runs, merge them into the sends, and refresh the stored cube."""
        store = self._store
        versions = store.usable_versions(feed)
        with ScratchDir(store.spark, COMPRESSION) as scratch, sortable_split_conf(
            store.spark
        ):
            stored_sends = store.sends.copy_rows_with(versions, scratch)
            old_intervals = self._known_lifetimes(stored_sends, versions)
            incoming = scale_weights(versions.select(*_STATE_COLUMNS))
            duplicate_candidates, unique_rows = split_duplicate_candidates(
                incoming, old_intervals, "send_id", scratch
            )
            send_history = union_all(
                [old_intervals.drop("replaced_at"), duplicate_candidates]
            )
            # A send with a single version is valid from its run onward, so it can skip the sort.
            new_intervals = union_all(
                [build_validity_intervals(send_history, store.keeps_tags), unique_rows]
            )
            # Unchanged intervals cancel out during aggregation, which avoids a shuffle here.
            interval_delta = scratch.materialize(change(old_intervals, new_intervals))
            replaced_delta = net(interval_delta.filter("replaced_at IS NOT NULL"))
            entries = compute_delta_by_run(
                interval_delta, store.leads.read(), senders, store.settings
            )
            changes_version, replaced_version = run_concurrently(
                store.spark,
                lambda: self._log(scratch.materialize(entries)),
                lambda: self._keep_replaced(scratch.materialize(replaced_delta)),
            )
            store.sync(
                feed,
                {CHANGES_TABLE: changes_version, REPLACED_TABLE: replaced_version},
                stored_sends,
            )
        for name, table in self._tables.items():
            if self._in_effect(name).number == table.current().number:
                table.release(store.keep_versions)
        store.refresh_cube(senders)
        return self

    def _known_lifetimes(
        self, stored_sends: DataFrame, versions: DataFrame
    ) -> DataFrame:
        """Return the synced sends' current rows and history since the first run in `versions`."""
        null_replaced_at = lit(None).cast("timestamp_ntz").alias("replaced_at")
        current_rows = scale_weights(
            stored_sends.select(*_STATE_COLUMNS, null_replaced_at)
        )
        table = self._tables[REPLACED_TABLE].create(
            current_rows.schema, partition_by_day("replaced_at")
        )
        base_version = self._in_effect(REPLACED_TABLE)
        first_day = versions.agg(F.min("synced_at").cast("date")).first()[0]
        days = [
            day
            for day in base_version.folders
            if first_day and day >= first_day.isoformat()
        ]
        send_ids = versions.select("send_id").distinct()
        return union_all(
            [
                current_rows,
                table.read(days, base_version).join(send_ids, "send_id", "left_semi"),
            ]
        )

    def _log(self, entries: DataFrame) -> int:
        table = self._tables[CHANGES_TABLE].create(
            entries.schema, partition_by_day("synced_at")
        )
        sum_deltas = partial(net, measures=list(COUNT_CHANGES.values()))
        draft = table.draft_adding(entries, sum_deltas, self._in_effect(CHANGES_TABLE))
        return self._commit(CHANGES_TABLE, draft)

    def _keep_replaced(self, replaced_delta: DataFrame) -> int:
        base_version = self._in_effect(REPLACED_TABLE)
        draft = self._tables[REPLACED_TABLE].draft_adding(
            replaced_delta, net, base_version
        )
        days = {label: date.fromisoformat(label) for label in draft.folders}
        latest_day = max(days.values(), default=None)
        retention = timedelta(days=self._late_days)
        retained_partitions = {
            label: draft.folders[label]
            for label, day in days.items()
            if latest_day - day <= retention
        }
        return self._commit(REPLACED_TABLE, replace(draft, folders=retained_partitions))

    def _commit(self, name: str, draft: Version) -> int:
        """Commit `draft` if its partitions changed, and return the resulting version number."""
        base_version = self._in_effect(name)
        if draft.folders == base_version.folders:
            return base_version.number
        self._tables[name].commit(draft)
        return draft.number

    def _in_effect(self, name: str) -> Version:
        table = self._tables[name]
        version_number = self._store.sends.notes().get(name, 1)
        return (
            table.current()
            if table.current().number == version_number
            else table.version(version_number)
        )
