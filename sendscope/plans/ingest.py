"""Batch ingestion steps: quarantine, tagging, and previewing or auditing a batch's changes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from sendscope.analyses.settling import late_outcome_restatement
from sendscope.dimensions import COHORT_WEEK
from sendscope.functions.rules import has_id
from sendscope.functions.weeks import week_of
from sendscope.operators import merge
from sendscope.operators.classify import tag_internal_traffic
from sendscope.operators.cube import build_cube
from sendscope.operators.filters import is_sent_in_weeks
from sendscope.operators.joins import lookup_join
from sendscope.operators.metrics import union_and_sum, union_all
from sendscope.operators.screening import (
    hash_keys,
    split_by_bloom_filter,
    find_shared_hashes,
)
from sendscope.operators.signed import WEIGHT_COLUMN
from sendscope.session import map_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.keyed import KeyedTable
from sendscope.sources.schemas import SENDS
from sendscope.sources.scratch import materialize
from sendscope.sources.versions import (
    RETAINED_VERSIONS,
    SENDS_BY_DAY,
    VersionedTable,
    partition_by_week,
)


def collect_send_weeks(sends: DataFrame) -> set[date | None]:
    """Collect the distinct send weeks, including None if any send has a null date."""
    return {row[0] for row in sends.select(week_of("send_date")).distinct().collect()}


def quarantine_path(output: str, source: str) -> str:
    return f"{output}/quarantine/{source}"


def summarize_batch(
    batch: DataFrame, key: str, order_cols: tuple[str, str]
) -> tuple[datetime | None, list[str]]:
    """Return the latest arrival time and the arrival weeks of rows missing `key`, in one scan."""
    rejected_week = when(~has_id(key), partition_by_week(order_cols[0]).label())
    return tuple(batch.agg(F.max(order_cols[0]), collect_set(rejected_week)).first())


def quarantine_rejected_rows(
    batch: DataFrame,
    key: str,
    order_cols: tuple[str, str],
    path: str,
    retained_versions: int = RETAINED_VERSIONS,
    weeks: Collection[str] | None = None,
) -> None:
    """Append rows missing `key` to the quarantine table at `path`, dropping duplicates.

    `order_cols` names the arrival timestamp and row id columns. Pass the `weeks` from
    `summarize_batch` to avoid an extra scan.
    """
    rejected = merge.get_rejected_rows(batch, key)
    table = VersionedTable(batch.sparkSession, path).create(
        rejected.schema, partition_by_week(order_cols[0])
    )
    draft = table.draft_adding(
        rejected, lambda df: df.dropDuplicates([*order_cols]), touched=weeks
    )
    if draft.differs_from(table.current()):
        table.commit(draft)
        table.release(retained_versions)


def write_tagged_sends(
    sends: DataFrame, internal_recipients: DataFrame, output: str
) -> VersionedTable:
    """Write the send log under `output`, flagging sends to internal recipients as test traffic."""
    tagged = tag_internal_traffic(sends, internal_recipients)
    return VersionedTable(sends.sparkSession, f"{output}/{SENDS}").overwrite(
        tagged, SENDS_BY_DAY
    )


def preview_restatement(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    feed: DataFrame,
    deliveries: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the weekly metrics that `feed` and `deliveries` would change, without publishing.

    A single scan of the log's ids finds the affected weeks, and only those are aggregated. Sends
    that are not in the feed bypass the upsert.
    """
    latest_versions, new_leads = map_concurrently(
        sends.sparkSession,
        materialize,
        [
            merge.get_latest_versions(feed),
            merge.get_new_leads(leads, deliveries, settings),
        ],
    )
    synced_hashes = {
        "send_id": materialize(find_shared_hashes(sends, latest_versions, "send_id"))
    }
    candidates, _ = split_by_bloom_filter(
        sends, synced_hashes | {"lead_id": hash_keys(new_leads, "lead_id")}
    )
    affected_sends = (
        lookup_join(
            candidates,
            new_leads.selectExpr("lead_id", "true AS _has_new_lead"),
            "lead_id",
            "left",
        )
        .join(
            latest_versions.selectExpr("send_id", "true AS _is_synced"),
            "send_id",
            "left",
        )
        .filter("_has_new_lead OR _is_synced")
    )
    weeks = collect_send_weeks(
        affected_sends.select("send_date").union(latest_versions.select("send_date"))
    )
    existing_sends = sends.filter(is_sent_in_weeks(weeks))
    upsert_candidates, unchanged = split_by_bloom_filter(existing_sends, synced_hashes)
    upserted = materialize(merge.upsert_versions(upsert_candidates, latest_versions))
    merged_tables = union_all([unchanged, upserted]), merge.append_leads(
        leads, new_leads
    )
    return late_outcome_restatement(
        before=build_cube(
            existing_sends, leads, senders, settings, dimensions=COHORT_WEEK
        ),
        after=build_cube(*merged_tables, senders, settings, dimensions=COHORT_WEEK),
    )


def get_rewritten_days(send_log: KeyedTable, since: int) -> DataFrame:
    """Return row counts for each daily partition rewritten by syncs after version `since`.

    `rows_removed` and `rows_added` count the changed rows; `rows_stored` counts all rows written.
    """
    changed = _changes(send_log, since).selectExpr(
        "send_date",
        f"int({WEIGHT_COLUMN} < 0) AS rows_removed",
        f"int({WEIGHT_COLUMN} > 0) AS rows_added",
    )
    written = send_log.read(send_log.changed_since(since)).selectExpr(
        "send_date", "1 AS rows_stored"
    )
    return union_and_sum(["send_date"], changed, written)


def get_imported_leads(leads: KeyedTable, since: int) -> DataFrame:
    """Return the current lead rows imported after version `since`, with an `action` column.

    The action is `appended` for a new lead, or `corrected` if an earlier delivery arrived late.
    """
    replaced = _changes(leads, since).filter(col("added_in") <= since)
    imported = leads.read(leads.changed_since(since)).filter(col("added_in") > since)
    actions = replaced.selectExpr("lead_id", "'corrected' AS action")
    return imported.join(actions, "lead_id", "left").fillna({"action": "appended"})


def _changes(table: KeyedTable, since: int) -> DataFrame:
    changes = table.changes_since(since)
    if changes is None:
        raise ValueError(
            f"{table.root} no longer knows what has changed since version {since}"
        )
    return changes
