"""Incrementally maintained sends, leads and cube tables.

All batch and streaming jobs ingest through this module. Batches may overlap, repeat or arrive out
of order; the result is the same as merging them all at once. The layout limits the work per batch:

- Sends are partitioned by day, and a sync rewrites only the partitions with changed rows.
- Leads are partitioned by import, so new leads are appended. They are bucketed by `lead_id` to
  avoid shuffling them in joins with sends or deliveries.
- Both tables track the rows each batch removed and added, and the cube aggregates only those.
- Sends are indexed by `lead_id`, for late-arriving leads, only if the store has its own leads.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, lit, min_by, struct, when

from sendscope.functions.rules import has_id
from sendscope.operators.classify import tag_internal_sends, tag_internal_traffic
from sendscope.operators.cube import build_cube
from sendscope.operators.joins import sample_keys, with_key_frequencies
from sendscope.operators.merge import (
    DELIVERY_ORDER,
    FEED_ORDER,
    get_first_deliveries,
    latest_version_agg,
)
from sendscope.plans.ingest import (
    summarize_batch,
    quarantine_rejected_rows,
    quarantine_path,
)
from sendscope.plans.stored_cube import (
    CUBE_TABLE,
    CubeInputs,
    content_digest,
    refresh_cube,
    synced_through,
)
from sendscope.session import map_concurrently, run_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.buckets import compute_num_buckets, can_write_without_shuffle
from sendscope.sources.files import COMPRESSION
from sendscope.sources.keyed import KeyedTable
from sendscope.sources.monthly import BY_MONTH
from sendscope.sources.schemas import DELIVERIES, FEED, LEADS, SEND_REFERENCES, SENDS
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import (
    RETAINED_VERSIONS,
    SENDS_BY_DAY,
    UNPARTITIONED_LABEL,
    VersionMetadata,
    Partitioning,
    VersionedTable,
)
from sendscope.sources.warehouse import Warehouse

INTERNAL_LIST_TABLE = "internal_list"
LEAD_COPY_TABLE = "lead_copy"

# Batches of change history to retain. A cube that lags further recomputes the changed weeks.
TRACKED_BATCHES = 24

LEADS_PER_BUCKET = 1_000_000

# Each import adds a file to every bucket. Above this limit, the oldest 75% are compacted.
MAX_IMPORTS = 128

# Lineage columns added by the store, with their default values for the initial load.
SEND_LINEAGE_DEFAULTS = {
    "origin": "'kept'",
    "feed_row_id": "bigint(NULL)",
    "synced_at": "CAST(NULL AS TIMESTAMP_NTZ)",
}
LEAD_LINEAGE_DEFAULTS = {"is_new": "false", "delivery_row_id": "bigint(NULL)"}


class Store:
    """Manages the tables under `root`, which a `Warehouse` on the same directory can read.

    Each send carries the `synced_at` and `feed_row_id` of its version, and an `origin`: `kept` or
    `updated` if it was in the initial load, otherwise `inserted`. Each lead carries `is_new` (true
    if delivered after the initial load) and `added_in` (the table version that added it).

    Args:
        internal_recipients: A list for `apply_internal_list`, applied at the next start or sync.
        keep_versions: Number of versions of each table to retain for readers. Increase it if
            queries run longer than the interval between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        internal_recipients: DataFrame | None = None,
        keep_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.settings = settings
        self.keep_versions = keep_versions
        self.sends = self._table(SENDS, "send_id", indexed=["send_id"])
        self.leads = self._own_leads = self._table(LEADS, "lead_id", indexed=[])
        self.cube = VersionedTable(spark, f"{self.root}/{CUBE_TABLE}")
        self.internal_list = VersionedTable(spark, f"{self.root}/{INTERNAL_LIST_TABLE}")
        self._given_list = internal_recipients

    def start(
        self,
        sends: DataFrame | None = None,
        leads: DataFrame | None = None,
        *,
        feed: DataFrame | None = None,
    ) -> Store:
        """Run the initial load for tables that are not yet initialized.

        A `feed` passed with `sends` is also synced, so a new send log is written only once.
        """
        tables = {
            name: df for name, df in ((SENDS, sends), (LEADS, leads)) if df is not None
        }
        return self._start(tables, {}, feed)

    def start_from(
        self, source: Warehouse, *names: str, feed: DataFrame | None = None
    ) -> Store:
        """Run `start` with the named tables of `source`, which may be the store's own directory.

        Raises `ValueError` if a table in another directory has changed since the initial load,
        because that change would otherwise be silently ignored.
        """
        fingerprints = {
            name: source.fingerprint(name) for name in names if source.root != self.root
        }
        for name, table in ((SENDS, self.sends), (LEADS, self.leads)):
            if name in fingerprints and table.notes().get("seed") not in (
                None,
                fingerprints[name],
            ):
                raise ValueError(
                    f"{table.root} was started from other files; choose a new output"
                )
        return self._start(
            {name: source.table(name) for name in names}, fingerprints, feed
        )

    def use_leads(self, leads: DataFrame) -> Store:
        """Use externally managed `leads` without modifying the store's own leads table.

        They are copied to a bucketed table, unless they are unchanged since the last copy.
        """
        self.leads = self._table(LEAD_COPY_TABLE, "lead_id", indexed=[])
        digest = content_digest(
            leads.select("lead_id", "lead_source_raw", "industry_raw")
        )
        if self.leads.notes().get("seed") != digest:
            self._write_leads(leads, digest)
        return self

    @property
    def keeps_tags(self) -> bool:
        """Whether an internal list has been applied, after which flags are never cleared."""
        return self.sends.notes().get(INTERNAL_LIST_TABLE) is not None

    def usable_versions(self, feed: DataFrame) -> DataFrame:
        """Return the `feed` rows that have an id, flagged against the internal list, if any."""
        versions = feed.filter(has_id("send_id")).drop("batch_id")
        if (internal_recipients := self._list_in_force()) is not None:
            versions = tag_internal_traffic(versions, internal_recipients).drop(
                "on_list"
            )
        return versions.withColumn("origin", lit("inserted"))

    def sync(
        self,
        feed: DataFrame,
        notes: VersionMetadata | None = None,
        stored: DataFrame | None = None,
    ) -> KeyedTable:
        """Upsert `feed` into the sends table, ignoring versions older than the stored one.

        `notes` and `stored` are forwarded to `KeyedTable.upsert`.
        """
        versions = self.usable_versions(feed)
        select_latest = partial(_latest_version, self.keeps_tags)
        last_sync, rejected_weeks = summarize_batch(feed, "send_id", FEED_ORDER)

        def upsert_sends() -> None:
            if self._own_leads.exists():
                self.sends.add_index("lead_id")
            sync_metadata = _sync_time_metadata(last_sync, synced_through(self.sends))
            self.sends.upsert(
                versions,
                select_latest,
                {**sync_metadata, **(notes or {})},
                stored,
                picks=True,
            )

        run_concurrently(
            self.spark,
            upsert_sends,
            partial(self._quarantine_feed, feed, rejected_weeks),
        )
        return self.sends

    def import_leads(
        self, deliveries: DataFrame, notes: VersionMetadata | None = None
    ) -> KeyedTable:
        """Append each new lead from its earliest delivery. Initially loaded leads never change.

        If a lead's earlier delivery arrives late, only the import that added it is rewritten.
        """
        self._merge_old_imports()
        first_deliveries = get_first_deliveries(deliveries, self.settings).withColumns(
            {"is_new": lit(True), "added_in": lit(self.leads.next_number())}
        )
        dedup_order = struct("is_new", "created_at", "delivery_row_id", "added_in")
        rejects_path = quarantine_path(self.root, DELIVERIES)

        def upsert_leads() -> None:
            with ScratchDir(self.spark, COMPRESSION) as scratch:
                incoming_leads = scratch.materialize(first_deliveries)
                self.leads.upsert(
                    incoming_leads,
                    lambda row: min_by(row, dedup_order),
                    notes,
                    picks=True,
                )

        run_concurrently(
            self.spark,
            upsert_leads,
            lambda: quarantine_rejected_rows(
                deliveries, "lead_id", DELIVERY_ORDER, rejects_path, self.keep_versions
            ),
        )
        return self.leads

    def take_in(self, feed: DataFrame, deliveries: DataFrame) -> None:
        run_concurrently(
            self.spark, lambda: self.sync(feed), lambda: self.import_leads(deliveries)
        )

    def apply_internal_list(self, internal_recipients: DataFrame) -> KeyedTable:
        """Flag sends to these recipients as internal, both in stored data and in future syncs.

        If any row of a send is flagged, all of its rows are, and later versions or lists never
        clear the flag. The list is saved as `internal_list`, with its digest in the sends metadata.
        """
        self._given_list = internal_recipients
        self._list_in_force()
        return self.sends

    def inputs(self, senders: DataFrame) -> CubeInputs:
        return CubeInputs(self.sends, self.leads, senders, self.settings)

    def live_cube(self, senders: DataFrame) -> DataFrame:
        """Return the cube, computed on read. Filtering by week prunes the daily partitions."""
        return build_cube(self.sends.read(), self.leads.read(), senders, self.settings)

    def refresh_cube(self, senders: DataFrame) -> VersionedTable:
        """Update the stored cube with the changes to sends and leads."""
        return refresh_cube(self.inputs(senders), self.cube.root, self.keep_versions)

    def run_cycle(
        self, senders: DataFrame, feed: DataFrame, deliveries: DataFrame
    ) -> VersionedTable:
        """Import leads, sync sends and return the refreshed cube. Safe to rerun if interrupted."""
        self.take_in(feed, deliveries)
        return self.refresh_cube(senders)

    def _table(self, name: str, key: str, indexed: list[str]) -> KeyedTable:
        root = f"{self.root}/{name}"
        return KeyedTable(
            self.spark, root, [key], indexed, TRACKED_BATCHES, self.keep_versions
        )

    def _start(
        self,
        tables: Mapping[str, DataFrame],
        fingerprints: Mapping[str, str],
        feed: DataFrame | None,
    ) -> Store:
        if feed is not None and SENDS not in tables:
            raise ValueError(
                "A feed can only be merged at the start together with the sends"
            )
        if SENDS in tables and (LEADS in tables or self._own_leads.exists()):
            self.sends.add_index("lead_id")
        loaders = {
            SENDS: partial(self._start_sends, feed=feed),
            LEADS: self._start_leads,
        }
        map_concurrently(
            self.spark,
            lambda name: loaders[name](tables[name], fingerprints.get(name)),
            tables,
        )
        return self

    def _start_sends(
        self, sends: DataFrame, seed: str | None, feed: DataFrame | None
    ) -> None:
        internal_recipients = self._list_in_force()
        if self.sends.is_started():
            if feed is not None:
                self.sync(feed)
            return
        initial_sends = _with_lineage_columns(sends, SEND_LINEAGE_DEFAULTS)
        if internal_recipients is not None:
            initial_sends = tag_internal_sends(initial_sends, internal_recipients)
        is_partitioned = self.sends.exists() and self.sends.partitions() != [
            UNPARTITIONED_LABEL
        ]
        is_monthly = is_partitioned and self.sends.partitioning().name == BY_MONTH.name
        partitioning = BY_MONTH if is_monthly else SENDS_BY_DAY
        metadata = {"seed": seed} | self.internal_list.notes()
        # Without a feed, the indexes are built from `sends` alone and reuse its count and sample.
        keys = [*SEND_REFERENCES, *(self.sends.indexed if feed is None else [])]
        distribution, _ = run_concurrently(
            self.spark,
            partial(partitioning.spread_of, sends),
            partial(sample_keys, sends, *keys),
        )
        sends_with_stats = with_key_frequencies(sends, *SEND_REFERENCES)
        in_place = partitioning.suits(sends, distribution)
        if feed is None:
            size = distribution.size if distribution else None
            draft = self.sends.draft(
                initial_sends,
                partitioning,
                in_place=in_place,
                index_from=sends,
                size=size,
            )
        else:
            select_latest = partial(_latest_version, internal_recipients is not None)
            versions = self.usable_versions(feed)
            merge = partial(self.sends.draft_merged, in_place=in_place, picks=True)
            last_sync, rejected_weeks = summarize_batch(feed, "send_id", FEED_ORDER)
            draft, _ = run_concurrently(
                self.spark,
                partial(merge, initial_sends, versions, select_latest, partitioning),
                partial(self._quarantine_feed, feed, rejected_weeks),
            )
            metadata |= _sync_time_metadata(last_sync)
        self.sends.commit(draft.with_metadata_of(sends_with_stats.schema), metadata)

    def _start_leads(self, leads: DataFrame, seed: str | None) -> None:
        if not self.leads.is_started():
            self._write_leads(leads, seed)

    def _write_leads(self, leads: DataFrame, seed: str | None) -> None:
        initial_leads = _with_lineage_columns(leads, LEAD_LINEAGE_DEFAULTS).withColumn(
            "added_in", lit(0)
        )
        row_count = initial_leads.count()
        partitioning = _import_partitioning(
            initial_leads, merged_through=0, size=row_count
        )
        draft = self.leads.draft(
            initial_leads,
            partitioning,
            in_place=can_write_without_shuffle(
                initial_leads, partitioning.buckets, row_count
            ),
        )
        self.leads.commit(draft, {"seed": seed})

    def _merge_old_imports(self) -> None:
        """Compact old imports to limit the file count, and rebucket as the table grows."""
        labels = self.leads.partitions()
        if self.leads.partitioning().bucketed_by and len(labels) > MAX_IMPORTS:
            merged_through = sorted(map(int, labels))[3 * len(labels) // 4]
            self.leads.rearrange(
                _import_partitioning(self.leads.read(), merged_through)
            )

    def _quarantine_feed(self, feed: DataFrame, weeks: list[str]) -> None:
        rejects_path = quarantine_path(self.root, FEED)
        quarantine_rejected_rows(
            feed, "send_id", FEED_ORDER, rejects_path, self.keep_versions, weeks
        )

    def _list_in_force(self) -> DataFrame | None:
        """Return the active internal list, first saving it and backfilling flags if needed."""
        if self._given_list is not None:
            metadata = {INTERNAL_LIST_TABLE: content_digest(self._given_list)}
            if metadata != self.internal_list.notes():
                self.internal_list.overwrite(self._given_list, notes=metadata)
            self._given_list = None
        if not self.internal_list.exists():
            return None
        internal_recipients = self.internal_list.read()
        metadata = self.internal_list.notes()
        if (
            self.sends.is_started()
            and self.sends.notes().get(INTERNAL_LIST_TABLE)
            != metadata[INTERNAL_LIST_TABLE]
        ):
            self._flag_stored_sends(internal_recipients, metadata)
        return internal_recipients

    def _flag_stored_sends(
        self, internal_recipients: DataFrame, metadata: VersionMetadata
    ) -> None:
        """Backfill internal flags, scanning three columns once and rewriting only affected days."""
        unflagged_filter = "is_internal_test IS NOT TRUE"
        stored_sends = self.sends.read()
        # Once a list has been applied, either all of a send's rows are flagged or none are.
        candidates = (
            stored_sends.filter(unflagged_filter) if self.keeps_tags else stored_sends
        )
        internal_sends = tag_internal_traffic(candidates, internal_recipients).filter(
            "is_internal_test"
        )
        with ScratchDir(self.spark) as scratch:
            internal_ids = scratch.materialize(
                internal_sends.select("send_id").distinct()
            )
            matched_sends = self.sends.copy_rows_with(internal_ids, scratch)
            ids_to_flag = (
                matched_sends.filter(unflagged_filter).select("send_id").distinct()
            )
            before = matched_sends.join(ids_to_flag, "send_id", "left_semi")
            after = before.withColumn("is_internal_test", lit(True))
            self.sends.replace_rows(before, after, metadata)


def _latest_version(keeps_tags: bool, row: Column) -> Column:
    latest = latest_version_agg(row)
    if not keeps_tags:
        return latest
    is_internal = when(bool_or("is_internal_test"), True).otherwise(
        latest.is_internal_test
    )
    return latest.withField("is_internal_test", is_internal)


def _sync_time_metadata(
    last_sync: datetime | None, so_far: datetime | None = None
) -> dict[str, str]:
    timestamps = [ts for ts in (so_far, last_sync) if ts]
    return {"synced_through": str(max(timestamps))} if timestamps else {}


def _import_partitioning(
    leads: DataFrame, merged_through: int, size: int | None = None
) -> Partitioning:
    num_buckets = compute_num_buckets(leads, LEADS_PER_BUCKET, size)
    partition_expr = f"greatest(added_in, {merged_through})"
    return Partitioning(
        "of_import", partition_expr, bucketed_by="lead_id", buckets=num_buckets
    )


def _with_lineage_columns(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    missing_columns = {
        name: expr(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns)
