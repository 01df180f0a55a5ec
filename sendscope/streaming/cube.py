"""Streaming jobs that update the send log, stored cube and decay alerts from sync batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sendscope.analyses.decay import MIN_WEEKLY_SENDS, cell_decay_alerts
from sendscope.analyses.settling import SETTLE_DAYS
from sendscope.functions.weeks import last_settled_week
from sendscope.operators.filters import filter_week_range
from sendscope.plans.change_log import ChangeLog
from sendscope.plans.store import Store
from sendscope.plans.stored_cube import CUBE_TABLE, synced_through
from sendscope.plans.traffic import TRAFFIC_FOLDER, refresh_traffic_tables
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.schemas import FEED
from sendscope.sources.versions import VersionedTable
from sendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    read_landing_stream,
    start_foreach_batch,
)

ALERTS_TABLE = "decay_alerts"


def stream_cube_refresh(
    sends: DataFrame,
    leads: DataFrame | None,
    senders: DataFrame,
    landing_path: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = DEFAULT_TRIGGER,
    after_refresh: Callable[[VersionedTable], object] = lambda cube: None,
    *,
    log_changes: bool = False,
) -> StreamingQuery:
    """Sync each batch into the `Store` at `output` and refresh the cube incrementally.

    A batch rewrites only the daily partitions of its own sends and aggregates only those sends,
    without shuffling leads. The store is initialized from `sends` on the first run. If the job is
    restarted with different leads, accounts or settings, it first rebuilds the cube from the
    stored log.

    Args:
        leads: If None, use the store's leads table. Imports into it apply from the next batch on.
        after_refresh: Called with the cube at startup and after every batch.
        log_changes: Whether to also maintain the store's `ChangeLog`.
    """
    spark = sends.sparkSession
    store = Store(spark, output, settings).start(sends=sends)
    if leads is not None:
        store.use_leads(leads)
    after_refresh(store.refresh_cube(senders))

    def process_batch(batch_df: DataFrame) -> None:
        if log_changes:
            ChangeLog(store).apply(batch_df, senders)
        else:
            store.sync(batch_df)
            store.refresh_cube(senders)
        after_refresh(store.cube)

    feed = read_landing_stream(spark, FEED, landing_path, pace)
    return start_foreach_batch(
        feed, process_batch, f"{output}/checkpoints/{CUBE_TABLE}", pace
    )


def stream_clean_ingest(
    sends: DataFrame,
    internal_recipients: DataFrame,
    landing_path: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Sync each batch with the internal recipient list applied, then run `refresh_traffic_tables`.

    The list also applies to previously stored sends. Restarting with a new list applies it
    immediately, even if no batch is pending.
    """
    spark = sends.sparkSession
    store = Store(spark, output, internal_recipients=internal_recipients).start(
        sends=sends
    )
    refresh_traffic_tables(store)

    def process_batch(batch_df: DataFrame) -> None:
        store.sync(batch_df)
        refresh_traffic_tables(store)

    feed = read_landing_stream(spark, FEED, landing_path, pace)
    return start_foreach_batch(
        feed, process_batch, f"{output}/checkpoints/{TRAFFIC_FOLDER}", pace
    )


def detect_settled_alerts(
    cube: DataFrame,
    as_of: date | None,
    min_sends: int = MIN_WEEKLY_SENDS,
    settle_days: int = SETTLE_DAYS,
) -> DataFrame:
    """Return decay and spike alerts for the weeks settled by `as_of`, or no rows if it is None."""
    if as_of is None:
        settled_df = cube.filter("false")
    else:
        settled_df = filter_week_range(cube, end=last_settled_week(as_of, settle_days))
    classified_df = cell_decay_alerts(settled_df, min_sends=min_sends)
    return classified_df.filter("status IN ('decay', 'spike')").drop("history_weeks")


def stream_decay_alerts(
    sends: DataFrame,
    leads: DataFrame,
    senders: DataFrame,
    landing_path: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = DEFAULT_TRIGGER,
    min_sends: int = MIN_WEEKLY_SENDS,
) -> StreamingQuery:
    """Run `stream_cube_refresh` and maintain alerts for settled weeks in `<output>/decay_alerts`.

    Weeks settle based on the feed's sync timestamps, not wall-clock time. Alerts are recomputed
    from the cube after each batch, so late-arriving replies can correct or retract them.
    """
    alerts_table = VersionedTable(sends.sparkSession, f"{output}/{ALERTS_TABLE}")

    def refresh_alerts(cube: VersionedTable) -> None:
        last_synced_at = synced_through(cube)
        alerts_df = detect_settled_alerts(
            cube.read(), last_synced_at and last_synced_at.date(), min_sends
        )
        alerts_table.overwrite(alerts_df, notes={"synced_through": last_synced_at})

    return stream_cube_refresh(
        sends, leads, senders, landing_path, output, settings, pace, refresh_alerts
    )
