"""Streaming jobs that ingest vendor deliveries and match sends to late-arriving leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sendscope.functions.rules import has_id
from sendscope.operators.joins import lookup_join
from sendscope.operators.metrics import union_all
from sendscope.plans.store import Store
from sendscope.session import run_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.keyed import KeyedTable
from sendscope.sources.schemas import DELIVERIES, FEED, LEADS
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import partition_by_week
from sendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    read_landing_stream,
    start_foreach_batch,
)

MATCHES_TABLE = "lead_matches"

_FIRST_DELIVERY_COLUMNS = "lead_id string, first_delivered_at timestamp_ntz"
_MATCH_TIMES = ("first_synced_at", "first_delivered_at")
_MATCH_COLUMNS = (
    "send_id string, lead_id string, first_synced_at timestamp_ntz,"
    " first_delivered_at timestamp_ntz, status string"
)


def stream_lead_import(
    leads: DataFrame,
    landing_path: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain `<output>/leads`: the initial `leads` unchanged, plus deduplicated delivered leads.

    Added leads have `is_new` set. Each is taken from its earliest delivery, even if deliveries
    arrive out of order.
    """
    spark = leads.sparkSession
    store = Store(spark, output, settings).start(leads=leads)
    deliveries = read_landing_stream(spark, DELIVERIES, landing_path, pace)
    return start_foreach_batch(
        deliveries, store.import_leads, f"{output}/checkpoints/{LEADS}", pace
    )


def stream_late_lead_match(
    leads: DataFrame,
    feed_path: str,
    delivery_path: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain `<output>/lead_matches` for sends whose lead is not in `leads`.

    The status is `on_time` if the lead was delivered by the send's first sync, `late` if it was
    delivered afterwards, and `missing` until it is delivered. A stream-stream join would need a
    watermark to report a missing lead, and would put all sends for one lead in a single task, so
    the two streams are joined through stored tables instead.
    """
    spark = leads.sparkSession
    key_cols = ["send_id", "lead_id"]
    first_deliveries = KeyedTable(spark, f"{output}/first_deliveries", ["lead_id"])
    first_deliveries.create(
        StructType.fromDDL(_FIRST_DELIVERY_COLUMNS),
        partition_by_week("first_delivered_at"),
    )
    matches = KeyedTable(spark, f"{output}/{MATCHES_TABLE}", key_cols, indexed=key_cols)
    matches.create(
        StructType.fromDDL(_MATCH_COLUMNS), partition_by_week("first_synced_at")
    )

    def merge_matches(_: Column) -> Column:
        synced_at, delivered_at = (F.min(name).alias(name) for name in _MATCH_TIMES)
        status = when(delivered_at > synced_at, "late").when(
            delivered_at <= synced_at, "on_time"
        )
        return struct(
            *key_cols,
            synced_at,
            delivered_at,
            status.otherwise("missing").alias("status"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        deliveries_df = batch_df.filter("send_id IS NULL").select(
            "lead_id", "first_delivered_at"
        )
        sends_df = batch_df.filter("send_id IS NOT NULL").select(
            *key_cols, "first_synced_at"
        )
        unmatched_df = lookup_join(
            sends_df, leads.select("lead_id"), "lead_id", "left_anti"
        )
        with ScratchDir(spark) as scratch:
            unmatched_df, _ = run_concurrently(
                spark,
                lambda: scratch.materialize(unmatched_df),
                lambda: first_deliveries.upsert(deliveries_df, F.min),
            )
            existing_df = matches.rows_with(deliveries_df, ["lead_id"]).select(
                *unmatched_df.columns
            )
            affected_df = scratch.materialize(unmatched_df.union(existing_df))
            delivery_times_df = scratch.materialize(
                first_deliveries.rows_with(affected_df, ["lead_id"])
            )
            updates_df = scratch.materialize(
                lookup_join(affected_df, delivery_times_df, "lead_id", "left")
            )
            matches.upsert(updates_df, merge_matches)

    feed = read_landing_stream(spark, FEED, feed_path, pace).filter(has_id("send_id"))
    deliveries = read_landing_stream(spark, DELIVERIES, delivery_path, pace)
    events = union_all(
        [
            feed.selectExpr(*key_cols, "synced_at AS first_synced_at"),
            deliveries.selectExpr("lead_id", "delivered_at AS first_delivered_at"),
        ]
    )
    checkpoint = f"{output}/checkpoints/{MATCHES_TABLE}"
    return start_foreach_batch(
        events.filter(has_id("lead_id")), process_batch, checkpoint, pace
    )
