"""Streaming monitors for the sync feed: daily volume, send lifecycles and sync gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sendscope.functions.rules import has_id, outcome_flags
from sendscope.operators.filters import eligible_sends
from sendscope.sources.keyed import KeyedTable
from sendscope.sources.schemas import FEED
from sendscope.sources.versions import VersionedTable, partition_by_week
from sendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    read_landing_stream,
    start_foreach_batch,
)

VOLUME_TABLE = "daily_volume"
LIFECYCLE_TABLE = "send_lifecycle"
GAPS_TABLE = "sync_gaps"


def _with_platform(feed: DataFrame, senders: DataFrame) -> DataFrame:
    return feed.join(
        senders.select("sender_account_id", "sender_esp"), "sender_account_id"
    )


def stream_daily_volume(
    senders: DataFrame, landing_path: str, output: str, pace: Pace = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain exact distinct send counts per day and platform in `<output>/daily_volume`.

    Later versions of a send never retract a count: a send seen under two dates counts once under
    each. Counted sends are stored in `<output>/counted_sends`, and only weeks with new sends are
    recomputed.
    """
    spark = senders.sparkSession
    feed = eligible_sends(read_landing_stream(spark, FEED, landing_path, pace)).filter(
        has_id("send_id")
    )
    send_events = _with_platform(feed.dropna(subset="send_date"), senders).select(
        "send_id", "send_date", array("sender_esp").alias("platforms")
    )
    counted_sends = KeyedTable(
        spark, f"{output}/counted_sends", ["send_id", "send_date"]
    )
    counted_sends.create(send_events.schema, partition_by_week("send_date"))
    volume_table = VersionedTable(spark, f"{output}/{VOLUME_TABLE}")

    def merge_platforms(row: Column) -> Column:
        platforms = array_distinct(flatten(collect_set("platforms")))
        return first(row).withField("platforms", sort_array(platforms))

    def count_daily_sends(sends: DataFrame) -> DataFrame:
        exploded_df = sends.select(
            "send_date", explode("platforms").alias("sender_esp")
        )
        return exploded_df.groupBy("send_date", "sender_esp").agg(
            count("*").alias("sends")
        )

    def process_batch(batch_df: DataFrame) -> None:
        counted_sends.upsert(batch_df, merge_platforms)
        volume_table.follow(counted_sends, count_daily_sends)

    volume_table.follow(counted_sends, count_daily_sends)
    return start_foreach_batch(
        send_events, process_batch, f"{output}/checkpoints/{VOLUME_TABLE}", pace
    )


def _to_lifecycle_rows(feed: DataFrame) -> DataFrame:
    """Convert each feed row to a lifecycle record, as if it were the send's only version."""
    outcomes = outcome_flags()
    synced_at = col("synced_at")
    return feed.filter(has_id("send_id")).select(
        "send_id",
        synced_at.alias("first_synced_at"),
        synced_at.alias("last_synced_at"),
        when(outcomes["human_reply"], synced_at).alias("first_reply_at"),
        when(outcomes["opportunity"], synced_at).alias("first_opportunity_at"),
        col("send_status").alias("last_status"),
        lit(False).alias("opportunity_withdrawn"),
        col("feed_row_id").alias("last_feed_row_id"),
    )


def _merge_lifecycles(row: Column) -> Column:
    """Return an aggregate expression that merges a send's partial lifecycle records."""
    latest = max_by(row, struct("last_synced_at", "last_feed_row_id"))
    is_opportunity = (
        latest.first_opportunity_at.isNotNull() & ~latest.opportunity_withdrawn
    )
    merged = latest.withField(
        "opportunity_withdrawn", (count("first_opportunity_at") > 0) & ~is_opportunity
    )
    for name in ("first_synced_at", "first_reply_at", "first_opportunity_at"):
        merged = merged.withField(name, F.min(name))
    return merged


def stream_send_lifecycle(
    spark: SparkSession, landing_path: str, output: str, pace: Pace = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert each batch into `<output>/send_lifecycle`, keeping one row per send.

    Each row records the send's first sync, reply and opportunity times, and its latest status.
    """
    lifecycles = _to_lifecycle_rows(
        read_landing_stream(spark, FEED, landing_path, pace)
    )
    table = KeyedTable(spark, f"{output}/{LIFECYCLE_TABLE}", ["send_id"])
    table.create(lifecycles.schema, partition_by_week("first_synced_at"))
    checkpoint = f"{output}/checkpoints/{LIFECYCLE_TABLE}"
    return start_foreach_batch(
        lifecycles,
        lambda batch_df: table.upsert(batch_df, _merge_lifecycles),
        checkpoint,
        pace,
    )


def stream_sync_gaps(
    senders: DataFrame,
    landing_path: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER,
    max_minutes: int = 60,
) -> StreamingQuery:
    """Track each platform's sync gaps longer than `max_minutes` in `<output>/sync_gaps`.

    Syncs are grouped into tumbling windows of `max_minutes`. A reportable gap cannot fit inside one
    window, so the state holds only each window's first and last sync, and its size does not depend
    on the number of sends.
    """
    spark = senders.sparkSession
    table = VersionedTable(spark, f"{output}/{GAPS_TABLE}")
    max_gap_sql = f"make_dt_interval(0, 0, {max_minutes:d})"
    slot = expr(f"(synced_at - TIMESTAMP_NTZ '0001-01-01') DIV {max_gap_sql} AS slot")
    slots = (
        _with_platform(read_landing_stream(spark, FEED, landing_path, pace), senders)
        .groupBy("sender_esp", slot)
        .agg(
            F.min("synced_at").alias("first_sync"),
            F.max("synced_at").alias("last_sync"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        platform_window = Window.partitionBy("sender_esp").orderBy("slot")
        gaps_df = batch_df.select(
            "sender_esp",
            lag("last_sync").over(platform_window).alias("gap_start"),
            col("first_sync").alias("gap_end"),
        )
        gap_minutes = expr("double(CAST(gap_end - gap_start AS DECIMAL(24, 6))) / 60")
        table.overwrite(
            gaps_df.filter(f"gap_end - gap_start > {max_gap_sql}").withColumn(
                "gap_minutes", gap_minutes
            )
        )

    return start_foreach_batch(
        slots, process_batch, f"{output}/checkpoints/{GAPS_TABLE}", pace, "complete"
    )
