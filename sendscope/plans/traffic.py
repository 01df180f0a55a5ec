"""Split a store's sends into separate outreach, warm-up and internal tables.

Each send belongs to exactly one table, so consumers of the send log need no exclusion filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sendscope.functions.weeks import week_of
from sendscope.operators.metrics import union_and_sum
from sendscope.plans.store import SEND_LINEAGE_DEFAULTS, Store
from sendscope.session import map_concurrently, run_concurrently
from sendscope.sources.versions import VersionedTable

TRAFFIC_FOLDER = "traffic"
TRAFFIC_TABLES = ("send_log", "warmup", "internal")


def traffic_table(store: Store, name: str) -> VersionedTable:
    return VersionedTable(store.spark, f"{store.root}/{TRAFFIC_FOLDER}/{name}")


def refresh_traffic_tables(store: Store) -> None:
    """Refresh the three traffic tables, rewriting only the changed daily partitions of each."""
    send_log, warmup, internal = TRAFFIC_TABLES
    traffic_type = when(col("is_internal_test"), internal).when(
        col("is_warmup"), warmup
    )

    def refresh_table(name: str) -> None:
        table = traffic_table(store, name)
        predicate = traffic_type.otherwise(send_log) == name
        table.follow(
            store.sends,
            lambda df: df.filter(predicate).drop(*SEND_LINEAGE_DEFAULTS),
            row_by_row=True,
        )
        table.release(store.keep_versions)

    map_concurrently(store.spark, refresh_table, TRAFFIC_TABLES)


def update_internal_list(
    store: Store, internal_recipients: DataFrame, senders: DataFrame
) -> None:
    """Remove sends to new internal recipients from the send log and stored cube, without a sync.

    Only cube weeks that lose sends are restated. Sends stay internal if their entry is removed from
    the list. Reapplying the same list is idempotent and completes an interrupted run.
    """
    store.apply_internal_list(internal_recipients)
    run_concurrently(
        store.spark,
        lambda: refresh_traffic_tables(store),
        lambda: store.refresh_cube(senders),
    )


def summarize_weekly_traffic(store: Store) -> DataFrame:
    """Return weekly row counts for each traffic table alongside the stored cube's totals."""
    week = week_of("send_date").alias("send_week")
    row_count = lit(1)
    tables = [
        traffic_table(store, name).read().select(week, row_count.alias(f"{name}_rows"))
        for name in TRAFFIC_TABLES
    ]
    cube_metrics = (
        "sends AS cube_sends",
        "human_replies AS cube_replies",
        "opportunities AS cube_opps",
    )
    return union_and_sum(
        ["send_week"], *tables, store.cube.read().selectExpr("send_week", *cube_metrics)
    )
