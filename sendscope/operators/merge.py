"""Upsert the platform's sync feed into sends and merge vendor deliveries into leads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when

from sendscope.functions.rules import classify_cohort, has_id
from sendscope.operators.metrics import union_all
from sendscope.settings import DEFAULT_SETTINGS, Settings

# Ordering columns for send versions and lead deliveries.
FEED_ORDER = ("synced_at", "feed_row_id")
DELIVERY_ORDER = ("delivered_at", "delivery_row_id")


def get_rejected_rows(batch: DataFrame, key: str) -> DataFrame:
    """Return rows that cannot be merged because `key` is null or empty, with a `reason` column."""
    reason = when(col(key).isNull(), f"missing_{key}").otherwise(f"empty_{key}")
    return batch.filter(~has_id(key)).withColumn("reason", reason)


def _deduplicate_by_key(
    batch: DataFrame,
    key: str,
    agg_fn: Callable[[Column, Column], Column],
    order_by: tuple[str, ...],
) -> DataFrame:
    """Keep one row per valid `key`. Unlike a window, aggregation deduplicates before shuffling."""
    payload = struct(*batch.drop(key).columns)
    deduped = (
        batch.filter(has_id(key))
        .groupBy(key)
        .agg(agg_fn(payload, struct(*order_by)).alias("row"))
    )
    return deduped.select(key, "row.*")


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each send, including its `synced_at` and `feed_row_id`."""
    return _deduplicate_by_key(feed.drop("batch_id"), "send_id", max_by, FEED_ORDER)


def latest_version_agg(row: Column) -> Column:
    """Build an aggregate for a send's latest row. Incoming rows must have origin `inserted`."""
    origin = expr("if(bool_and(origin = 'inserted'), 'inserted', 'updated')")
    return max_by(row, struct(*FEED_ORDER)).withField("origin", origin)


def upsert_versions(sends: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert `versions` into `sends`, keeping only the latest row for each synced `send_id`.

    Adds `origin`: `updated` or `inserted` for synced sends, and `kept` for all other stored rows.
    Rows retain `synced_at` and `feed_row_id`, so a late older version never overwrites a newer one.
    """
    synced_ids = versions.select("send_id")
    unchanged = sends.join(synced_ids, "send_id", "left_anti").withColumn(
        "origin", lit("kept")
    )
    matched = sends.join(synced_ids, "send_id", "left_semi").withColumn(
        "origin", lit("updated")
    )
    candidates = union_all([matched, versions.withColumn("origin", lit("inserted"))])
    latest = candidates.groupBy("send_id").agg(
        latest_version_agg(struct(*candidates.columns)).alias("row")
    )
    return union_all([unchanged, latest.select("row.*")])


def sync_sends(sends: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge `feed` into the send log. Idempotent except for the `origin` column."""
    return upsert_versions(sends, get_latest_versions(feed))


def get_first_deliveries(
    deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest delivery of each lead, with its `cohort_flag` and `delivery_row_id`."""
    earliest = _deduplicate_by_key(
        deliveries.drop("delivery_id"), "lead_id", min_by, DELIVERY_ORDER
    )
    classified = earliest.withColumn(
        "cohort_flag", classify_cohort("lead_source_raw", settings)
    )
    return classified.withColumnRenamed("delivered_at", "created_at")


def get_new_leads(
    leads: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the delivered leads that are not already in `leads`."""
    delivered = get_first_deliveries(deliveries, settings).drop("delivery_row_id")
    return delivered.join(leads.select("lead_id"), "lead_id", "left_anti")


def append_leads(leads: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Append `new_leads` to `leads`, adding an `is_new` flag to distinguish them."""
    existing_leads = leads.withColumn("is_new", lit(False))
    return union_all([existing_leads, new_leads.withColumn("is_new", lit(True))])


def import_leads(
    leads: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Insert new leads from `deliveries`. Existing leads are never updated, even if redelivered."""
    return append_leads(leads, get_new_leads(leads, deliveries, settings))
