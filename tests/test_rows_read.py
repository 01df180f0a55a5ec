"""Tests that a store reuses the results of earlier scans instead of rescanning a table.

All sends, leads and addresses here are synthetic test data.
"""

import pytest
from pyspark.sql.functions import col, expr, floor, log2

from sendscope import Store
from sendscope.operators import joins
from sendscope.plans import store as store_module
from sendscope.plans.ingest import quarantine_path
from sendscope.plans.stored_cube import synced_through
from sendscope.plans.traffic import (
    TRAFFIC_TABLES,
    refresh_traffic_tables,
    traffic_table,
)
from sendscope.sources import keyed
from sendscope.sources.schemas import FEED, INTERNAL_RECIPIENTS
from sendscope.sources.versions import SENDS_BY_DAY, UNDATED_LABEL, VersionedTable
from tests.builders import hour, lead, send, version, week
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("without_broadcast")

INTERNAL_EMAIL = "qa@inside.example"


class ScanCounter:
    """Expose a copy of a DataFrame as `rows` and count Spark's scans of it in `passes`."""

    def __init__(self, df):
        spark = df.sparkSession
        self._begun = scan_count = spark.sparkContext.accumulator(0)

        def count_scan(rows):
            scan_count.add(1)
            return rows

        rdd = spark.sparkContext.parallelize(df.collect(), 1).mapPartitions(count_scan)
        self.rows = spark.createDataFrame(rdd, df.schema)

    @property
    def passes(self):
        return self._begun.value


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def test_new_log_is_profiled_once_and_sampled_once(make, store):
    sends = make.sends(send(), send(), send("odd", lead_id=None, send_date=None))
    counter = ScanCounter(sends)
    log = store.start(counter.rows, make.leads(lead())).sends
    # The other five scans write the log, plus the non-hot and hot keys of its two indexes.
    assert counter.passes == 2 + 5
    assert_same_rows(log.read().select(*sends.columns), sends)
    assert log.partitions_with(make.sends(send("odd")), "send_id") == {UNDATED_LABEL}


def test_new_leads_are_counted_once_and_written_once(make, store):
    counter = ScanCounter(make.leads(lead(), lead("other", source=None)))
    assert store.start(leads=counter.rows).leads.read().count() == 2
    assert counter.passes == 2


def test_empty_log_can_be_stored(make, store):
    assert not SENDS_BY_DAY.suits(make.sends())
    assert store.start(make.sends(), make.leads()).sends.read().isEmpty()


@pytest.mark.parametrize("fetched", [100, 4])
def test_shared_sample_finds_same_hot_keys_as_per_column_samples(
    spark, monkeypatch, fetched
):
    monkeypatch.setattr(joins, "MAX_FETCHED_KEYS", fetched)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_remembered_shares", {})
    df = spark.range(500).select(
        col("id").alias("unique"),
        expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END").alias("value"),
        floor(log2("id")).alias("key"),
    )
    per_column_shares = [list(joins.key_shares(df, key).items()) for key in df.columns]
    assert list(map(len, per_column_shares)) == [0, 1, 3]
    monkeypatch.setattr(joins, "_remembered_shares", {})
    joins.sample_keys(df, *df.columns)
    assert len(joins._remembered_shares) == (3 if fetched == 100 else 0)
    assert [
        list(joins.key_shares(df, key).items()) for key in df.columns
    ] == per_column_shares


def test_newly_internal_sends_are_reclassified_in_one_scan(make, store, monkeypatch):
    other_sends = (
        send("warms", is_warmup=True),
        send("test", is_internal_test=True),
        send("kept"),
    )
    refresh_traffic_tables(
        store.start(
            make.sends(send("staff", recipient_email=INTERNAL_EMAIL), *other_sends)
        )
    )
    store.apply_internal_list(
        make.of(INTERNAL_RECIPIENTS, [(INTERNAL_EMAIL, "address")])
    )
    original_read, counters = store.sends.read, []

    def read_with_counter(days):
        counters.append(counter := ScanCounter(original_read(days)))
        return counter.rows

    monkeypatch.setattr(store.sends, "read", read_with_counter)
    refresh_traffic_tables(store)
    assert sum(counter.passes for counter in counters) == 1
    log, warmup, internal = (traffic_table(store, name) for name in TRAFFIC_TABLES)
    assert warmup.changed_since(1) == set()
    assert_same_rows(log.read(), make.sends(send("kept")))
    assert_same_rows(internal.read().select("send_id"), [("staff",), ("test",)])


@pytest.mark.parametrize("tracked", [24, 1])
def test_traffic_refresh_handles_duplicate_undated_and_moved_sends(
    spark, make, tmp_path, monkeypatch, tracked
):
    monkeypatch.setattr(store_module, "TRACKED_BATCHES", tracked)
    duplicates = *2 * [send("twin", recipient_email=INTERNAL_EMAIL)], send(
        "twin", send_date=None
    )
    send_with_nulls = send(
        "odd", recipient_email=None, is_warmup=None, is_internal_test=None
    )
    sends = make.sends(*duplicates, send_with_nulls, send("warms", is_warmup=True))
    refresh_traffic_tables(store := Store(spark, tmp_path).start(sends))
    store.sync(make.feed(version(1, "warms", send_date=week(1))))
    store.apply_internal_list(
        make.of(INTERNAL_RECIPIENTS, [(INTERNAL_EMAIL, "address")])
    )
    store.sync(make.feed(version(2, "warms", at=1, send_date=week(2), is_warmup=True)))
    refresh_traffic_tables(store)
    log, warmup, internal = (
        traffic_table(store, name).read().select("send_id", "send_date")
        for name in TRAFFIC_TABLES
    )
    assert_same_rows(log, [("odd", week(0))])
    assert_same_rows(warmup, [("warms", week(2))])
    assert_same_rows(internal, [*2 * [("twin", week(0))], ("twin", None)])


def test_feed_watermark_and_quarantine_weeks_share_one_scan(
    spark, make, store, monkeypatch
):
    feed = make.feed(version(1, "new"), *2 * [version(2, "")], version(3, None, at=200))
    counter = ScanCounter(feed)
    valid_df = store.start(make.sends(send())).usable_versions(feed)
    with monkeypatch.context() as patch:
        patch.setattr(store, "usable_versions", lambda _: valid_df)
        store.sync(counter.rows)
    # The merge's own scans are not counted; the second counted scan writes the rejected rows.
    assert counter.passes == 2
    store.sync(make.feed())
    assert synced_through(store.sends) == hour(200)
    assert_same_rows(
        VersionedTable(spark, quarantine_path(store.root, FEED))
        .read()
        .select("reason"),
        [("empty_send_id",), ("missing_send_id",)],
    )


def test_merged_rows_are_profiled_once(make, store, monkeypatch):
    store.start(
        make.sends(send(), send(), send("kept", send_date=week(2))), make.leads(lead())
    )
    original_write = keyed._write_signed
    counters_by_weight = {}

    def write_with_counter(df, weight, path):
        counters_by_weight[weight] = ScanCounter(original_write(df, weight, path))
        return counters_by_weight[weight].rows

    monkeypatch.setattr(keyed, "_write_signed", write_with_counter)
    moved = version(1, "s", send_date=week(1))
    undated = version(2, "odd", send_date=None, lead_id=None)
    log = store.sync(make.feed(moved, undated, undated))
    # The other six scans find the replaced rows, write the log, and write both parts of each index.
    assert counters_by_weight[1].passes == 1 + 6
    assert log.changed_since(1) == {str(week(0)), str(week(1)), UNDATED_LABEL}
    assert_same_rows(
        log.read().select("send_id", "send_date"),
        [("s", week(1)), ("kept", week(2)), ("odd", None)],
    )
