"""Batches and repairs shuffle only the affected sends, not the entire send log."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sendscope import Store
from sendscope.operators import merge, screening
from sendscope.operators.deltas import build_validity_intervals
from sendscope.plans import ingest, repair, traffic
from sendscope.session import unless_configured
from sendscope.sources.schemas import INTERNAL_RECIPIENTS
from sendscope.sources.versions import SENDS_BY_DAY
from tests.builders import MONDAY, make_delivery, hour, send, version
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    get_shuffled_columns,
)

UNAFFECTED_SENDS = [
    send(f"n{n}", send_date=MONDAY + timedelta(days=n // 100)) for n in range(200)
]
MAX_SHUFFLED_ROWS = 30


def count_shuffled_sends(df):
    """Execute `df` and count the shuffled rows that include both `send_id` and `lead_id`."""

    def count_subtree(node):
        num_rows, columns = 0, node.schema().fieldNames()
        if node.nodeName() == "Exchange" and {"send_id", "lead_id"} <= set(columns):
            num_rows = node.metrics().apply("shuffleRecordsWritten").value()
        return num_rows + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def moved(spark, monkeypatch, without_broadcast):
    """Record `count_shuffled_sends` for each table with a `send_id` that the test writes."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        if "send_id" in writer._df.columns:
            counts.append(count_shuffled_sends(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield counts


def test_clean_sync_shuffles_only_synced_and_internal_sends(
    spark, make, tmp_path, moved
):
    internal_recipients = make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    sends = make.sends(
        send("qa", recipient_email="qa@inside.example"), send("qa"), *UNAFFECTED_SENDS
    )
    store = Store(spark, tmp_path, internal_recipients=internal_recipients).start(sends)
    store.sync(make.feed(version(1, "n1", is_warmup=True), version(2, "new")))
    traffic.refresh_traffic_tables(store)
    counts = [
        traffic.traffic_table(store, name).read().count()
        for name in traffic.TRAFFIC_TABLES
    ]
    assert counts == [200, 1, 2] and sum(moved) < MAX_SHUFFLED_ROWS
    footers = map(pq.read_metadata, Path(store.sends.root).glob("data/*/*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_only_unclustered_log_needs_repartitioning_by_day(make, without_broadcast):
    sends = make.sends(*UNAFFECTED_SENDS)
    assert SENDS_BY_DAY.suits(sends) and not SENDS_BY_DAY.suits(
        sends.repartition(16, "send_id")
    )


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    make, monkeypatch
):
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    sends = make.sends(send(None), *UNAFFECTED_SENDS)
    targets = make.sends(send(None), *UNAFFECTED_SENDS[:20])
    candidates, unmatched = screening.split_by_bloom_filter(
        sends, {"send_id": screening.hash_keys(targets, "send_id")}
    )
    assert (
        set(collect_rows(targets)) < set(collect_rows(candidates))
        and not unmatched.isEmpty()
    )
    assert_same_rows(candidates.union(unmatched), sends)


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first, second = (unless_configured(spark, {key: "7"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "7"
    assert spark.conf.get(key, None) is None


def test_validity_intervals_use_single_shuffle(make, without_broadcast):
    stored = {**version(0, "s"), "feed_row_id": None, "synced_at": None}
    retried = version(2, "s", at=1)
    tagged = version(1, "s", at=1, is_internal_test=True)
    versions = make.feed(
        stored, stored, tagged, retried, retried, version(3, "s", at=2)
    )
    intervals = build_validity_intervals(versions, keeps_tags=True)
    assert len(get_shuffled_columns(intervals)) == 1
    assert_same_rows(
        intervals.select("feed_row_id", "replaced_at", "is_internal_test"),
        [*2 * [(None, hour(1), False)], (2, hour(2), True), (3, None, True)],
    )


def test_new_internal_list_shuffles_only_flagged_sends(spark, make, tmp_path, moved):
    sends = make.sends(
        send("qa", recipient_email="qa@inside.example"), *UNAFFECTED_SENDS
    )
    store = Store(spark, tmp_path).start(sends)
    log = store.apply_internal_list(
        make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    )
    assert collect_rows(log.read().filter("is_internal_test"), "send_id") == [("qa",)]
    assert log.read().count() == 201 and sum(moved) < MAX_SHUFFLED_ROWS


def test_preview_merges_only_synced_sends(make, moved):
    tables = make.star(send("waits", lead_id="late"), *UNAFFECTED_SENDS)
    feed = make.feed(version(1, "n1", has_opportunity=True))
    preview = ingest.preview_restatement(
        *tables, feed, make.deliveries(make_delivery(1, "late"))
    )
    assert count_shuffled_sends(preview) + sum(moved) < MAX_SHUFFLED_ROWS
    assert collect_rows(preview, "sends_before", "sends_after", "opps_after") == [
        (200, 201, 1)
    ]


def test_initial_feed_shuffles_only_affected_sends(spark, make, tmp_path, moved):
    sends = make.sends(send("n1"), *UNAFFECTED_SENDS)
    feed = make.feed(version(1, "n1", send_date=None), version(2, "new"))
    log = Store(spark, tmp_path).start(sends, feed=feed).sends.read()
    assert sum(moved) < MAX_SHUFFLED_ROWS
    assert_same_rows(log, merge.sync_sends(sends, feed).select(*log.columns))


def test_repair_shuffles_only_invalid_sends(make, tmp_path, moved):
    orphan = send("lost", lead_id=None, sender_account_id=None)
    tables = make.star(
        send("n1"), send("waits", lead_id="late"), orphan, *UNAFFECTED_SENDS
    )
    deliveries = make.deliveries(make_delivery(1, "late"))
    sends = repair.repair_send_log(*tables, deliveries, MONDAY, str(tmp_path)).sends
    assert count_shuffled_sends(sends) + sum(moved) < MAX_SHUFFLED_ROWS
    assert_same_rows(
        sends.select("stored_copies", "lead_state", "sender_known"),
        [(2, "known", True), (1, "recovered", True), (1, "missing", False)]
        + 199 * [(1, "known", True)],
    )
