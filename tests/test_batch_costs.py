"""Initial store loads and large batch merges avoid unnecessary shuffles and writes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sendscope import Store, Warehouse, build_cube
from sendscope.operators import merge, screening
from sendscope.plans.change_log import ChangeLog
from sendscope.plans.ingest import get_rewritten_days
from sendscope.plans.sync_to_report import sync_to_report
from sendscope.sources import buckets, keyed
from sendscope.sources.monthly import BY_MONTH
from sendscope.sources.schemas import (
    DELIVERIES,
    FEED,
    INTERNAL_RECIPIENTS,
    LEADS,
    SENDERS,
    SENDS,
)
from sendscope.sources.versions import SENDS_BY_DAY
from tests.builders import (
    MONDAY,
    account,
    make_delivery,
    hour,
    lead,
    send,
    version,
    write_table,
)
from tests.support import assert_same_rows, configured, collect_rows

MANY, FEW = 200, 30

NEW_SEND_ROWS = [
    version(10 + n, f"new{n}", send_date=MONDAY + timedelta(days=1 + n // 100))
    for n in range(MANY)
]
BATCH = [
    *NEW_SEND_ROWS,
    version(1, "s", has_opportunity=True),
    version(2, "twice", at=1, is_bounced=True),
    version(3, "twice"),
]


def get_shuffle_stats(node):
    """Yield the column names and row count of each shuffle in an executed plan."""
    if node.nodeName() == "Exchange":
        num_rows = node.metrics().apply("shuffleRecordsWritten").value()
        yield set(node.schema().fieldNames()), num_rows
    for index in range(node.children().size()):
        yield from get_shuffle_stats(node.children().apply(index))


class BatchCosts:
    """Track the number of rows written and shuffled by DataFrame writes."""

    def __init__(self):
        self.shuffles, self.writes = [], []

    def watching(self, write_method):
        def instrumented_write(writer, *args, **kwargs):
            df = writer._df
            self.writes.append((set(df.columns), len(df.collect())))
            self.shuffles.extend(
                [*get_shuffle_stats(df._jdf.queryExecution().executedPlan())]
            )
            write_method(writer, *args, **kwargs)

        return instrumented_write

    def shuffled(self, *column_names):
        return sum(
            num_rows
            for columns, num_rows in self.shuffles
            if columns >= set(column_names)
        )

    def carried(self, key):
        """Return the number of rows shuffled with `key` and at least one other column."""
        return sum(num_rows for columns, num_rows in self.shuffles if columns > {key})


@pytest.fixture
def costs(spark, monkeypatch, without_broadcast):
    tracker = BatchCosts()
    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, tracker.watching(getattr(DataFrameWriter, name))
        )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield tracker


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_sync_shuffles_only_sends_with_multiple_versions(make, store, costs):
    sends = make.sends(send(), send())
    feed = make.feed(*BATCH)
    log = store.start(sends).sync(feed).read()
    assert costs.carried("send_id") < FEW
    assert_same_rows(log, merge.sync_sends(sends, feed).select(*log.columns))


def test_upsert_applies_transforming_merge_rule_to_single_row_keys(
    spark, make, tmp_path, costs
):
    sends = make.sends(send())
    table = keyed.KeyedTable(spark, tmp_path, ["send_id"]).create(
        sends.schema, SENDS_BY_DAY
    )
    table.upsert(sends, lambda row: F.max(row).withField("send_status", lit("seen")))
    assert collect_rows(table.read(), "send_status") == [("seen",)]


def test_large_leads_table_is_bucketed_without_shuffle(make, store, costs, monkeypatch):
    monkeypatch.setattr(buckets, "MIN_FILE_ROWS", 0)
    lead_ids = [f"lead{n}" for n in range(MANY)]
    senders = make.senders(account())
    sends = make.sends(*(send(lead_id, lead_id=lead_id) for lead_id in lead_ids))
    leads = make.leads(*(lead(lead_id, source=lead_id) for lead_id in lead_ids))
    store.start(sends).use_leads(leads)
    assert costs.shuffled("lead_source_raw") == 0
    assert_same_rows(store.live_cube(senders), build_cube(sends, leads, senders))


def test_bucketed_write_shuffles_to_avoid_small_files(spark):
    min_rows = 4**2 * buckets.MIN_FILE_ROWS
    assert buckets.can_write_without_shuffle(spark.range(min_rows), 4)
    assert not buckets.can_write_without_shuffle(spark.range(min_rows - 1), 4)


def test_large_log_is_indexed_without_shuffle(make, store, costs, monkeypatch):
    monkeypatch.setattr(buckets, "MIN_FILE_ROWS", 0)
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 0)
    internal_send = send(
        "qa", lead_id=None, send_date=None, recipient_email="qa@inside.example"
    )
    sends, leads, _ = make.star(
        internal_send, send("qa"), *(send(f"n{n}") for n in range(MANY))
    )
    store.start(sends, leads)
    assert costs.shuffled() < FEW
    assert store.sends.partitions_with(leads, "lead_id") == {str(MONDAY)}
    log = store.apply_internal_list(
        make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    )
    assert collect_rows(log.read().filter("is_internal_test"), "send_id") == 2 * [
        ("qa",)
    ]


def test_new_send_is_written_once_to_log_and_once_to_change_files(make, store, costs):
    feed = make.feed(*NEW_SEND_ROWS)
    log = store.start(make.sends()).sync(feed)
    assert (
        sum(num_rows for columns, num_rows in costs.writes if "send_id" in columns)
        == 2 * MANY
    )
    assert log.changes_since(1).count() == MANY
    store.sync(feed)
    assert len(list(Path(log.root).glob("changes/*"))) == 1


def test_initial_feed_shuffles_only_sends_with_multiple_versions(make, store, costs):
    sends = make.sends(send(), send(), send("kept"))
    feed = make.feed(*BATCH)
    log = store.start(sends, feed=feed).sends.read()
    assert costs.carried("send_id") < FEW
    assert_same_rows(log, merge.sync_sends(sends, feed).select(*log.columns))


def test_new_lead_is_shuffled_once_for_deduplication_and_once_for_bucketing(
    make, store, costs
):
    leads = make.leads(lead())
    duplicates = make_delivery(1, "lead", source="resold"), make_delivery(
        2, "new0", at=-1, source="first"
    )
    deliveries = make.deliveries(
        *duplicates, *(make_delivery(10 + n, f"new{n}") for n in range(MANY))
    )
    imported = store.start(leads=leads).import_leads(deliveries).read()
    assert costs.carried("lead_id") < 2 * MANY + FEW
    expected = merge.import_leads(leads, deliveries)
    assert_same_rows(imported.select(*expected.columns), expected)


def test_initial_feed_does_not_shuffle_key_hashes_of_unmatched_sends(
    make, store, costs
):
    sends = make.sends(*(send(f"n{n}") for n in range(MANY)))
    feed = make.feed(version(1, "n1", is_bounced=True), version(2, "new"))
    log = store.start(sends, feed=feed).sends.read()
    assert costs.shuffled("key_hash") - costs.shuffled("key_hash", "label") < FEW
    assert_same_rows(log, merge.sync_sends(sends, feed).select(*log.columns))


def test_change_log_sorts_only_sends_with_multiple_versions(make, store, costs):
    sends, leads, senders = make.star(send())
    log = ChangeLog(store.start(sends, leads)).apply(make.feed(*BATCH), senders).read()
    assert costs.carried("send_id") < FEW
    assert_same_rows(
        log.select(
            "synced_at", "sends_change", "opportunities_change", "bounces_change"
        ),
        [(hour(0), MANY + 1, 1, 0), (hour(1), 0, 0, 1)],
    )


def test_ids_missing_from_index_are_not_joined_with_stored_sends(make, store, costs):
    log = store.start(make.sends(send(), send())).sync(make.feed(*BATCH)).read()
    assert costs.shuffled("send_id") < MANY + FEW
    assert collect_rows(
        log.filter("origin = 'updated'"), "send_id", "has_opportunity"
    ) == [("s", True)]


def test_index_bucket_of_large_log_sorts_within_512_mib(spark):
    num_keys, sorted_entry_bytes = 10**9, 84
    num_buckets = buckets.compute_num_buckets(
        spark.range(num_keys), keyed.KEYS_PER_BUCKET
    )
    assert num_keys / num_buckets * sorted_entry_bytes < 2**29


def test_sync_to_report_does_not_shuffle_full_rows_of_new_sends(
    spark, tmp_path, store, costs
):
    tables = {
        SENDS: [send()],
        LEADS: [lead()],
        SENDERS: [account()],
        FEED: BATCH,
        DELIVERIES: [],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    sunday = MONDAY + timedelta(days=6)
    report = sync_to_report(Warehouse(spark, tmp_path), MONDAY, sunday, store.root)
    assert costs.carried("send_id") < FEW
    assert collect_rows(report.read("snapshot"), "sends", "opportunities") == [
        (MANY + 2, 1)
    ]


def test_delta_includes_sends_and_leads_that_bypassed_merge(make, store, costs):
    sends, leads, senders = make.star(send(), send("waits", lead_id="late"))
    initial_state = store.start(sends, leads).inputs(senders).state()
    store.take_in(make.feed(*BATCH), make.deliveries(make_delivery(1, "late")))
    delta = store.inputs(senders).delta_since(initial_state)
    assert costs.carried("send_id") < FEW
    assert_same_rows(
        delta.select("cause", "sends", "opportunities", "bounces"),
        [("sends", MANY + 1, 1, 1), ("leads", 1, 0, 0)],
    )


def test_delta_skips_lookup_for_leads_without_prior_sends(
    make, store, costs, tmp_path, monkeypatch
):
    new_ids = [f"new{n}" for n in range(MANY)]
    later_date = MONDAY + timedelta(days=1)
    stored_sends = (send(f"n{n}") for n in range(MANY))
    sends, leads, senders = make.star(send("waits", lead_id="late"), *stored_sends)
    initial_state = store.start(sends, leads).inputs(senders).state()
    store.take_in(
        make.feed(
            *(
                version(n, new_id, lead_id=new_id, send_date=later_date)
                for n, new_id in enumerate(new_ids)
            )
        ),
        make.deliveries(
            *(make_delivery(n, new_id) for n, new_id in enumerate([*new_ids, "late"]))
        ),
    )
    # The new leads saturate a one-word filter, as tens of millions would at the production size.
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    costs.shuffles.clear()
    delta = store.inputs(senders).delta_since(initial_state)
    delta.write.parquet(str(tmp_path / "delta"))
    # New sends are shuffled for the account and lead joins, and new leads for the prior-send join.
    assert costs.carried("lead_id") < 3 * MANY + FEW
    assert_same_rows(delta.select("cause", "sends"), [("sends", MANY), ("leads", 1)])


@pytest.mark.parametrize("layout", [None, SENDS_BY_DAY, BY_MONTH])
def test_late_arriving_lead_matches_prior_sends_regardless_of_current_partition(
    make, store, without_broadcast, layout
):
    late_lead = {"lead_id": "late"}
    later_date = MONDAY + timedelta(weeks=5)
    sends, leads, senders = make.star(
        send("moves", **late_lead), send("stays", send_date=None, **late_lead)
    )
    initial_state = store.start(sends, leads).inputs(senders).state()
    feed = (
        version(n, send_id, send_date=later_date, **late_lead)
        for n, send_id in enumerate(["moves", "new"])
    )
    store.take_in(make.feed(*feed), make.deliveries(make_delivery(1, "late")))
    if layout:
        store.sends.rearrange(layout)
    assert_same_rows(
        store.inputs(senders)
        .delta_since(initial_state)
        .select("cause", "send_week", "sends"),
        [
            ("leads", MONDAY, 1),
            ("leads", None, 1),
            ("sends", MONDAY, -1),
            ("sends", later_date, 2),
        ],
    )


def test_new_daily_partitions_are_written_without_shuffle(make, store, costs):
    log = store.start(make.sends(send(), send("kept"))).sync(make.feed(*BATCH))
    assert costs.carried("send_id") < FEW
    new_days = [(MONDAY + timedelta(days=offset), 0, 100, 100) for offset in (1, 2)]
    assert_same_rows(get_rewritten_days(log, 1), [(MONDAY, 1, 2, 3), *new_days])
