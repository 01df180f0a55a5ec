"""Incremental ingestion matches a full merge and rewrites only the affected partitions."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from sendscope import Settings, Store, Warehouse, build_cube
from sendscope.operators import merge
from sendscope.plans.ingest import quarantine_path
from sendscope.sources import keyed
from sendscope.sources.monthly import write_sends_by_month
from sendscope.sources.schemas import DELIVERIES, FEED, INTERNAL_RECIPIENTS, SENDS
from sendscope.sources.versions import UNDATED_LABEL, VersionedTable
from tests.builders import (
    account,
    make_delivery,
    hour,
    lead,
    send,
    version,
    week,
    write_table,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    stopping_before_commit,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def labels(*weeks):
    return {UNDATED_LABEL if offset is None else str(week(offset)) for offset in weeks}


def test_sync_replaces_all_stored_duplicates_with_latest_version(spark, make, store):
    sends = make.sends(
        *2 * [send("kept")], send("x", has_opportunity=True), send("x", send_date=None)
    )
    feed = make.feed(
        version(9, "x", at=0, send_status="earlier"),
        version(1, "x", at=1, send_status="same time"),
        *2 * [version(2, "x", at=1, send_status=None, send_date=week(5))],
        version(3, "new"),
        version(4, None),
        version(5, ""),
    )
    merged = store.start(sends).sync(feed).read()
    assert_same_rows(
        merged.select("send_id", "send_status", "has_opportunity", "origin"),
        [
            *2 * [("kept", "sent", False, "kept")],
            ("x", None, False, "updated"),
            ("new", "sent", False, "inserted"),
        ],
    )
    assert_same_rows(merge.sync_sends(sends, feed), merged)
    assert store.sync(feed).current().number == 2
    rejected = VersionedTable(spark, quarantine_path(store.root, FEED)).read()
    assert_same_rows(
        rejected.select("feed_row_id", "reason"),
        [(4, "missing_send_id"), (5, "empty_send_id")],
    )


def test_older_feed_does_not_overwrite_newer_send(make):
    newer = merge.sync_sends(
        make.sends(send()), make.feed(version(2, "s", at=1, is_bounced=True))
    )
    assert collect_rows(
        merge.sync_sends(newer, make.feed(version(1, "s"))), "is_bounced"
    ) == [(True,)]


def test_interrupted_sync_preserves_previous_table_version(spark, make, store):
    store.start(make.sends(send("a")))
    feed = make.feed(version(1, "b"))
    with stopping_before_commit(SENDS):
        store.sync(feed)
    assert Warehouse(spark, store.root).sends.count() == 1
    assert store.sync(feed).read().count() == 2


def test_sync_preserves_columns_from_both_schemas(make, store):
    sends = make.sends(send("old", send_date=week(-1))).withColumn("legacy", lit(1))
    feed = make.feed(version(1, "new")).withColumn("added", lit(2))
    for merged in (merge.sync_sends(sends, feed), store.start(sends).sync(feed).read()):
        assert_same_rows(merged.select("legacy", "added"), [(1, None), (None, 2)])


def test_lead_import_uses_first_delivery_and_is_insert_only(spark, make, store):
    leads = make.leads(lead("stored", None, cohort_flag=None, created_at=None))
    deliveries = make.deliveries(
        make_delivery(1, "stored"),
        make_delivery(2, "new", at=5, source="later"),
        make_delivery(4, "new", source="same time"),
        make_delivery(3, "new"),
        make_delivery(5, "New", source=None),
        make_delivery(6, ""),
    )
    store.start(leads=leads).import_leads(deliveries)
    imported = store.leads.read().select(*leads.columns, "is_new")
    assert_same_rows(
        imported.drop("industry_raw"),
        [
            ("stored", None, None, None, False),
            ("new", "intent_vendor_a", "intent", hour(0), True),
            ("New", None, "prospecting", hour(0), True),
        ],
    )
    assert_same_rows(merge.import_leads(leads, deliveries), imported)
    assert store.import_leads(deliveries).current().number == 2
    rejected = VersionedTable(spark, quarantine_path(store.root, DELIVERIES)).read()
    assert collect_rows(rejected, "delivery_row_id", "reason") == [(6, "empty_lead_id")]


def test_refresh_rewrites_only_affected_weeks_and_matches_full_rebuild(make, store):
    sends, leads, senders = make.star(
        send("untouched"),
        send("moves", send_date=week(1)),
        send("orphan", send_date=week(2), lead_id="late"),
    )
    feed = make.feed(version(1, "moves", send_date=None), version(2, None, at=3))
    deliveries = make.deliveries(make_delivery(1, "late"))
    store.start(sends, leads).refresh_cube(senders)
    with stopping_before_commit("cube"):
        store.run_cycle(senders, feed, deliveries)

    rebuilt = build_cube(
        merge.sync_sends(sends, feed), merge.import_leads(leads, deliveries), senders
    )
    for _ in range(2):
        cube = store.run_cycle(senders, feed, deliveries)
        assert_same_rows(cube.read(), rebuilt)
        assert (
            set(cube.partitions()) == labels(0, 2, None) and cube.current().number == 2
        )
        assert (
            cube.changed_since(1)
            == set(cube.notes()["refreshed_weeks"])
            == labels(1, 2, None)
        )
        assert store.sends.changed_since(1) == labels(1, None)
        assert cube.notes()["synced_through"] == str(hour(3))


@pytest.mark.parametrize("refresh_between", [True, False])
def test_out_of_order_feeds_match_full_rebuild(make, store, refresh_between):
    sends, leads, senders = make.star(
        send("a"),
        send("x", send_date=week(-1), lead_id="x"),
        send("y", send_date=week(-2), lead_id="y"),
    )
    cycles = [
        (
            [version(1, "a", at=1, has_human_reply=True), version(2, "b", at=1)],
            [make_delivery(1, "x")],
        ),
        ([version(5, "b", at=9, send_date=week(1), has_opportunity=True)], []),
        (
            [version(3, "b", at=5, is_bounced=True), version(4, "c", at=5)],
            [make_delivery(2, "y")],
        ),
    ]
    store.start(sends, leads).refresh_cube(senders)
    for feed_rows, delivery_rows in cycles:
        store.take_in(make.feed(*feed_rows), make.deliveries(*delivery_rows))
        if refresh_between:
            store.refresh_cube(senders)
    cube = store.refresh_cube(senders)
    assert_same_rows(
        cube.read().select(
            "send_week", "sends", "human_replies", "opportunities", "bounces"
        ),
        [
            (week(-2), 1, 0, 0, 0),
            (week(-1), 1, 0, 0, 0),
            (week(0), 2, 1, 0, 0),
            (week(1), 1, 0, 1, 0),
        ],
    )
    expected_weeks = labels(-2, 0) if refresh_between else labels(-2, -1, 0, 1)
    assert set(cube.notes()["refreshed_weeks"]) == expected_weeks


def test_cycle_does_not_read_unaffected_weeks(make, store, tmp_path, without_broadcast):
    sends, leads, senders = make.star(send("old", send_date=week(-9)), send("recent"))
    store.start(sends, leads).refresh_cube(senders)
    (file,) = (tmp_path / SENDS).glob(f"data/*/send_date={week(-9)}/*.parquet")
    file.write_bytes(b"made unreadable on purpose")
    feed = make.feed(
        version(1, "recent", has_opportunity=True), version(2, "new", lead_id="late")
    )
    cube = store.run_cycle(senders, feed, make.deliveries(make_delivery(1, "late")))
    assert_same_rows(cube.read().select("sends", "opportunities"), [(1, 0), (2, 1)])


def test_join_does_not_shuffle_bucketed_key_index(
    make, store, without_broadcast, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", 0)
    entries = store.start(make.sends(send())).sends.index_entries(
        make.sends(send()), "send_id"
    )
    plan = get_physical_plan(entries)
    assert "Bucketed: true" in plan and plan.count("hashpartitioning") == 1


def test_index_rebuild_drops_stale_entries_for_moved_keys(make, store, monkeypatch):
    monkeypatch.setattr(keyed, "MERGES_PER_INDEX", 1)
    store.start(make.sends(send()), make.leads())
    for sync_number, expected in ((1, labels(0, 1)), (2, labels(2))):
        store.sync(make.feed(version(sync_number, "s", send_date=week(sync_number))))
        assert store.sends.partitions_with(make.sends(send()), "send_id") == expected
        assert collect_rows(store.sends.read(), "send_date") == [(week(sync_number),)]
    assert sum("/keys/" in folder for folder in store.sends.unused_folders(keep=1)) == 2


def test_sync_preserves_monthly_partitioning(spark, make, store):
    sends, leads, senders = make.star(
        send("may", send_date=date(2025, 5, 31)), send("early")
    )
    write_sends_by_month(sends, store.sends.root)
    store.start(Warehouse(spark, store.root).sends, leads).refresh_cube(senders)
    feed = make.feed(version(1, "june", send_date=date(2025, 6, 1)))
    cube = store.run_cycle(senders, feed, make.deliveries())
    assert store.sends.changed_since(2) == {"2025-06"}
    assert_same_rows(
        cube.read().select("send_week", "sends"), [(week(0), 1), (week(2), 2)]
    )


def test_changed_accounts_or_settings_trigger_cube_rebuild(spark, make, store):
    sends, leads, senders = make.star(send())
    store.start(sends, leads).refresh_cube(senders)
    new_senders = make.senders(account(esp="moved"))
    assert collect_rows(store.refresh_cube(new_senders).read(), "sender_esp") == [
        ("moved",)
    ]
    remapped = Store(spark, store.root, Settings(intent_sources=())).refresh_cube(
        new_senders
    )
    assert collect_rows(remapped.read(), "cohort_type") == [("prospecting",)]


def test_new_internal_list_flags_stored_sends_and_flags_survive_sync(
    spark, make, store
):
    staff_send = send("staff", recipient_email="qa@inside.example")
    store.start(make.sends(staff_send, send("other", send_date=week(-1))))
    internal_recipients = make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    Store(spark, store.root, internal_recipients=internal_recipients).sync(make.feed())
    store.sync(make.feed(version(1, "staff")))
    flags = store.sends.read().select("send_id", "is_internal_test")
    assert_same_rows(flags, [("staff", True), ("other", False)])
    assert store.sends.changed_since(1) == labels(0)


def test_start_from_rejects_changed_source_files(spark, store, tmp_path):
    source = tmp_path / "source"
    write_table(source / f"{SENDS}.parquet" / "0.parquet", SENDS, [send("a")])
    store.start_from(Warehouse(spark, source), SENDS)
    write_table(source / f"{SENDS}.parquet" / "1.parquet", SENDS, [send("b")])
    with pytest.raises(ValueError, match="started from other files"):
        store.start_from(Warehouse(spark, source), SENDS)
