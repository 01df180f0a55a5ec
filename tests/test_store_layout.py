"""Tests for the data a store reads, writes and retains when processing a batch."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sendscope import Store, Warehouse, build_cube
from sendscope.operators import merge
from sendscope.operators.filters import filter_week_range
from sendscope.operators.joins import KEY_SHARES
from sendscope.plans import store as store_module
from sendscope.plans.ingest import get_imported_leads, get_rewritten_days
from sendscope.sources import keyed, versions
from sendscope.sources.schemas import INTERNAL_RECIPIENTS, LEADS, SENDS
from tests.builders import (
    MONDAY,
    account,
    make_delivery,
    hour,
    lead,
    send,
    version,
    week,
)
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_rows,
    get_shuffled_columns,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def day(offset):
    return MONDAY + timedelta(days=offset)


def list_day_partitions(store):
    return list(Path(store.sends.root).glob("data/*/send_date=*"))


def test_sync_rewrites_only_changed_day_partitions(make, store):
    sends = make.sends(
        *(send(f"{n}{x}", send_date=day(n)) for n in range(21) for x in "ab")
    )
    feed = make.feed(
        *(version(n, f"{n}a", send_date=day(n), is_bounced=True) for n in (2, 9, 16))
    )
    log = store.start(sends).sync(feed)
    assert_same_rows(
        get_rewritten_days(log, 1), [(day(n), 1, 1, 2) for n in (2, 9, 16)]
    )
    assert len(list_day_partitions(store)) == 21 + 3


def test_first_feed_is_merged_during_initial_load(spark, make, tmp_path):
    sends = make.sends(
        *2 * [send("twice")], send("staff", recipient_email="qa@inside.example")
    )
    internal_df = make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    feed = make.feed(
        version(1, "twice", 5, send_date=day(1)), version(2, "staff"), version(3, "x")
    )
    one_step, two_step = (
        Store(spark, tmp_path / name, internal_recipients=internal_df) for name in "ab"
    )
    one_step.start(sends, feed=feed)
    two_step.start(sends).start(sends, feed=feed)
    assert_same_rows(one_step.sends.read(), two_step.sends.read())
    assert (
        one_step.sends.notes() == two_step.sends.notes()
        and len(list_day_partitions(one_step)) == 2
    )
    assert one_step.sync(make.feed(version(0, "twice"))).current().number == 1


def test_small_key_lookup_prunes_index_buckets(make, store):
    log = store.start(
        make.sends(send(send_date=day(1)), *map(send, "abcdefghij"))
    ).sends
    for file in Path(log.root).glob("keys/send_id/*/*.parquet"):
        if str(day(1)) not in pq.read_table(file)["label"].to_pylist():
            file.write_bytes(b"made unreadable on purpose")
    assert log.partitions_with(make.sends(send()), "send_id") == {str(day(1))}


def test_sends_are_indexed_by_lead_only_after_leads_are_loaded(spark, make, store):
    sends, leads, senders = make.star(
        send(), send("waits", lead_id="late", send_date=day(1))
    )
    assert list(store.start(sends).sends.current().indexes) == ["send_id"]
    store.start(leads=leads).refresh_cube(senders)
    log = store.sync(make.feed(version(1, "new", lead_id="late", send_date=day(2))))
    assert log.changed_since(1) == {str(day(2))}
    late_deliveries = make.deliveries(make_delivery(1, "late"))
    assert log.partitions_with(late_deliveries, "lead_id") == {str(day(1)), str(day(2))}
    store.import_leads(late_deliveries)
    cube = store.refresh_cube(senders)
    assert (cube.notes()["method"], collect_rows(cube.read(), "sends")) == (
        "delta",
        [(3,)],
    )


def test_index_rebuild_keeps_all_columns_and_drops_stale_entries(
    spark, make, store, monkeypatch
):
    monkeypatch.setattr(keyed, "MERGES_PER_INDEX", 1)
    sends, leads, _ = make.star(send())
    store.start(sends, leads)
    log = keyed.KeyedTable(spark, store.sends.root, ["send_id"])
    for new_date in (day(2), day(3)):
        log.replace_rows(log.read(), log.read().withColumn("send_date", lit(new_date)))
    assert set(log.current().indexes) == {"send_id", "lead_id"}
    assert log.partitions_with(leads, "lead_id") == {str(day(3))}


def test_initial_load_with_feed_records_hot_lead_in_metadata(spark, awkward_dir, store):
    source = Warehouse(spark, awkward_dir)
    stored_sends = store.start(source.sends, feed=source.feed).sends.read()
    assert "lead-7" in stored_sends.schema["lead_id"].metadata[KEY_SHARES]


def test_cleanup_removes_superseded_partitions_but_retains_previous_snapshot(
    make, store
):
    store.start(make.sends(send(), send("other", send_date=day(1))))
    for batch_id in range(4):
        snapshot_df = store.sends.read()
        store.sync(make.feed(version(batch_id, "s", at=batch_id)))
        assert len(list_day_partitions(store)) == 3 and snapshot_df.count() == 2
    assert len(list(Path(store.sends.root).glob("data/*"))) == 3
    assert store.sends.unused_folders() == []


def test_partitions_from_other_applications_are_listed_but_not_deleted(
    make, store, monkeypatch
):
    (original,) = list_day_partitions(store.start(make.sends(send())))
    monkeypatch.delitem(versions._managed_folders, store.sends.root)
    for batch_id in range(3):
        store.sync(make.feed(version(batch_id, "s", at=batch_id)))
    assert (
        store.sends.unused_folders() == [str(original)]
        and len(list_day_partitions(store)) == 3
    )


def test_import_appends_new_leads_and_keeps_earliest_delivery(make, store):
    previous_files = set(
        store.start(leads=make.leads(lead())).leads.read().inputFiles()
    )
    for batch_id, lead_ids in enumerate((["a", "b", "lead"], ["c", "a"])):
        rows = (
            make_delivery(10 * batch_id + n, lead_id, at=9)
            for n, lead_id in enumerate(lead_ids)
        )
        current_files = set(
            store.import_leads(make.deliveries(*rows)).read().inputFiles()
        )
        assert previous_files < current_files
        previous_files = current_files
    late_deliveries = make.deliveries(
        make_delivery(99, "a", source="first"), make_delivery(98, "d")
    )
    leads = store.import_leads(late_deliveries)
    assert_same_rows(
        get_imported_leads(leads, 3).select(
            "lead_id", "lead_source_raw", "created_at", "action"
        ),
        [
            ("a", "first", hour(0), "corrected"),
            ("d", "intent_vendor_a", hour(0), "appended"),
        ],
    )
    assert leads.changed_since(3) == {"2", "4"} and leads.read().count() == 5


def test_small_batch_lookup_returns_each_row_once_without_shuffle(make, store):
    log = store.start(make.sends(send("a"), send("b"))).sends
    duplicates_df = (
        log.read().filter("send_id = 'a'").union(log.read().filter("send_id = 'a'"))
    )
    matched_df = log.rows_with(duplicates_df, ["send_id"])
    assert get_shuffled_columns(matched_df) == [] and collect_rows(
        matched_df, "send_id"
    ) == [("a",)]


def test_delivery_lookup_does_not_shuffle_stored_leads(
    spark, make, store, without_broadcast
):
    leads = store.start(leads=make.leads(lead())).leads
    deliveries = merge.get_first_deliveries(
        make.deliveries(make_delivery(1, "lead"), make_delivery(2, "new"))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        matched_df = leads.rows_with(deliveries, ["lead_id"])
        assert all(
            columns == {"lead_id"} for columns in get_shuffled_columns(matched_df)
        )
    assert collect_rows(matched_df, "lead_id") == [("lead",)]


def test_compacting_old_imports_preserves_incremental_cube_refresh(
    make, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_IMPORTS", 2)
    sends, leads, senders = make.star(
        *(send(lead_id, lead_id=lead_id) for lead_id in "abc")
    )
    store.start(sends, leads).refresh_cube(senders)
    for batch_id, lead_id in enumerate("abc"):
        store.import_leads(make.deliveries(make_delivery(batch_id, lead_id)))
    cube = store.refresh_cube(senders)
    assert store.leads.partitions() == ["3", "5"] and store.leads.read().count() == 4
    assert (cube.notes()["method"], collect_rows(cube.read(), "sends")) == (
        "delta",
        [(3,)],
    )


def test_single_week_cube_does_not_shuffle_leads_or_hot_key_sends(
    spark, awkward_dir, store, without_broadcast
):
    source = Warehouse(spark, awkward_dir)
    store.start(source.sends, source.leads).import_leads(source.deliveries)
    stored = Warehouse(spark, store.root)
    cube = filter_week_range(
        build_cube(stored.sends, stored.leads, source.senders), week(-2), week(-2)
    )
    assert re.search(
        r"Filter .*NOT \(lead_id#\d+ = lead-7\)", get_physical_plan(cube, "simple")
    )
    assert not any(
        {"lead_id", "lead_source"} <= columns for columns in get_shuffled_columns(cube)
    )

    all_leads = merge.import_leads(source.leads, source.deliveries)
    rebuilt = build_cube(
        source.sends, all_leads, source.senders, start=week(-2), end=week(-2)
    )
    assert any(
        {"lead_id", "lead_source"} <= columns
        for columns in get_shuffled_columns(rebuilt)
    )
    assert_same_rows(cube, rebuilt)


def test_incremental_refresh_skips_lead_shuffle_and_unchanged_sends(
    make, store, without_broadcast
):
    sends, leads, senders = make.star(
        send(), send("same day"), send("gone", lead_id=None)
    )
    cube = store.start(sends, leads).refresh_cube(senders)
    store.sync(make.feed(version(1, "s", has_opportunity=True)))
    delta = store.inputs(senders).delta_since(cube.notes())
    assert not any(
        {"lead_id", "lead_source"} <= columns for columns in get_shuffled_columns(delta)
    )
    for file in Path(store.sends.root).glob("data/*/*/*.parquet"):
        file.write_bytes(b"made unreadable on purpose")
    assert collect_rows(
        store.refresh_cube(senders).read(), "sends", "opportunities"
    ) == [(2, 1)]


@pytest.mark.parametrize(("tracked", "method"), [(24, "delta"), (1, "recount")])
def test_cube_refresh_handles_combined_send_and_lead_changes(
    spark, make, tmp_path, monkeypatch, tracked, method
):
    monkeypatch.setattr(store_module, "TRACKED_BATCHES", tracked)
    store = Store(spark, tmp_path)
    senders = make.senders(account())
    store.start(
        make.sends(send("stays", lead_id="a"), *2 * [send(lead_id="a")]), make.leads()
    )
    store.run_cycle(senders, make.feed(), make.deliveries(make_delivery(9, "a", at=9)))
    store.take_in(
        make.feed(
            version(1, "s", lead_id="b", send_date=week(1)),
            version(2, "new", lead_id="a"),
        ),
        make.deliveries(
            make_delivery(5, "a", at=5, source="second"), make_delivery(6, "b")
        ),
    )
    store.take_in(
        make.feed(version(3, "s", lead_id="a", send_date=week(2), is_bounced=True)),
        make.deliveries(make_delivery(1, "a", source="first")),
    )
    cube = store.refresh_cube(senders)
    assert cube.notes()["method"] == method
    assert_same_rows(cube.read(), store.live_cube(senders))
    assert_same_rows(
        cube.read().select("send_week", "lead_source", "sends", "bounces"),
        [(week(0), "first", 2, 0), (week(2), "first", 1, 1)],
    )


def test_store_supports_paths_with_spaces_and_leaves_no_catalog_tables(
    spark, make, tmp_path
):
    store = Store(spark, tmp_path / "my store").start(*make.star(send())[:2])
    store.take_in(
        make.feed(version(1, "new")), make.deliveries(make_delivery(1, "new"))
    )
    assert [
        Warehouse(spark, store.root).table(name).count() for name in (SENDS, LEADS)
    ] == [2, 2]
    assert all(table.isTemporary for table in spark.catalog.listTables())
