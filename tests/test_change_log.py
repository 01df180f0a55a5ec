"""Test the change log against diffs between cubes fully rebuilt after each sync run."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sendscope import Store, build_cube
from sendscope.dimensions import COUNTS, DIMENSIONS
from sendscope.operators import merge
from sendscope.plans.change_log import REPLACED_TABLE, ChangeLog
from sendscope.plans.ingest import quarantine_path
from sendscope.sources.schemas import FEED, INTERNAL_RECIPIENTS, SENDS
from sendscope.sources.versions import VersionedTable
from tests.builders import hour, send, version, week
from tests.support import assert_same_rows, collect_rows, stopping_before_commit

STORED_SENDS = [
    send("copies", has_opportunity=True),
    *2 * [send("copies")],
    send("untouched"),
]
FEED_ROWS = [
    version(1, "copies", at=0, has_opportunity=True),
    version(2, "new", at=0, send_status="queued"),
    version(3, "copies", at=30, send_date=week(1)),
    version(4, "new", at=30, is_bounced=True),
    version(5, "new", at=30, has_human_reply=True),
    version(6, "copies", at=60, send_date=week(1)),
    version(7, "new", at=90, send_date=None, has_human_reply=True),
    version(8, "", at=90),
]


@pytest.fixture(scope="module")
def tables(make):
    return make.star(*STORED_SENDS)


@pytest.fixture(scope="module")
def rebuilt_changes(make, tables):
    def rebuild_cube(as_of):
        feed = make.feed(*(row for row in FEED_ROWS if row["synced_at"] <= as_of))
        cube = build_cube(merge.sync_sends(tables[0], feed), *tables[1:])
        return as_of, {
            row[:6]: row[6:] for row in collect_rows(cube, *DIMENSIONS, *COUNTS)
        }

    zeros = (0,) * len(COUNTS)
    return [
        (
            as_of,
            *key,
            *(b - a for a, b in zip(before.get(key, zeros), after.get(key, zeros))),
        )
        for (_, before), (as_of, after) in pairwise(
            map(rebuild_cube, map(hour, range(-30, 91, 30)))
        )
        for key in before | after
        if before.get(key) != after.get(key)
    ]


@pytest.fixture
def store(spark, tables, tmp_path):
    store = Store(spark, tmp_path).start(*tables[:2])
    store.refresh_cube(tables[2])
    return store


def make_feed_df(make, row_ids):
    return make.feed(*(FEED_ROWS[int(row_id) - 1] for row_id in row_ids))


@pytest.mark.parametrize("calls", ["8765432155", "12 345 678", "678 134 25"])
def test_log_is_independent_of_batching_and_arrival_order(
    make, tables, store, rebuilt_changes, calls
):
    for row_ids in calls.split():
        log = ChangeLog(store).apply(make_feed_df(make, row_ids), tables[2])
    assert_same_rows(log.read(), rebuilt_changes)
    assert_same_rows(store.cube.read(), store.live_cube(tables[2]))
    assert store.cube.notes()["method"] == "delta"
    rejected = VersionedTable(store.spark, quarantine_path(store.root, FEED)).read()
    assert collect_rows(rejected, "feed_row_id") == [(8,)]


def test_apply_is_idempotent_across_failures_and_retries(
    make, tables, store, rebuilt_changes, tmp_path
):
    log = ChangeLog(store)
    feed = make_feed_df(make, "1234567")
    with stopping_before_commit(SENDS):
        log.apply(feed, tables[2])
    assert log.read().isEmpty()
    with stopping_before_commit("/cube"):
        log.apply(feed, tables[2])
    existing_manifests = set(tmp_path.rglob("_versions/*.json"))
    assert_same_rows(log.apply(feed, tables[2]).read(), rebuilt_changes)
    assert_same_rows(store.cube.read(), store.live_cube(tables[2]))
    (new_manifest,) = set(tmp_path.rglob("_versions/*.json")) - existing_manifests
    assert new_manifest.is_relative_to(store.cube.root)


def test_late_internal_tag_excludes_send_from_its_sync_run_onward(make, tables, store):
    store.apply_internal_list(
        make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    )
    log = ChangeLog(store)
    log.apply(
        make.feed(version(1, "x"), version(3, "x", at=2, has_opportunity=True)),
        tables[2],
    )
    log.apply(
        make.feed(version(2, "x", at=1, recipient_email="qa@inside.example")), tables[2]
    )
    entries = log.read().select("synced_at", "sends_change", "opportunities_change")
    assert_same_rows(entries, [(hour(0), 1, 0), (hour(1), -1, 0)])


def test_log_totals_stay_correct_after_replaced_versions_expire(
    make, tables, store, rebuilt_changes
):
    log = ChangeLog(store, late_days=1).apply(make_feed_df(make, "12567"), tables[2])
    log.apply(make_feed_df(make, "34"), tables[2])
    retained_partitions = VersionedTable(
        store.spark, f"{store.root}/{REPLACED_TABLE}"
    ).partitions()
    assert retained_partitions == [str(hour(offset).date()) for offset in (60, 90)]
    totals = log.read().agg(*(F.sum(f"{metric}_change") for metric in COUNTS)).first()
    assert list(totals) == [
        sum(column) for column in zip(*(row[7:] for row in rebuilt_changes))
    ]
