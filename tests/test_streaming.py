"""Streaming jobs that are interrupted and restarted must produce the same results as batch jobs."""

import os
from datetime import timedelta

import pytest

from sendscope import Warehouse, build_cube
from sendscope.operators import merge
from sendscope.plans.ingest import quarantine_path
from sendscope.sources.schemas import (
    DELIVERIES,
    FEED,
    INTERNAL_RECIPIENTS,
    LEADS,
    SCHEMAS,
    SENDS,
)
from sendscope.sources.versions import VersionedTable
from sendscope.streaming import cube, leads, monitors
from sendscope.streaming.runner import Pace
from tests.builders import (
    MONDAY,
    account,
    make_delivery,
    hour,
    lead,
    send,
    version,
    week,
    write_table,
)
from tests.support import assert_same_rows, collect_rows, stopping_before_commit

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def land(tmp_path):
    """Write one file per batch to a table's landing directory, with mtimes in read order."""

    def write_batches(table, *batches):
        landing_dir = tmp_path / "landing" / table
        for rows in batches:
            index = len(list(landing_dir.glob("*")))
            write_table(landing_dir / f"{index}.parquet", table, rows)
            os.utime(landing_dir / f"{index}.parquet", (1e9 + index, 1e9 + index))
        return str(landing_dir)

    return write_batches


@pytest.fixture
def published(spark, tmp_path):
    return lambda name: VersionedTable(spark, tmp_path / name).read()


def run_with_restart(start_query, table, after):
    with stopping_before_commit(table, after):
        start_query().awaitTermination()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    return restarted_query


def test_recovers_from_failure_between_log_and_cube_commits(
    spark, make, land, published, tmp_path
):
    tables = make.star(send("untouched"), *2 * [send("moves", send_date=week(1))])
    landing_dir = land(
        FEED,
        [version(2, "moves", at=5, send_date=week(2)), version(3, "")],
        [version(1, "moves", at=0, send_date=week(1)), version(4, None, at=9)],
    )
    run_with_restart(
        lambda: cube.stream_cube_refresh(
            *tables, landing_dir, tmp_path, pace=ONE_FILE_PER_BATCH
        ),
        "/cube",
        1,
    )
    assert_same_rows(
        published("cube").select("send_week", "sends"), [(week(0), 1), (week(2), 1)]
    )
    cube_table = VersionedTable(spark, tmp_path / "cube")
    assert cube_table.changed_since(1) == {week(1).isoformat(), week(2).isoformat()}
    assert (cube_table.notes()["refreshed_weeks"], cube.synced_through(cube_table)) == (
        [],
        hour(9),
    )
    assert_same_rows(
        published(quarantine_path(".", FEED)).select("feed_row_id"), [(3,), (4,)]
    )


def test_restart_with_new_leads_backfills_their_sends(make, land, published, tmp_path):
    sends, initial_leads, senders = make.star(
        send("orphan", lead_id="late", send_date=week(-5))
    )
    landing_dir = land(FEED, [version(1, "new")])
    for leads_df, expected_weeks in (
        (initial_leads, [0]),
        (make.leads(lead(), lead("late")), [-5, 0]),
    ):
        cube.stream_cube_refresh(
            sends, leads_df, senders, landing_dir, tmp_path
        ).awaitTermination()
        assert_same_rows(
            published("cube").select("send_week"), [(week(n),) for n in expected_weeks]
        )


def test_streamed_cube_matches_full_rebuild(spark, awkward_dir, published, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    landing_dir = str(tmp_path / "landing")
    warehouse.feed.repartition(2).write.parquet(landing_dir)
    cube.stream_cube_refresh(
        *warehouse.star, landing_dir, tmp_path, pace=ONE_FILE_PER_BATCH
    ).awaitTermination()
    merged = merge.sync_sends(warehouse.sends, warehouse.feed).drop(
        "origin", *merge.FEED_ORDER
    )
    assert_same_rows(published(SENDS).select(*SCHEMAS[SENDS].names), merged)
    assert_same_rows(
        published("cube"), build_cube(merged, warehouse.leads, warehouse.senders)
    )


def test_alert_waits_for_week_to_settle_and_can_be_retracted(
    make, land, published, tmp_path
):
    history = [
        send(f"old{n}", send_date=week(1 - n), has_human_reply=True) for n in range(6)
    ]
    tables = make.star(*history, send("quiet", send_date=week(2)))

    def ingest_and_get_alerts(row):
        query = cube.stream_decay_alerts(
            *tables, land(FEED, [row]), tmp_path, min_sends=1
        )
        query.awaitTermination()
        return collect_rows(published(cube.ALERTS_TABLE), "send_week", "status")

    assert ingest_and_get_alerts(version(1, None, at=5 * 24)) == []
    assert ingest_and_get_alerts(version(2, None, at=6 * 24)) == [(week(2), "decay")]
    assert (
        ingest_and_get_alerts(
            version(3, "quiet", send_date=week(2), has_human_reply=True)
        )
        == []
    )


def test_send_moves_between_tables_but_keeps_internal_flag(
    make, land, published, tmp_path
):
    internal_email = "qa@inside.example"
    sends = make.sends(
        *map(send, ("twin", "late", "warms")),
        send("twin", recipient_email=internal_email),
    )
    internal_recipients = make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    landing_dir = land(
        FEED,
        [version(2, "late", at=5), version(3, "warms", is_warmup=True), version(4, "")],
        [
            version(1, "late", recipient_email=internal_email),
            version(5, "unknown", is_internal_test=None),
        ],
        [version(6, "late", at=9, is_warmup=True)],
    )
    run_with_restart(
        lambda: cube.stream_clean_ingest(
            sends, internal_recipients, landing_dir, tmp_path, ONE_FILE_PER_BATCH
        ),
        "traffic/internal",
        after=2,
    )
    expected = {
        "send_log": [("unknown", None)],
        "warmup": [("warms", False)],
        "internal": [("late", True), ("twin", True), ("twin", True)],
    }
    for name, rows in expected.items():
        assert_same_rows(
            published(f"traffic/{name}").select("send_id", "is_internal_test"), rows
        )


def test_restart_applies_new_internal_recipients_without_new_batch(
    make, land, published, tmp_path
):
    sends = make.sends(
        send("stored", recipient_email="qa@inside.example"), send("outside")
    )
    landing_dir = land(
        FEED, [version(1, "synced", recipient_email="dev@inside.example")]
    )
    for entries, expected_ids in (
        ([], []),
        ([("inside.example", "domain")], ["stored", "synced"]),
    ):
        internal_recipients = make.of(INTERNAL_RECIPIENTS, entries)
        cube.stream_clean_ingest(
            sends, internal_recipients, landing_dir, tmp_path
        ).awaitTermination()
        assert_same_rows(
            published("traffic/internal").select("send_id"), list(zip(expected_ids))
        )
    assert collect_rows(published("traffic/send_log"), "send_id") == [("outside",)]


def test_lead_import_keeps_earliest_delivery_when_it_arrives_last(
    make, land, published, tmp_path
):
    existing_leads = make.leads(lead("stored", None, created_at=hour(900)))
    batches = [
        [
            make_delivery(5, "new", at=400, source="later"),
            make_delivery(6, "stored"),
            make_delivery(7, None),
        ],
        [make_delivery(2, "new", source="same time"), make_delivery(8, "other")],
        [make_delivery(1, "new"), make_delivery(9, "other", at=1, source="later")],
    ]
    landing_dir = land(DELIVERIES, *batches)
    run_with_restart(
        lambda: leads.stream_lead_import(
            existing_leads, landing_dir, tmp_path, pace=ONE_FILE_PER_BATCH
        ),
        f"/{LEADS}",
        1,
    )
    expected = merge.import_leads(existing_leads, make.deliveries(*sum(batches, [])))
    assert_same_rows(published(LEADS).drop("delivery_row_id", "added_in"), expected)
    assert collect_rows(
        published(quarantine_path(".", DELIVERIES)), "delivery_row_id"
    ) == [(7,)]


def test_sends_match_leads_regardless_of_arrival_order(make, land, published, tmp_path):
    feed_dir = land(
        FEED,
        [
            version(1, "waits", at=200, lead_id="slow"),
            version(2, "lost", lead_id="never"),
            version(3, "known"),
            version(4, "blank", lead_id=""),
        ],
        [version(5, "early", at=300, lead_id="quick")],
        [
            version(6, "early", at=0, lead_id="quick"),
            version(7, "waits", at=250, lead_id="slow"),
        ],
    )
    deliveries_dir = land(
        DELIVERIES,
        [make_delivery(1, "quick", at=1)],
        [make_delivery(2, "slow", at=400)],
        [make_delivery(3, "slow", at=200), make_delivery(4, "")],
    )
    run_with_restart(
        lambda: leads.stream_late_lead_match(
            make.leads(lead()), feed_dir, deliveries_dir, tmp_path, ONE_FILE_PER_BATCH
        ),
        leads.MATCHES_TABLE,
        after=3,
    )
    assert_same_rows(
        published(leads.MATCHES_TABLE),
        [
            ("waits", "slow", hour(200), hour(200), "on_time"),
            ("lost", "never", hour(0), None, "missing"),
            ("early", "quick", hour(0), hour(1), "late"),
        ],
    )


def test_resynced_send_counts_once_per_day(spark, make, land, published, tmp_path):
    senders = make.senders(account(esp=None))
    tuesday = MONDAY + timedelta(days=1)
    landing_dir = land(
        FEED,
        [
            version(1, "a", at=900),
            version(2, "b"),
            version(3, ""),
            version(4, "c", is_warmup=None),
        ],
        [
            version(5, "a"),
            version(6, "b", send_date=tuesday),
            version(7, "d", send_date=None),
        ],
    )
    original_conf = dict(spark.conf.getAll)
    query = run_with_restart(
        lambda: monitors.stream_daily_volume(
            senders, landing_dir, tmp_path, ONE_FILE_PER_BATCH
        ),
        monitors.VOLUME_TABLE,
        after=1,
    )
    assert_same_rows(
        published(monitors.VOLUME_TABLE), [(MONDAY, None, 2), (tuesday, None, 1)]
    )
    assert dict(spark.conf.getAll) == original_conf
    assert query.lastProgress.stateOperators == []


def test_send_lifecycle_merges_late_arriving_rows(spark, land, published, tmp_path):
    landing_dir = land(
        FEED,
        [
            version(4, "a", at=400, send_status=None, has_opportunity=None),
            version(5, "b", at=400),
        ],
        [version(3, "a", at=400, has_opportunity=True, has_human_reply=True)],
        [
            version(1, "a", at=0, has_human_reply=True, has_auto_reply=None),
            version(2, None),
        ],
    )
    query = run_with_restart(
        lambda: monitors.stream_send_lifecycle(
            spark, landing_dir, tmp_path, ONE_FILE_PER_BATCH
        ),
        monitors.LIFECYCLE_TABLE,
        after=2,
    )
    assert_same_rows(
        published(monitors.LIFECYCLE_TABLE),
        [
            ("a", hour(0), hour(400), hour(400), hour(400), None, True, 4),
            ("b", hour(400), hour(400), None, None, "sent", False, 5),
        ],
    )
    assert query.lastProgress.stateOperators == []


def test_late_arriving_row_splits_or_closes_sync_gap(make, land, published, tmp_path):
    landing_dir = land(
        FEED,
        [version(1, None, hour_offset) for hour_offset in (0, 1, 3, 8, 8)],
        [
            version(2, "a", 2),
            version(3, "a", 4.5),
            version(4, "a", 6, sender_account_id="gone"),
        ],
    )
    run_with_restart(
        lambda: monitors.stream_sync_gaps(
            make.senders(account()), landing_dir, tmp_path, ONE_FILE_PER_BATCH
        ),
        monitors.GAPS_TABLE,
        after=1,
    )
    assert_same_rows(
        published(monitors.GAPS_TABLE).drop("sender_esp"),
        [(hour(3), hour(4.5), 90.0), (hour(4.5), hour(8), 210.0)],
    )
