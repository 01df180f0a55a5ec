"""Internal recipient list updates apply immediately, and flagged sends stay flagged."""

from sendscope import Store, build_cube
from sendscope.plans.traffic import (
    update_internal_list,
    traffic_table,
    summarize_weekly_traffic,
)
from sendscope.sources.schemas import INTERNAL_RECIPIENTS
from tests.builders import send, version, week
from tests.support import assert_same_rows, collect_rows, stopping_before_commit

INTERNAL_EMAIL = "QA@inside.example"


def test_internal_list_update_refreshes_only_affected_weeks(spark, make, tmp_path):
    sends, leads, senders = make.star(
        send("kept"),
        send("warms", is_warmup=True),
        send(
            "staff",
            send_date=week(1),
            recipient_email=INTERNAL_EMAIL,
            has_opportunity=True,
        ),
        send("twin", send_date=week(2)),
        send("twin", send_date=None, is_internal_test=True),
    )
    store = Store(spark, tmp_path).start(sends, leads)
    store.refresh_cube(senders)
    empty_list_df, staff_list_df = (
        make.of(INTERNAL_RECIPIENTS, rows)
        for rows in ([], [(INTERNAL_EMAIL, "address")])
    )

    update_internal_list(store, empty_list_df, senders)
    assert store.cube.notes()["refreshed_weeks"] == [str(week(2))]
    with stopping_before_commit("/cube"):
        update_internal_list(store, staff_list_df, senders)
    assert store.cube.read().count() == 2
    update_internal_list(store, staff_list_df, senders)
    assert store.cube.notes()["refreshed_weeks"] == [str(week(1))]
    assert store.internal_list.notes().items() <= store.cube.notes().items()

    files_before = set(tmp_path.rglob("*"))
    update_internal_list(store, staff_list_df, senders)
    assert set(tmp_path.rglob("*")) == files_before

    update_internal_list(store, empty_list_df, senders)
    internal_only_rows = [
        (send_week, 0, 0, 1, 0, 0, 0) for send_week in (week(1), week(2), None)
    ]
    assert_same_rows(
        summarize_weekly_traffic(store),
        [(week(0), 1, 1, 0, 1, 0, 0), *internal_only_rows],
    )
    send_log = traffic_table(store, "send_log").read()
    assert_same_rows(store.cube.read(), build_cube(send_log, leads, senders))


def test_later_syncs_apply_stored_internal_list(spark, make, tmp_path):
    internal_recipients = make.of(INTERNAL_RECIPIENTS, [("inside.example", "domain")])
    Store(spark, tmp_path).start(make.sends()).apply_internal_list(internal_recipients)
    send_log = Store(spark, tmp_path).sync(
        make.feed(version(1, "new", recipient_email=INTERNAL_EMAIL))
    )
    assert collect_rows(send_log.read(), "is_internal_test") == [(True,)]
