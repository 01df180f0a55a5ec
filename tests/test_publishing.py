from datetime import timedelta

import pytest

from sendscope import Store, Warehouse, build_cube
from sendscope.cli import discover_queries
from sendscope.functions.display import DASH
from sendscope.operators.filters import filter_week_range
from sendscope.plans import publish
from sendscope.plans.backfill import ReportArchive
from sendscope.plans.sync_to_report import sync_to_report
from sendscope.presets import AS_OF, REPORT_WINDOW, SMALL_VOLUME
from sendscope.quality import checks
from sendscope.quality.gate import ReconciliationError
from sendscope.reports.sections import SUMMARY_KEYS, Thresholds, build_summary_sections
from sendscope.reports.tables import display_tables
from sendscope.sources.schemas import DELIVERIES, FEED, LEADS, SENDERS, SENDS
from sendscope.sources.versions import VersionedOutput
from tests.builders import (
    account,
    make_cube_row,
    make_delivery,
    lead,
    send,
    version,
    week,
    write_table,
)
from tests.support import assert_same_rows, collect_rows, stopping_before_commit

WINDOW = (week(0), week(3) - timedelta(days=1))


def test_violations_outside_window_do_not_block_publishing(make, tmp_path):
    tables = make.star(
        send("a", send_date=week(1), has_opportunity=True),
        send("b"),
        send("b", send_date=week(-1), lead_id="stranger"),
    )
    report = publish.publish_weekly_report(*tables, *WINDOW, tmp_path)
    assert collect_rows(report.read("snapshot"), "sends", "emails_per_opp") == [(2, 2)]
    assert collect_rows(report.read("weekly_trend"), "send_week") == [
        (week(0),),
        (week(1),),
    ]
    assert report.notes() == {
        "start": "2025-05-12",
        "end": "2025-06-01",
        "reconciled": True,
    }


@pytest.mark.parametrize(
    ("fault", "check", "figures"),
    [
        (
            send("b", lead_id="stranger"),
            checks.TOTAL_SENDS,
            '"cube_sends":1,"source_sends":2',
        ),
        (send("a", send_date=week(1)), checks.DUPLICATE_SENDS, '"duplicate_count":2'),
    ],
)
def test_failed_quality_gate_reports_counts_and_keeps_previous_report(
    make, tmp_path, fault, check, figures
):
    report = publish.publish_weekly_report(*make.star(send("a")), *WINDOW, tmp_path)
    files = set(tmp_path.rglob("*"))
    with pytest.raises(ReconciliationError, match=figures) as exc_info:
        publish.publish_weekly_report(*make.star(send("a"), fault), *WINDOW, tmp_path)
    assert list(exc_info.value.failures) == [check]
    assert set(tmp_path.rglob("*")) == files
    assert collect_rows(report.read("snapshot"), "sends") == [(1,)]


def test_stored_cube_with_invalid_cohort_is_not_published(make, tmp_path):
    with pytest.raises(ReconciliationError, match="Cohort split"):
        cube = make.cube(make_cube_row(1, cohort_type=None))
        publish.publish_from_cube(cube, make.sends(send()), *WINDOW, tmp_path)


def test_skipping_checks_warns_and_marks_report_unreconciled(make, tmp_path):
    with pytest.warns(UserWarning, match="skipped"):
        tables = make.star(send(), send())
        report = publish.publish_weekly_report(
            *tables, *WINDOW, tmp_path, skip_checks=True
        )
    assert report.notes()["reconciled"] is False


def test_empty_window_shows_only_dashes(make):
    sections = build_summary_sections(make.cube(), *WINDOW)
    cells = display_tables(sections["snapshot"], sections["cohort_split"])
    assert collect_rows(cells, "section", "cell_text") == [("snapshot", DASH)] * 6


def test_each_published_section_matches_standalone_query(spark, sample_dir, tmp_path):
    report = publish.publish_full_report(
        *Warehouse(spark, sample_dir).star,
        *REPORT_WINDOW,
        AS_OF,
        tmp_path,
        thresholds=SMALL_VOLUME,
    )
    queries = discover_queries()
    for name in report.names():
        if name == "settled_rates":
            expected = filter_week_range(
                queries[name](spark, sample_dir), *REPORT_WINDOW
            )
        else:
            expected = queries[f"report_{name}"](spark, sample_dir)
        assert report.read(name).dtypes == expected.dtypes
        assert_same_rows(report.read(name), expected)
    metadata = report.notes()
    assert (metadata["rates_through"], metadata["volume_through"]) == (
        "2025-05-26",
        "2025-06-01",
    )


def test_strict_quality_gate_rejects_cube_with_stale_replies(spark, make, tmp_path):
    stale_cube = build_cube(*make.star(send()))
    tables = make.star(send(has_human_reply=True))
    with pytest.raises(ReconciliationError) as exc_info:
        publish.publish_from_stored_cube(stale_cube, *tables, *WINDOW, AS_OF, tmp_path)
    assert list(exc_info.value.failures) == [checks.WEEKLY_OUTCOMES]
    assert not VersionedOutput(spark, tmp_path).exists()
    findings = publish.read_gate_findings(spark, tmp_path)
    assert collect_rows(findings.read("differences")) == [
        ("intent", week(0), "human_replies", 0, 1)
    ]

    # This platform exists only in the stored cube, which proves the sections are built from it.
    stored_cube = make.cube(make_cube_row(1, replies=1, sender_esp="stored"))
    report = publish.publish_from_stored_cube(
        stored_cube, *tables, *WINDOW, AS_OF, tmp_path
    )
    assert collect_rows(report.read("sender_performance"), "sender_esp") == [
        ("stored",)
    ]
    assert len(report.names()) == 12 and findings.read("differences").isEmpty()


@pytest.mark.parametrize(("settle_days", "alerts"), [(7, []), (0, [(week(2),)])])
def test_unsettled_week_raises_no_decay_alert(make, tmp_path, settle_days, alerts):
    replied = [
        send(f"old{n}", send_date=week(1 - n), has_human_reply=True) for n in range(6)
    ]
    unsettled = [
        send(f"new{n}", send_date=week(2) + timedelta(days=n)) for n in range(3)
    ]
    report = publish.publish_settled_report(
        *make.star(*replied, *unsettled),
        *WINDOW,
        AS_OF,
        tmp_path,
        thresholds=Thresholds(cell_weekly_sends=1),
        settle_days=settle_days,
    )
    assert collect_rows(report.read("decay"), "send_week") == alerts
    split = collect_rows(
        report.read("cohort_split"), "volume_sends", "sends", "hrr_pct"
    )
    assert split == [(5, 3, 66.667) if settle_days else (5, 5, 40)]
    assert report.notes()["rates_through"] == str(AS_OF - timedelta(days=settle_days))
    assert report.notes()["volume_through"] == "2025-05-28"


def test_reports_are_restated_released_and_withdrawn_atomically(spark, make, tmp_path):
    send_ids = ["same", "bounces", "orphan", "breaks", "leaves", "lost"]
    missing_lead_ids = {"orphan": "late", "lost": "never"}
    sends, leads, senders = make.star(
        *(
            send(
                send_id,
                send_date=week(n),
                lead_id=missing_lead_ids.get(send_id, "lead"),
            )
            for n, send_id in enumerate(send_ids)
        )
    )
    store = Store(spark, tmp_path).start(sends, leads)
    archive = ReportArchive(spark, tmp_path / "out")
    archive.backfill(sends, leads, senders)
    sections_before = {name: archive.section(name) for name in SUMMARY_KEYS}
    feed = make.feed(
        version(1, "same", campaign_id="renamed"),
        version(2, "bounces", send_date=week(1), is_bounced=True),
        version(3, "breaks", send_date=week(3), lead_id=None),
        version(4, "leaves", send_date=None),
    )
    store.take_in(feed, make.deliveries(make_delivery(1, "late")))
    with stopping_before_commit("ledger"):
        archive.restate(store.inputs(senders))
    for name, expected in sections_before.items():
        assert_same_rows(archive.section(name), expected)

    actions = archive.restate(store.inputs(senders)).orderBy("send_week")
    assert collect_rows(actions, "action", "sends_before", "sends_after") == [
        ("unchanged", 1, 1),
        ("restated", 1, 1),
        ("released", None, 1),
        ("withdrawn", 1, None),
        ("withdrawn", 1, None),
        ("held", None, None),
    ]
    snapshots = archive.section("snapshot")
    bounces = snapshots.select("report_week", "bounces")
    assert_same_rows(bounces, [(week(0), 0), (week(1), 1), (week(2), 0)])
    assert (
        len(set(snapshots.inputFiles()) & set(sections_before["snapshot"].inputFiles()))
        == 1
    )
    reasons = collect_rows(archive.ledger().orderBy("send_week"), "held_back_for")
    assert reasons[3:5] == [("totals differ",), ("no eligible sends",)]
    changed = actions.filter("action NOT IN ('held', 'unchanged')")
    assert_same_rows(archive.changes().drop("edition"), changed)

    files = set((tmp_path / "out").rglob("*"))
    rerun_actions = archive.restate(store.inputs(senders))
    assert {row.action for row in rerun_actions.collect()} == {"held", "unchanged"}
    assert set((tmp_path / "out").rglob("*")) == files


def test_backfill_resumes_and_retries_blocked_weeks(spark, make, tmp_path):
    sends, leads, senders = make.star(
        send("fine", has_human_reply=True),
        send("orphan", send_date=week(1), lead_id="late"),
        *2 * [send("twice", send_date=week(2))],
        send("fine", send_date=week(3)),
        send("undated", send_date=None),
    )
    archive = ReportArchive(spark, tmp_path)
    with stopping_before_commit("ledger", after=2):
        archive.backfill(sends, leads, senders, weeks_per_step=2)
    assert collect_rows(archive.section("snapshot"), "report_week") == [(week(0),)]
    initial_files = set(archive.section("snapshot").inputFiles())

    archive.backfill(sends, leads, senders)
    assert collect_rows(
        archive.ledger().orderBy("send_week"), "published", "held_back_for"
    ) == [
        (True, None),
        (False, "totals differ"),
        (False, "repeated send ids"),
        (True, None),
    ]
    archive.backfill(sends, make.leads(lead(), lead("late")), senders)
    assert_same_rows(
        archive.section("weekly_trend").select("send_week", "sends"),
        [(week(offset), 1) for offset in (0, 1, 3)],
    )
    assert initial_files < set(archive.section("snapshot").inputFiles())


@pytest.fixture
def source(tmp_path):
    tables = {
        SENDS: [send("stored")],
        LEADS: [lead()],
        SENDERS: [account()],
        FEED: [
            version(1, "new", lead_id="late"),
            version(2, "stored", has_opportunity=True),
        ],
        DELIVERIES: [make_delivery(1, "late", at=48)],
    }
    for name, rows in tables.items():
        write_table(tmp_path / "source" / f"{name}.parquet" / "0.parquet", name, rows)
    return tmp_path / "source"


def get_stage_versions(spark, output):
    """Return each stage's latest version. The initial load is version 1 of leads and sends."""
    stages = (
        VersionedOutput(spark, output / name)
        for name in (LEADS, SENDS, "cube", "report")
    )
    return [stage.next_number() - 1 for stage in stages]


def test_pipeline_resumes_after_last_completed_stage(spark, source, tmp_path):
    output = tmp_path / "output"
    with stopping_before_commit("cube"):
        sync_to_report(Warehouse(spark, source), *WINDOW, output)
    assert get_stage_versions(spark, output) == [2, 2, 0, 0]
    for _ in range(2):
        report = sync_to_report(Warehouse(spark, source), *WINDOW, output)
        assert collect_rows(report.read("snapshot"), "sends", "opportunities") == [
            (2, 1)
        ]
        assert get_stage_versions(spark, output) == [2, 2, 1, 1]


def test_in_place_run_keeps_new_tables_and_old_report_when_quality_gate_fails(
    spark, source
):
    sync_to_report(Warehouse(spark, source), *WINDOW, source)
    write_table(
        source / f"{FEED}.parquet" / "1.parquet",
        FEED,
        [version(3, "x", lead_id="never")],
    )
    with pytest.raises(ReconciliationError):
        sync_to_report(Warehouse(spark, source), *WINDOW, source)
    assert get_stage_versions(spark, source) == [2, 3, 2, 1]
    assert Warehouse(spark, source).sends.count() == 3


@pytest.mark.parametrize(
    ("name", "rest"),
    [
        ("publish_weekly_report", [None] * 9),
        ("publish_full_report", [0]),
        ("publish_settled_report", [None] * 14),
    ],
)
def test_blocked_dry_run_returns_single_status_row(spark, source, name, rest):
    write_table(source / f"{SENDS}.parquet" / "1.parquet", SENDS, [send("stored")])
    assert collect_rows(discover_queries()[name](spark, source)) == [("blocked", *rest)]
