"""Tests with hand-computed results for ties, null groups, missing weeks and boundary conditions."""

from datetime import datetime, timedelta

from sendscope.analyses import audience, capacity, economics, efficiency, send_level
from sendscope.operators.enrich import enrich_sends
from sendscope.operators.filters import active_sender_sends
from sendscope.plans.ingest import preview_restatement
from sendscope.quality.audit import find_cohort_flag_drift
from sendscope.reports import sections
from sendscope.reports.sections import Thresholds
from sendscope.sources.schemas import QUOTAS
from tests.builders import (
    MONDAY,
    account,
    make_cube_row,
    make_delivery,
    lead,
    send,
    version,
    week,
)
from tests.support import assert_same_rows, collect_rows

PROSPECTING_COHORT = {"cohort_type": "prospecting"}
LOW_THRESHOLDS = Thresholds(
    cell_sends=100, cell_opps=2, cell_weekly_sends=100, source_weekly_sends=100
)
THIS_WEEK = (MONDAY, MONDAY + timedelta(days=6))


def test_keeps_only_sends_from_active_accounts(make):
    senders = make.senders(
        account(), account("off", is_active=False), account("?", is_active=None)
    )
    sends = make.sends(
        *2 * [send("repeated", send_status="failed", send_date=None)],
        *(
            send(sender_account_id=account_id)
            for account_id in ("off", "?", "removed", None)
        ),
    )
    assert (
        collect_rows(active_sender_sends(sends, senders), "send_id")
        == [("repeated",)] * 2
    )


def test_domain_health_compares_only_with_previous_calendar_week(make):
    sends = make.sends(
        send(is_bounced=True),
        *2 * [send(is_bounced=None)],
        send(is_warmup=True, is_bounced=True),
        send(send_date=week(1), is_warmup=True),
        send(send_date=week(2), send_status="failed"),
        send(send_date=week(3), lead_id=None),
    )
    health = send_level.sender_domain_health(
        sends, make.senders(account(sender_domain=None))
    )
    assert collect_rows(health.orderBy("send_week")) == [
        (None, week(0), 1, 3, 1, 33.3333, None),
        (None, week(1), 1, 0, 0, None, 33.3333),
        (None, week(3), 0, 1, 0, 0.0, None),
    ]


def test_unused_capacity_does_not_offset_quota_overrun(make):
    tuesday = MONDAY + timedelta(days=1)
    quota_rows = [
        (1, "account", 1, None, None),
        (2, "account", 2, tuesday, week(1)),
        (3, "idle", 5, None, MONDAY),
        (4, "idle", 5, tuesday, MONDAY),
    ]
    sends = make.sends(
        *3 * [send(), send(send_date=tuesday), send(is_warmup=True)],
        send(send_date=week(1)),
    )
    senders = make.senders(account(esp=None), account("idle", None))
    utilization = capacity.sending_capacity_use(
        sends, senders, make.of(QUOTAS, quota_rows)
    )
    assert_same_rows(
        utilization,
        [(None, week(0), 24, 6, 2, 1, 25.0), (None, week(1), 9, 1, 0, 0, 11.1)],
    )


def test_cohort_gap_is_null_without_prospecting_opportunities(make):
    cube = make.cube(
        make_cube_row(100, opps=8),
        make_cube_row(300, opps=2, **PROSPECTING_COHORT),
        make_cube_row(100, opps=1, send_week=week(1)),
        make_cube_row(100, send_week=week(2)),
        make_cube_row(100, opps=1, send_week=week(2), **PROSPECTING_COHORT),
        make_cube_row(send_week=None),
    )
    assert_same_rows(
        efficiency.cohort_gap_trend(cube),
        [
            (week(0), 100, 300, 13, 150, 12.0, 25.0),
            (week(1), 100, 0, 100, None, None, 100.0),
            (week(2), 100, 100, None, 100, 0.0, 50.0),
        ],
    )


def test_cells_with_equal_rates_have_same_cumulative_shares(make):
    counts_by_source = {"a": (100, 2), None: (200, 4), "c": (200, 2), "d": (500, 0)}
    rows = [
        make_cube_row(sends, opps=opps, lead_source=source)
        for source, (sends, opps) in counts_by_source.items()
    ]
    cube = make.cube(*rows, make_cube_row(lead_source="e", **PROSPECTING_COHORT))
    shares = efficiency.opportunity_concentration(cube)
    assert_same_rows(
        shares.select(
            "lead_source", "cumulative_sends_pct", "cumulative_opportunities_pct"
        ),
        [("a", 30.0, 75.0), (None, 30.0, 75.0), ("c", 50.0, 100.0), ("d", 100.0, 100.0)]
        + [("e", 100.0, None)],
    )


def test_headroom_allocates_unmailed_leads_by_historical_recipient_mix(make):
    cube = make.cube(
        make_cube_row(100, opps=10, lead_source=None),
        make_cube_row(300, opps=1, lead_source=None, recipient_class="personal"),
        make_cube_row(100, opps=2, lead_source="used up"),
    )
    leads = make.leads(*(lead(str(n), None) for n in range(9)))
    sends = make.sends(send(lead_id="0", send_status="queued"))
    headroom = economics.cell_scaling_headroom(
        cube, leads, sends, min_sends=100, min_opps=2
    )
    assert_same_rows(
        headroom.select(
            "lead_source", "unmailed_leads", "class_share", "expected_opps"
        ),
        [(None, 8, 0.25, 0.2), ("used up", 0, 1.0, 0.0)],
    )


def test_rollup_groups_campaigns_by_cohort_and_keeps_null_ids(make):
    sends = make.sends(
        send(has_opportunity=True), *2 * [send(campaign_id=None)], send(lead_id="cold")
    )
    enriched = enrich_sends(
        sends, make.leads(lead(), lead("cold", None)), make.senders(account())
    )
    rollup = send_level.send_level_rollup(enriched)
    assert_same_rows(
        rollup.select("grain", "cohort_type", "entity_id", "sends", "emails_per_opp"),
        [
            ("campaign", "intent", "campaign", 1, 1),
            ("campaign", "intent", None, 2, None),
            ("campaign", "prospecting", "campaign", 1, None),
            ("lead", "intent", "lead", 3, 3),
            ("lead", "prospecting", "cold", 1, None),
        ],
    )


def test_restatement_lists_only_weeks_with_changed_metrics(make):
    tables = make.star(
        send("only bounces"),
        send("moves", send_date=week(1), has_opportunity=True),
        send("orphan", send_date=week(2), lead_id="late", has_human_reply=True),
    )
    feed = make.feed(
        version(1, "only bounces", is_bounced=True), version(2, "moves", send_date=None)
    )
    assert_same_rows(
        preview_restatement(
            *tables, feed, make.deliveries(make_delivery(1, "late", source=None))
        ),
        [
            ("intent", week(1), 1, 0, 0, 0, 1, 0),
            ("intent", None, 0, 1, 0, 0, 0, 0),
            ("prospecting", week(2), 0, 1, 0, 1, 0, 0),
        ],
    )


def test_lead_age_quantiles_use_whole_days_without_interpolation(make):
    ages = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 400]
    late_evening = datetime(2025, 5, 12, 23, 59)
    leads = [
        lead(str(age), created_at=late_evening - timedelta(days=age)) for age in ages
    ]
    leads.append(lead("undated", created_at=None))
    sends = make.sends(*(send(lead_id=row["lead_id"]) for row in leads))
    enriched = enrich_sends(sends, make.leads(*leads), make.senders(account()))
    quantiles = audience.approx_lead_age_quantiles(enriched)
    assert collect_rows(quantiles, "sends", "p50_days", "p90_days", "p99_days") == [
        (10, 3, 7, 400)
    ]


def test_null_or_mismatched_cohort_flag_is_reported_as_drift(make):
    earliest = datetime(2025, 1, 1)
    latest = datetime(2025, 5, 1)
    leads = make.leads(
        lead("right"),
        *(
            lead(str(created_at), None, created_at=created_at)
            for created_at in (earliest, latest, None)
        ),
        lead("case", cohort_flag="Intent"),
        lead("missing", cohort_flag=None, created_at=None),
    )
    assert_same_rows(
        find_cohort_flag_drift(leads),
        [
            (None, "prospecting", "intent", 3, earliest, latest),
            ("intent_vendor_a", "intent", "Intent", 1, latest, latest),
            ("intent_vendor_a", "intent", None, 1, None, None),
        ],
    )


def test_tied_sources_share_rank_within_cohort(make):
    cube = make.cube(
        make_cube_row(100, opps=1, lead_source="a"),
        make_cube_row(300, opps=3, lead_source=None),
        make_cube_row(100, lead_source="c"),
        make_cube_row(100, opps=99, lead_source="c", send_week=week(1)),
        make_cube_row(100, lead_source="d", **PROSPECTING_COHORT),
    )
    ranked = sections.source_breakdown(cube, *THIS_WEEK)
    assert_same_rows(
        ranked.select("lead_source", "emails_per_opp", "rank_in_cohort"),
        [("a", 100, 1), (None, 100, 1), ("c", None, 3), ("d", None, 1)],
    )


def test_best_combinations_tie_on_rounded_metric_and_sort_nulls_last(make):
    cube = make.cube(
        make_cube_row(299, opps=3, sender_esp=None),
        make_cube_row(300, opps=3, sender_esp="b"),
        make_cube_row(301, opps=3, sender_esp="a"),
        make_cube_row(99, opps=50, sender_esp="too small"),
        make_cube_row(9000, opps=2, sender_esp="c", **PROSPECTING_COHORT),
    )
    best = sections.best_combinations(cube, *THIS_WEEK, LOW_THRESHOLDS, k=2)
    assert_same_rows(
        best.select("sender_esp", "emails_per_opp", "place"),
        [("a", 100, 1), ("b", 100, 2), ("c", 4500, 1)],
    )


def test_patterns_use_history_for_decay_and_report_window_for_standouts(make):
    history = [
        make_cube_row(100, replies=5, opps=50, send_week=week(-n)) for n in range(1, 7)
    ]
    cube = make.cube(
        *history,
        make_cube_row(400, replies=4),
        make_cube_row(100, opps=10, lead_source="star"),
    )
    patterns = sections.patterns(cube, *THIS_WEEK, LOW_THRESHOLDS)
    assert_same_rows(
        patterns.select(
            "kind", "lead_source", "send_week", "observed_pct", "expected_pct"
        ),
        [
            ("decay", "intent_vendor_a", MONDAY, 1.0, 5.0),
            ("standout", "star", None, 10.0, 2.0),
        ],
    )


def test_decline_requires_consecutive_weeks_and_platform_move_has_confidence_interval(
    make,
):
    weeks_by_source = {
        "falling": (-2, -1, 0),
        "gap": (-3, -2, 0),
        "recovered": (-3, -2, -1),
    }
    decline_rows = [
        make_cube_row(100, replies=9 - step, lead_source=source, send_week=week(offset))
        for source, week_offsets in weeks_by_source.items()
        for step, offset in enumerate(week_offsets)
    ]
    platform_rows = [
        make_cube_row(sender_esp="a", **PROSPECTING_COHORT),
        make_cube_row(opps=20, sender_esp="b", **PROSPECTING_COHORT),
    ]
    # Moving 100 sends to a 20% rate yields 20 +/- 1.96 * sqrt(100 * 0.2 * 0.8) opps (95% CI).
    assert_same_rows(
        sections.recommendations(
            make.cube(*decline_rows, *platform_rows), *THIS_WEEK, LOW_THRESHOLDS
        ),
        [
            ("intent", "review_source", "falling", None, None, None),
            ("prospecting", "move_platform", "a", "b", 12.16, 27.84),
        ],
    )
