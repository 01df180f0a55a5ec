from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import asc_nulls_last, desc

from sendscope import build_cube
from sendscope.analyses import economics, efficiency, routing, send_level, settling
from sendscope.cli import discover_queries
from sendscope.sources.schemas import LEAD_COSTS, SEND_COSTS
from tests.builders import (
    MONDAY,
    NOON,
    account,
    make_cube_row,
    lead,
    send,
    version,
    week,
)
from tests.support import assert_same_rows, collect_rows


def test_cohort_without_opportunities_sorts_last(make):
    cube = make.cube(
        make_cube_row(8000, replies=57),
        make_cube_row(5, opps=2, cohort_type="prospecting"),
    )
    cohorts = efficiency.cohort_efficiency(cube)
    assert collect_rows(cohorts, "cohort_type", "hrr_pct", "emails_per_opp") == [
        ("prospecting", 0.0, 3),
        ("intent", 0.713, None),
    ]


def test_date_window_filters_on_week_start(make):
    cube = build_cube(*make.star(send(send_date=date(2025, 1, 2))))
    assert efficiency.cohort_efficiency(
        cube, date(2025, 1, 1), date(2025, 12, 31)
    ).isEmpty()


def test_top_cells_rank_by_rounded_metric_and_break_ties_by_name(make):
    cube = make.cube(
        make_cube_row(96, opps=10, sender_esp=None),
        make_cube_row(100, opps=10, sender_esp="b"),
        make_cube_row(104, opps=10, sender_esp="a"),
        make_cube_row(95, opps=95, sender_esp="too few sends"),
        make_cube_row(96, opps=9, sender_esp="too few opportunities"),
    )
    assert collect_rows(
        efficiency.top_cells(cube, min_sends=96, k=2), "sender_esp"
    ) == [("a",), ("b",)]


def test_sender_ranking_gives_ties_equal_rank_and_excludes_old_weeks(make):
    cube = make.cube(
        make_cube_row(300, opps=3, sender_esp="b"),
        make_cube_row(100, opps=1, sender_esp=None),
        make_cube_row(10_000_001, opps=100_000, sender_esp="a"),
        make_cube_row(1, opps=1, sender_esp="old", send_week=week(-1)),
    )
    ranked = routing.sender_ranking(cube, as_of=week(4))
    assert collect_rows(ranked, "sender_esp", "opp_rate_pct", "rank_in_cohort") == [
        ("b", 1.0, 1),
        (None, 1.0, 1),
        ("a", 1.0, 3),
    ]


def test_missing_cohort_has_zero_sends_and_null_rate(make):
    result = efficiency.recipient_by_cohort(
        make.cube(make_cube_row(8, 1, cohort_type="prospecting"))
    )
    assert collect_rows(result) == [("business", 0, None, 8, 12.5)]


def test_efficiency_outlier_threshold_is_inclusive(make):
    cube = make.cube(
        make_cube_row(30, opps=10, sender_esp="a"),
        make_cube_row(270, opps=10, sender_esp="b"),
    )
    outliers = efficiency.efficiency_outliers(cube, min_sends=30)
    assert_same_rows(outliers.select("sender_esp", "multiple"), [("a", 5.0)])
    assert efficiency.efficiency_outliers(
        make.cube(make_cube_row()), min_sends=0, min_opps=0
    ).isEmpty()


def test_kill_review_keeps_efficient_cell_of_underperforming_source(make):
    cube = make.cube(
        make_cube_row(1000, opps=200, lead_source="strong"),
        make_cube_row(100, opps=30, lead_source="weak", sender_esp="a"),
        make_cube_row(900, opps=0, lead_source="weak", sender_esp="b"),
        make_cube_row(99, opps=50, lead_source="weak", sender_esp="c"),
    )
    assert_same_rows(
        efficiency.source_kill_review(cube, min_sends=100).select(
            "sender_esp", "verdict"
        ),
        [("a", "keep"), ("b", "drag"), ("c", "too_small")],
    )


def test_tied_routes_are_all_returned(make):
    cube = make.cube(
        make_cube_row(100, 10, sender_esp="a"),
        make_cube_row(200, 20, sender_esp="b"),
        make_cube_row(100, 9, sender_esp="c"),
        make_cube_row(100, 90, sender_esp=None),
    )
    assert_same_rows(
        routing.industry_routing(cube, 100).select("sender_esp"), [("a",), ("b",)]
    )


def test_migration_impact(make):
    cube = make.cube(
        make_cube_row(400, opps=0, sender_esp="c"),
        make_cube_row(100, opps=50, sender_esp="b"),
        make_cube_row(100, opps=50, sender_esp="a"),
        make_cube_row(cohort_type="prospecting"),
    )
    assert_same_rows(
        routing.sender_migration_impact(cube).select(
            "from_esp", "to_esp", "extra_opps", "impact_low"
        ),
        [
            ("b", "a", 0.0, -196 * 0.005**0.5),
            ("c", "a", 200.0, 200 - 1.96 * 400 * 0.05),
        ],
    )


def test_winners_are_null_for_missing_cohort(make):
    winners = routing.cohort_winner_comparison(
        make.cube(make_cube_row(sender_esp=None))
    )
    assert_same_rows(
        winners,
        [
            ("sender_esp", None, None, None),
            ("recipient_class", "business", None, None),
            ("industry", "tech_it", None, None),
        ],
    )


def test_settled_rates_handle_partially_settled_week(make):
    tuesday = MONDAY + timedelta(days=1)
    tables = make.star(
        send(has_human_reply=True), send(send_date=tuesday), send(send_date=None)
    )
    rates = settling.settled_rates(
        build_cube(*tables, extra_dimensions=["send_date"]), week(1)
    )
    assert_same_rows(
        rates.select(
            "send_week", "sends", "settled_sends", "hrr_pct", "volume_through"
        ),
        [(MONDAY, 2, 1, 100.0, tuesday), (None, 1, 0, None, tuesday)],
    )


def test_settling_curve_ignores_retracted_outcomes(make):
    day = NOON.date()
    feed = make.feed(
        version(1, "a", 24, send_date=day, has_opportunity=True),
        version(2, "a", 72, send_date=day, has_opportunity=True),
        version(3, "b", 0, send_date=day + timedelta(days=1), has_opportunity=True),
        version(4, "withdrawn", 0, send_date=day, has_opportunity=True),
        version(5, "withdrawn", 0, send_date=day),
        version(6, "older", 0, has_opportunity=True),
    )
    assert_same_rows(
        settling.reply_settling_curve(feed, day),
        [("has_opportunity", -1, 1, 50.0), ("has_opportunity", 1, 1, 100.0)],
    )


def test_duplicate_sends_share_a_step_and_null_dates_sort_last(make):
    tables = make.star(
        send("a", send_date=None, has_opportunity=True),
        send("c", has_human_reply=True),
        send("b"),
        send("b"),
        send("0", send_status="failed"),
        send("d", campaign_id=None),
    )
    steps = send_level.sequence_step_performance(*tables)
    assert_same_rows(
        steps.select("step", "sends", "human_replies", "opportunities"),
        [(1, 3, 0, 0), (2, 1, 1, 0), (3, 1, 0, 1)],
    )


def test_lead_cost_is_counted_once(make):
    costs = economics.cost_per_opportunity(
        make.sends(
            send(has_opportunity=True), send(), send(), send(sender_account_id="second")
        ),
        make.leads(lead(), lead("never mailed")),
        make.senders(account(), account("second", "unpriced")),
        make.of(SEND_COSTS, [("platform_a", Decimal("0.5"))]),
        make.of(LEAD_COSTS, [("intent_vendor_a", Decimal("8"))]),
    )
    assert_same_rows(
        costs.drop("cohort_type", "lead_source"),
        [("platform_a", 3, 1, 0, 1.5, 6.0, 7.5), ("unpriced", 1, 0, 1, 0.0, 2.0, None)],
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("source_decay", "-min_sends lead_source cohort_type send_week"),
        ("top_cells", "-min_sends emails_per_opp"),
        ("cell_variance", "-min_sends cohort_type -sigma_hrr"),
        ("industry_sender_ranking", "-min_sends cohort_type industry sender_rank"),
        ("power_baseline", "cohort_type -baseline_hrr_pct"),
        ("recipient_by_cohort", "recipient_class"),
    ],
)
def test_results_are_sorted(spark, make, sample_dir, name, order):
    columns = [key.lstrip("-") for key in order.split()]
    sort_keys = [
        desc(key[1:]) if key[0] == "-" else asc_nulls_last(key) for key in order.split()
    ]
    result = discover_queries()[name](spark, sample_dir)
    materialized = make.of(result.schema, collect_rows(result))
    assert collect_rows(materialized, *columns) == collect_rows(
        materialized.orderBy(*sort_keys), *columns
    )
