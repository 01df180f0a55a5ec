"""The backtest ranks on settled data only and allocates pro rata among units tied at the cutoff."""

import pytest

from sendscope.analyses.backtest import allocation_backtest
from tests.builders import make_cube_row, week
from tests.support import assert_same_rows


def get_week_zero_picks(make, *rows, **options):
    result = allocation_backtest(make.cube(*rows), **{"min_sends": 100, **options})
    return result.filter(result.send_week == week(0)).select(
        "grain", "picked_opps", "lift"
    )


def test_cell_grain_finds_lift_missed_at_source_grain(make):
    picks = get_week_zero_picks(
        make,
        make_cube_row(100, opps=10, send_week=week(-9), sender_esp=None),
        make_cube_row(100, opps=1, send_week=week(-2)),
        make_cube_row(100, opps=99, send_week=week(-1)),
        make_cube_row(100, opps=99, send_week=week(-10)),
        make_cube_row(10, opps=4, sender_esp=None),
        make_cube_row(90, opps=9),
    )
    assert_same_rows(picks, [("cell", 5.0, 5 / 2.6), ("source", 2.6, 1.0)])


def test_low_volume_and_new_units_fall_back_to_cohort_rate(make):
    picks = get_week_zero_picks(
        make,
        make_cube_row(100, opps=1, send_week=week(-2)),
        make_cube_row(99, opps=50, send_week=week(-2), lead_source="small"),
        make_cube_row(60, opps=6),
        make_cube_row(30, opps=0, lead_source="small"),
        make_cube_row(10, opps=4, lead_source="new"),
    )
    assert_same_rows(picks, [(grain, 2.0, 1.0) for grain in ("cell", "source")])


def test_rates_differing_below_double_precision_do_not_tie(make):
    large_count = 10**11
    picks = get_week_zero_picks(
        make,
        make_cube_row(large_count, opps=large_count - 1, send_week=week(-2)),
        make_cube_row(
            large_count + 1, opps=large_count, send_week=week(-2), lead_source="better"
        ),
        make_cube_row(50),
        make_cube_row(50, opps=8, lead_source="better"),
        picked_share=0.5,
    )
    assert_same_rows(picks, [(grain, 8.0, 2.0) for grain in ("cell", "source")])


def test_weeks_without_history_or_opportunities(make):
    cube = make.cube(
        make_cube_row(send_week=None),
        make_cube_row(send_week=week(-2)),
        make_cube_row(),
    )
    result = allocation_backtest(cube).select("send_week", "picked_opps", "lift")
    assert_same_rows(result, 2 * [(week(0), 0.0, None)])
    with pytest.raises(ValueError, match="picked_share"):
        allocation_backtest(cube, picked_share=0)
