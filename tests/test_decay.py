import pytest

from sendscope.analyses import decay
from tests.builders import make_cube_row, week
from tests.support import assert_same_rows, collect_rows


def make_weekly_series(*replies: int | None, sends: int = 10_000, **overrides):
    """Build one cube row per consecutive week, skipping weeks whose reply count is None."""
    return [
        make_cube_row(sends, count, send_week=week(index), **overrides)
        for index, count in enumerate(replies)
        if count is not None
    ]


def collect_by_week(df, *columns):
    return collect_rows(df.orderBy("send_week"), *columns)


def test_source_decay_compares_with_previous_week_meeting_min_volume(make):
    cube = make.cube(
        *make_weekly_series(0, 160, None, 150),
        make_cube_row(4999, 4999, send_week=week(2)),
    )
    assert collect_rows(
        decay.source_decay(cube), "hrr_pct", "prev_week_hrr", "wow_change_pct"
    ) == [
        (0.0, None, None),
        (1.6, 0.0, None),
        (1.5, 1.6, -6.3),
    ]


def test_variance_and_thresholds(make):
    cube = make.cube(
        *make_weekly_series(100, 200, 300, 400, 500, 600),
        *make_weekly_series(*[100] * 5, sender_esp="young"),
    )
    (cell,) = collect_rows(decay.cell_variance(cube))
    assert cell[4:] == (6, 3.5, 1.8708, -0.242, 7.242)


def test_constant_rate_at_rounding_tie_has_zero_stddev(make):
    cube = make.cube(*make_weekly_series(*[57] * 6, sends=8000))
    assert [row[5:] for row in collect_rows(decay.cell_variance(cube))] == [
        (0.713, 0.0, 0.713, 0.713)
    ]


@pytest.mark.parametrize(
    ("replies", "status"),
    [(79, "decay"), (80, "normal"), (120, "normal"), (121, "spike")],
)
def test_rate_exactly_at_threshold_is_normal(make, replies, status):
    alerts = decay.cell_decay_alerts(
        make.cube(*make_weekly_series(90, 110, 90, 110, 90, 110, 100, replies))
    )
    rows = collect_by_week(alerts, "history_weeks", "baseline", "sigma", "status")
    assert rows[:2] == [(0, None, None, "grace"), (1, 0.9, None, "grace")]
    assert rows[-1] == (7, 1.0, 0.1, status)


def test_lookback_window_is_twelve_calendar_weeks(make):
    cube = make.cube(*make_weekly_series(900, 100, *[None] * 11, 100))
    assert collect_by_week(decay.cell_decay_alerts(cube), "history_weeks", "baseline")[
        -1
    ] == (1, 1.0)


def test_cell_and_global_rules_differ_on_steady_and_noisy_cells(make):
    cube = make.cube(
        *make_weekly_series(*[100] * 6, 70, sender_esp="steady"),
        *make_weekly_series(*[20, 180] * 3, 69, sender_esp="noisy"),
    )
    assert_same_rows(
        decay.decay_rule_comparison(cube).select(
            "sender_esp", "cell_rule_only", "global_rule_only"
        ),
        [("steady", 1, 0), ("noisy", 0, 1)],
    )


def test_missing_week_or_unchanged_rate_resets_decline_streak(make):
    cube = make.cube(
        *make_weekly_series(90, 80, 70, 60, None, 50, 40, 40, 30, lead_source=None)
    )
    streaks = collect_by_week(decay.source_decline_streaks(cube), "streak", "flagged")
    assert streaks == [(length, length >= 2) for length in (0, 1, 2, 3, 0, 1, 0, 1)]


def test_rolling_window_does_not_extend_for_missing_weeks(make):
    cube = make.cube(
        *make_weekly_series(100, None, 300),
        make_cube_row(30_000, 100, send_week=week(3)),
    )
    rolling = collect_by_week(
        decay.source_rolling_hrr(cube), "weeks_in_window", "rolling_hrr_pct"
    )
    assert rolling == [(1, 1.0), (2, 2.0), (2, 1.0)]


def test_resilience_labels(make):
    cube = make.cube(
        *make_weekly_series(700, 600, None, 400, 300, 200, 100, lead_source="falling"),
        *make_weekly_series(100, 900, 500, 500, 900, 100, lead_source="noisy"),
        *make_weekly_series(*[1] * 6, sends=3, lead_source="flat"),
        *make_weekly_series(*[0] * 6, lead_source="silent"),
    )
    assert_same_rows(
        decay.source_resilience(cube).selectExpr(
            "lead_source", "slope", "cv > 0", "label"
        ),
        [
            ("falling", -1.0, True, "degrading"),
            ("noisy", 0.0, True, "volatile"),
            ("flat", 0.0, False, "stable"),
            ("silent", 0.0, None, "stable"),
        ],
    )


def test_reply_signal_labels(make):
    weekly_replies = [
        (300, 100),
        (330, 109),
        (400, 200),
        (300, 300),
        (310, 0),
        (100, 50),
    ]
    cube = make.cube(
        *(
            make_cube_row(7000, human, auto_replies=auto, send_week=week(index))
            for index, (human, auto) in enumerate(weekly_replies)
        )
    )
    labels = [
        label
        for (label,) in collect_by_week(decay.reply_signal_diagnosis(cube), "label")
    ]
    assert labels == [
        "unknown",
        "engagement",
        "structural",
        "mixed",
        "steady",
        "unknown",
    ]


def test_decomposition_separates_mix_shift_from_rate_change(make):
    weekly_counts = [
        ((900, 90), (100, 2)),
        ((100, 10), (900, 18)),
        ((100, 20), (900, 18)),
    ]
    cube = make.cube(
        *(
            make_cube_row(*counts, send_week=week(index), lead_source=source)
            for index, cells in enumerate(weekly_counts)
            for source, counts in zip(("warm", None), cells, strict=True)
        )
    )
    assert_same_rows(
        decay.reply_change_decomposition(cube).drop("cohort_type"),
        [(week(1), -6.4, 0.0, -6.4), (week(2), 1.0, 1.0, 0.0)],
    )
