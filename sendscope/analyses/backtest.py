"""Backtest of allocating send volume by historical opportunity rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    grouping,
    least,
    lit,
    try_divide,
    when,
)

from sendscope.dimensions import CELL, CELL_WEEK, SOURCE
from sendscope.functions.ratios import exact_share
from sendscope.operators.metrics import sum_counts
from sendscope.operators.windows import weeks_back_window

_COUNT_COLUMNS = ("sends", "opportunities")
_DECISION_KEYS = ("grain", "cohort_type", "send_week")


def allocation_backtest(
    cube: DataFrame,
    min_sends: int = 50_000,
    picked_share: float = 0.2,
    history_weeks: int = 8,
    settle_weeks: int = 1,
) -> DataFrame:
    """Compute the opportunities in the top-ranked `picked_share` of sends, per cohort and week.

    Selection runs at both source and cell level, as given by `grain`. Units are ranked by their
    opportunity rate over the `history_weeks` that had settled by the start of the week; a unit with
    fewer than `min_sends` in that window falls back to its cohort's rate. Units at the cutoff are
    prorated, with ties getting equal fractions. `lift` is `picked_opps` divided by the expected
    value under random selection, and is null if there are no opportunities. Weeks without history
    are excluded. The input should contain only settled weeks.
    """
    if not 0 < picked_share <= 1:
        raise ValueError("picked_share must lie above 0 and be at most 1")
    grain = when(grouping("sender_esp") == 1, "source").otherwise("cell").alias("grain")
    units = (
        cube.filter("send_week IS NOT NULL AND sends > 0")
        .groupingSets([[*SOURCE, "send_week"], list(CELL_WEEK)], *CELL_WEEK)
        .agg(grain, *(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )
    for scope, keys in (("cohort", ["cohort_type"]), ("unit", CELL)):
        lookback = weeks_back_window(
            ["grain", *keys], settle_weeks + history_weeks, settle_weeks + 1
        )
        units = units.withColumns(
            {f"{scope}_{c}": F.sum(c).over(lookback) for c in _COUNT_COLUMNS}
        )
    unit_rate, cohort_rate = (
        exact_share(f"{level}_opportunities", f"{level}_sends")
        for level in ("unit", "cohort")
    )
    past_rate = when(col("unit_sends") >= min_sends, unit_rate).otherwise(cohort_rate)
    scored = units.filter("cohort_sends > 0").withColumn("past_rate", past_rate)

    week_window = Window.partitionBy(*_DECISION_KEYS)
    sends = col("sends")
    higher_ranked_sends = (
        F.sum(sends).over(week_window.orderBy(desc("past_rate"))) - sends
    )
    remaining_budget = (
        picked_share * F.sum(sends).over(week_window) - higher_ranked_sends
    )
    fraction = greatest(lit(0.0), least(lit(1.0), remaining_budget / sends))
    tiers = sum_counts(scored, [*_DECISION_KEYS, "past_rate"], _COUNT_COLUMNS)
    picked = tiers.withColumn("picked_opps", fraction * col("opportunities"))
    lift = try_divide("picked_opps", picked_share * col("opportunities"))
    return sum_counts(
        picked, _DECISION_KEYS, [*_COUNT_COLUMNS, "picked_opps"]
    ).withColumn("lift", lift)
