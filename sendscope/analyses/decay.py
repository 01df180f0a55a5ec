"""Distinguish real declines in human reply rate (HRR) from weekly noise.

Several rules use the published rate, which has four decimal places. It is stored in `hrr` as an
integer number of ten-thousandths of a percent, so that sums and comparisons of rates are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
    regr_slope,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from sendscope.dimensions import CELL
from sendscope.functions.ratios import (
    exact_product,
    percent,
    share,
    rounded_ratio,
    snap_to_zero,
)
from sendscope.operators.filters import filter_trailing_weeks
from sendscope.operators.metrics import filter_min_sample, sum_counts
from sendscope.operators.windows import (
    asc_nulls_last,
    lag_one_week,
    weekly_window,
    weeks_back_window,
    with_group_totals,
)

MIN_WEEKLY_SENDS = 5_000
HISTORY_WEEKS = 12
MIN_HISTORY_WEEKS = 6
MIN_DECLINES = 2

_SOURCE_KEYS = ("lead_source", "cohort_type")
_HRR_SCALE = 10_000

# n times the sum of squared deviations of n rates. Always an integer, and 0 for a constant series.
_VARIANCE_NUMERATOR_SQL = (
    "CAST(n AS DECIMAL(38, 0)) * squares - CAST(total AS DECIMAL(38, 0)) * total"
)


def weekly_hrr(cube: DataFrame, keys: Sequence[str], min_sends: int = 0) -> DataFrame:
    """Compute counts, `hrr` and `hrr_pct` for each group and non-null week with enough sends."""
    weekly = sum_counts(cube.filter("send_week IS NOT NULL"), [*keys, "send_week"])
    return (
        filter_min_sample(weekly, max(min_sends, 1))
        .withColumn("hrr", rounded_ratio("human_replies", "sends", 100 * _HRR_SCALE))
        .withColumn("hrr_pct", col("hrr") / _HRR_SCALE)
    )


def week_over_week(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each `weekly_hrr` row with its group's previous row, even across missing weeks."""
    return weekly.withColumn("previous", lag("hrr").over(weekly_window(keys))).select(
        *keys,
        "send_week",
        "sends",
        "hrr_pct",
        (col("previous") / _HRR_SCALE).alias("prev_week_hrr"),
        percent("hrr - previous", "previous", 1).alias("wow_change_pct"),
    )


def source_decay(
    cube: DataFrame,
    as_of: date | None = None,
    weeks: int = 8,
    min_sends: int = MIN_WEEKLY_SENDS,
) -> DataFrame:
    """Return each lead source's weekly HRR and its change since the last week with enough sends."""
    weekly = weekly_hrr(
        filter_trailing_weeks(cube, as_of, weeks), _SOURCE_KEYS, min_sends
    )
    return week_over_week(weekly, _SOURCE_KEYS).orderBy(
        *asc_nulls_last(*_SOURCE_KEYS, "send_week")
    )


def source_decline_streaks(
    cube: DataFrame, min_sends: int = MIN_WEEKLY_SENDS, min_declines: int = MIN_DECLINES
) -> DataFrame:
    """Count the consecutive calendar weeks in which each source's HRR has declined.

    A missing week, a week with too few sends or an unchanged rate resets the streak.
    """
    window = weekly_window(_SOURCE_KEYS)
    declined = lag_one_week("hrr", _SOURCE_KEYS) > col("hrr")
    weekly = weekly_hrr(cube, _SOURCE_KEYS, min_sends).withColumn(
        "fell", declined.eqNullSafe(True)
    )
    last_reset_week = F.max(when(~col("fell"), col("send_week"))).over(window)
    streak = (datediff("send_week", last_reset_week) / 7).cast("int")
    return weekly.select(
        *_SOURCE_KEYS, "send_week", "sends", "hrr_pct", streak.alias("streak")
    ).withColumn("flagged", col("streak") >= min_declines)


def source_rolling_hrr(cube: DataFrame, weeks: int = 3) -> DataFrame:
    """Compute each source's send-weighted HRR over a rolling window of `weeks` calendar weeks."""
    keys = ["cohort_type", "lead_source"]
    window = weeks_back_window(keys, weeks - 1, 0)
    rolling_totals = weekly_hrr(cube, keys).select(
        *keys,
        "send_week",
        count("*").over(window).cast("int").alias("weeks_in_window"),
        F.sum("sends").over(window).alias("window_sends"),
        F.sum("human_replies").over(window).alias("window_replies"),
    )
    return rolling_totals.withColumn(
        "rolling_hrr_pct", percent("window_replies", "window_sends", 4)
    )


def source_resilience(
    cube: DataFrame,
    as_of: date | None = None,
    weeks: int = HISTORY_WEEKS,
    min_weeks: int = MIN_HISTORY_WEEKS,
    z: float = 2,
    max_cv: float = 0.25,
) -> DataFrame:
    """Label each source by the trend and variability of its weekly HRR.

    A source is `degrading` if the least-squares slope, in percentage points per week, is more than
    `z` standard errors below zero; else `volatile` if the coefficient of variation exceeds
    `max_cv`; else `stable`.
    """
    keys = ["cohort_type", "lead_source"]
    rate = share("100 * human_replies", "sends")
    week_index = expr("unix_date(send_week) / 7")
    trend_stats = (
        weekly_hrr(filter_trailing_weeks(cube, as_of, weeks), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("weeks_with_data"),
            snap_to_zero(regr_slope(rate, week_index)).alias("slope"),
            snap_to_zero(try_divide(stddev_samp(rate), avg(rate))).alias("cv"),
            try_divide(var_pop(rate), var_pop(week_index)).alias("variance_ratio"),
        )
        .filter(col("weeks_with_data") >= min_weeks)
    )
    residual_variance_ratio = "greatest(variance_ratio - slope * slope, 0)"
    slope_stderr = sqrt(share(residual_variance_ratio, "weeks_with_data - 2"))
    label = (
        when(col("slope") < -z * slope_stderr, "degrading")
        .when(col("cv") > max_cv, "volatile")
        .otherwise("stable")
    )
    return trend_stats.withColumn("label", label).drop("variance_ratio")


def _moment_aggregates() -> dict[str, Column]:
    return {"n": count("hrr"), "total": F.sum("hrr"), "squares": expr("sum(hrr * hrr)")}


def _sample_stddev() -> Column:
    """Return the sample standard deviation in `hrr` units, or null for fewer than two rates."""
    return sqrt(share(_VARIANCE_NUMERATOR_SQL, "n * (n - 1)"))


def rate_moments(weekly: DataFrame, keys: Sequence[str], z: float = 2) -> DataFrame:
    """Compute the unweighted mean, stddev and `z`-sigma bounds of each group's `weekly_hrr`."""
    sums = weekly.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in _moment_aggregates().items())
    )
    # Divide last so that a bound exactly on a rounding tie stays exact.
    scaled_margin = z * sqrt(share(f"n * ({_VARIANCE_NUMERATOR_SQL})", "n - 1"))

    def compute_bound(offset: Column) -> Column:
        return F.round((col("total") + offset) / expr("10 * n")) / 1000

    return sums.select(
        *keys,
        col("n").alias("weeks_with_data"),
        (rounded_ratio("total", "10 * n") / 1000).alias("mean_hrr"),
        (F.round(_sample_stddev()) / _HRR_SCALE).alias("sigma_hrr"),
        compute_bound(-scaled_margin).alias("decay_threshold_lower"),
        compute_bound(scaled_margin).alias("spike_threshold_upper"),
    )


def cell_variance(
    cube: DataFrame,
    as_of: date | None = None,
    weeks: int = HISTORY_WEEKS,
    min_sends: int = MIN_WEEKLY_SENDS,
    min_weeks: int = MIN_HISTORY_WEEKS,
    z: float = 2,
) -> DataFrame:
    """Return each cell's HRR standard deviation and alert thresholds, noisiest first per cohort."""
    weekly = weekly_hrr(filter_trailing_weeks(cube, as_of, weeks), CELL, min_sends)
    return (
        rate_moments(weekly, CELL, z)
        .filter(col("weeks_with_data") >= min_weeks)
        .orderBy("cohort_type", desc("sigma_hrr"), *asc_nulls_last(*CELL[1:]))
    )


def _classify_weeks(
    cube: DataFrame, weeks: int, min_sends: int, min_weeks: int, z: float
) -> DataFrame:
    baseline_window = weeks_back_window(CELL, weeks, 1)
    weekly = weekly_hrr(cube, CELL, min_sends).withColumns(
        {name: agg.over(baseline_window) for name, agg in _moment_aggregates().items()}
    )
    # |hrr - mean| > z * sigma, squared and with the denominators cleared.
    deviation = "n * hrr - total"
    is_outlier = exact_product(deviation, deviation, "n - 1") > exact_product(
        z, z, "n", _VARIANCE_NUMERATOR_SQL
    )
    status = (
        when(col("n") < min_weeks, "grace")
        .when(is_outlier, when(expr(deviation) < 0, "decay").otherwise("spike"))
        .otherwise("normal")
    )
    return weekly.withColumn("status", status)


def cell_decay_alerts(
    cube: DataFrame,
    weeks: int = HISTORY_WEEKS,
    min_sends: int = MIN_WEEKLY_SENDS,
    min_weeks: int = MIN_HISTORY_WEEKS,
    z: float = 2,
) -> DataFrame:
    """Classify each cell's weekly HRR against a baseline of its preceding `weeks` weeks.

    The status is `decay` or `spike` beyond `z` standard deviations, `grace` with fewer than
    `min_weeks` of history, and otherwise `normal`. A week is excluded from its own baseline.
    """
    return _classify_weeks(cube, weeks, min_sends, min_weeks, z).select(
        *CELL,
        "send_week",
        "sends",
        "hrr_pct",
        col("n").alias("history_weeks"),
        share("total", f"n * {_HRR_SCALE}").alias("baseline"),
        (_sample_stddev() / _HRR_SCALE).alias("sigma"),
        "status",
    )


def decay_rule_comparison(
    cube: DataFrame,
    weeks: int = HISTORY_WEEKS,
    min_sends: int = MIN_WEEKLY_SENDS,
    min_weeks: int = MIN_HISTORY_WEEKS,
    z: float = 2,
    global_floor: float = 0.7,
) -> DataFrame:
    """Compare how often the per-cell threshold and a global rule would have raised an alert.

    The global rule fires when a week's HRR falls below `global_floor` times the baseline.
    """
    classified = _classify_weeks(cube, weeks, min_sends, min_weeks, z).filter(
        "status <> 'grace'"
    )
    cell_alert = col("status") == "decay"
    global_alert = exact_product("n", "hrr") < exact_product(global_floor, "total")
    return classified.groupBy(*CELL).agg(
        count("*").alias("weeks_judged"),
        count_if(cell_alert & global_alert).alias("both_rules"),
        count_if(cell_alert & ~global_alert).alias("cell_rule_only"),
        count_if(~cell_alert & global_alert).alias("global_rule_only"),
        count_if(~cell_alert & ~global_alert).alias("neither_rule"),
    )


def reply_signal_diagnosis(cube: DataFrame, min_change_pct: float = 10) -> DataFrame:
    """Classify each cohort's weekly HRR change, using the auto-reply rate as a control.

    Auto-replies don't depend on email copy, so a change in HRR alone is `engagement`, both rates
    moving in the same direction is `structural` (e.g. a holiday), and opposite directions are
    `mixed`. A week is `steady` if HRR changed by less than `min_change_pct` percent, and `unknown`
    if there is no baseline to compare with.
    """
    keys = ["cohort_type"]
    weekly = weekly_hrr(cube, keys).withColumns(
        {
            f"last_{column}": lag_one_week(column, keys)
            for column in ("sends", "human_replies", "auto_replies")
        }
    )

    def compute_rate_change(column: str) -> tuple[Column, Column]:
        previous = exact_product(f"last_{column}", "sends")
        delta = 100 * (exact_product(column, "last_sends") - previous)
        has_changed = F.abs(delta) >= exact_product(
            min_change_pct, f"last_{column}", "sends"
        )
        return try_divide(delta.cast("double"), previous.cast("double")), has_changed

    human_change, has_human_change = compute_rate_change("human_replies")
    auto_change, has_auto_change = compute_rate_change("auto_replies")
    label = (
        when(human_change.isNull() | auto_change.isNull(), "unknown")
        .when(~has_human_change, "steady")
        .when(~has_auto_change, "engagement")
        .when(signum(human_change) == signum(auto_change), "structural")
        .otherwise("mixed")
    )
    return weekly.select(
        *keys,
        "send_week",
        human_change.alias("hrr_change_pct"),
        auto_change.alias("auto_change_pct"),
        label.alias("label"),
    )


def reply_change_decomposition(cube: DataFrame) -> DataFrame:
    """Decompose each cohort's weekly HRR change, in percentage points, into rate and mix effects.

    The average can fall while every cell's rate is unchanged, if volume shifts to weaker cells.
    `rate_points` is the change within the cells that have sends in both weeks, each weighted by
    its mean share of the volume (Kitagawa, 1955). `mix_points` is the remainder.
    """
    count_columns = ["sends", "human_replies"]
    cohort_week_keys = ["cohort_type", "send_week"]
    cells = with_group_totals(
        weekly_hrr(cube, CELL), "cohort", cohort_week_keys, ["sends"]
    ).withColumns(
        {
            "rate": share("100 * human_replies", "sends"),
            "weight": share("sends", "cohort_sends"),
        }
    )
    mean_weight = (col("weight") + lag_one_week("weight", CELL)) / 2
    rate_effect = mean_weight * (col("rate") - lag_one_week("rate", CELL))
    weekly = sum_counts(
        cells.withColumn("within", coalesce(rate_effect, lit(0.0))),
        cohort_week_keys,
        [*count_columns, "within"],
    ).withColumn("rate", share("100 * human_replies", "sends"))
    changes = weekly.withColumn(
        "change", col("rate") - lag_one_week("rate", ["cohort_type"])
    )
    return changes.dropna(subset="change").select(
        *cohort_week_keys,
        snap_to_zero(col("change")).alias("change_points"),
        snap_to_zero(col("within")).alias("rate_points"),
        snap_to_zero(col("change") - col("within")).alias("mix_points"),
    )
