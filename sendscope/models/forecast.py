"""One-week-ahead forecasting of the human reply rate per cell."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lag,
    least,
    lit,
    row_number,
    try_divide,
)

from sendscope.analyses.decay import MIN_HISTORY_WEEKS
from sendscope.dimensions import CELL
from sendscope.functions.ratios import share
from sendscope.models.evaluation import report_quality
from sendscope.operators.filters import filter_week_range
from sendscope.operators.metrics import sum_counts
from sendscope.operators.windows import weekly_window
from sendscope.sources.versions import VersionedTable

# Weekly exponential decay factors: long memory for a cell's level, short memory for trends.
LONG_MEMORY, SHORT_MEMORY = 0.9, 0.4

# Prior strength: an observed rate and its prior get equal weight at this many expected replies.
PRIOR_REPLIES = 30

_COHORT_KEYS = ("cohort_type",)
_SOURCE_KEYS = ("cohort_type", "lead_source")
_PARENT_KEYS = {
    "platform": ("cohort_type", "sender_esp"),
    "class": ("cohort_type", "recipient_class"),
    "source": _SOURCE_KEYS,
}


def cell_rate_forecast(
    cube: DataFrame, start: date, end: date, min_weeks: int = MIN_HISTORY_WEEKS
) -> DataFrame:
    """Compute a walk-forward forecast for each week from `start` to `end`, using only prior weeks.

    Each cell's historical rate is shrunk towards a prior that combines its platform, class and
    source rates, then scaled by the source's recent trend. `last_hrr_pct` is the naive baseline:
    the cell's last observed rate. Cells with fewer than `min_weeks` weeks of history are excluded.
    """
    dated = filter_week_range(cube, end=end)
    weekly = sum_counts(dated, [*CELL, "send_week"], ["sends", "human_replies"])
    weeks_to_end = datediff(lit(end), "send_week") / 7

    def build_decayed_counts(
        prefix: str, keys: Sequence[str], decay: float
    ) -> dict[str, Column]:
        lookback = weekly_window(keys).rangeBetween(Window.unboundedPreceding, -1)
        weight = F.pow(decay, weeks_to_end)
        # Normalize so that the week before the forecast has weight 1.
        scale = weight * decay
        return {
            f"{prefix}_{count}": try_divide(
                F.sum(weight * col(count)).over(lookback), scale
            )
            for count in ("sends", "human_replies")
        }

    def shrink_rate(prefix: str, prior_rate: str) -> Column:
        prior_sends = f"{PRIOR_REPLIES} / ({prior_rate})"
        return share(
            f"{prefix}_human_replies + {PRIOR_REPLIES}",
            f"{prefix}_sends + {prior_sends}",
        )

    cell_window = weekly_window(CELL)
    actual = share("100 * human_replies", "sends")
    history_cols = {
        "actual_hrr_pct": actual,
        "last_hrr_pct": lag(actual).over(cell_window),
        "earlier_weeks": row_number().over(cell_window) - 1,
        **build_decayed_counts("recent", _SOURCE_KEYS, SHORT_MEMORY),
    }
    for name, keys in {"cell": CELL, "cohort": _COHORT_KEYS, **_PARENT_KEYS}.items():
        history_cols |= build_decayed_counts(name, keys, LONG_MEMORY)

    rates = (
        filter_week_range(weekly.withColumns(history_cols), start)
        .filter(col("earlier_weeks") >= max(min_weeks, 1))
        .withColumn(
            "cohort_rate", expr("(cohort_human_replies + 0.5) / (cohort_sends + 1)")
        )
        .withColumns(
            {f"{name}_rate": shrink_rate(name, "cohort_rate") for name in _PARENT_KEYS}
        )
    )
    level = shrink_rate(
        "cell", "platform_rate * class_rate * source_rate / pow(cohort_rate, 2)"
    )
    trend = shrink_rate("recent", "source_rate") / col("source_rate")
    forecast = least(100 * level * trend, lit(100.0)).alias("forecast_hrr_pct")
    return rates.select(
        *CELL, "send_week", "sends", "actual_hrr_pct", forecast, "last_hrr_pct"
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compare the send-weighted mean squared error of the forecast and the naive baseline."""

    def weighted_mse(prefix: str) -> Column:
        squared_error_sum = f"sum(sends * pow({prefix}_hrr_pct - actual_hrr_pct, 2))"
        return share(squared_error_sum, "sum(sends)").alias(f"{prefix}_mse")

    errors = forecasts.agg(
        F.count("*").alias("forecasts"), weighted_mse("forecast"), weighted_mse("last")
    )
    return errors.withColumn("error_ratio", share("forecast_mse", "last_mse"))


def backtest(cube: DataFrame, start: date, end: date, output_path: str) -> DataFrame:
    """Write walk-forward `forecasts` and their `error` to `output_path`; return the forecasts."""
    table = VersionedTable(cube.sparkSession, f"{output_path}/forecasts")
    forecasts = table.overwrite(cell_rate_forecast(cube, start, end)).read()
    report_quality(forecast_error(forecasts), f"{output_path}/error")
    return forecasts
