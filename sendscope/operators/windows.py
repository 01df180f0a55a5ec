"""Window functions for rankings and weekly time series over aggregated rows.

These windows run after sends have been aggregated. A series has one row per week, and a
ranking has one row per platform, source or cell, so neither grows with send volume. For
row-level data, where a single group can be very large, see `sendscope.operators.running`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lag, rank, unix_date, when

from sendscope.functions.ratios import share


def weekly_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by week. Range bounds are in days."""
    return Window.partitionBy(*keys).orderBy(unix_date("send_week"))


def weeks_back_window(keys: Sequence[str], max_lag: int, min_lag: int) -> WindowSpec:
    """Return a window spanning `max_lag` to `min_lag` calendar weeks before the current row."""
    return weekly_window(keys).rangeBetween(-7 * max_lag, -7 * min_lag)


def lag_one_week(column: str, keys: Sequence[str]) -> Column:
    """Return the group's value exactly seven days earlier, or null if that week is missing."""
    window = weekly_window(keys)
    is_consecutive = datediff("send_week", lag("send_week").over(window)) == 7
    return when(is_consecutive, lag(column).over(window))


def rank_by_rate(outcome: str, keys: Sequence[str]) -> Column:
    """Rank by unrounded `outcome` per send, descending. Ties share a rank and leave a gap."""
    return rank().over(
        Window.partitionBy(*keys).orderBy(share(outcome, "sends").desc())
    )


def with_group_totals(
    counts_df: DataFrame, prefix: str, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `<prefix>_<column>` total for each of `columns`, partitioned by `keys`."""
    window = Window.partitionBy(*keys)
    return counts_df.withColumns(
        {f"{prefix}_{name}": F.sum(name).over(window) for name in columns}
    )


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last, so an undefined metric never ranks as best."""
    return [F.asc_nulls_last(name) for name in columns]
