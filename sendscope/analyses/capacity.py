"""Utilisation of booked sending capacity. Exceeding a quota puts the sender account at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sendscope.functions.ratios import percent
from sendscope.operators.enrich import join_senders
from sendscope.operators.filters import eligible_sends
from sendscope.operators.metrics import union_and_sum
from sendscope.sources.scratch import materialize

# Sentinel epoch days before and after every date, for quotas with a null start or end.
_ALWAYS, _NEVER = -(2**31), 2**31


def sending_capacity_use(
    sends: DataFrame, senders: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Compute `capacity`, `sends` and `used_pct` for each platform and week with sends.

    Quotas apply per account and day, so a platform can have spare capacity while individual
    accounts exceed theirs. `excess_sends` is the volume over quota, and `overrun_days` counts the
    affected account-days. Validity ranges are inclusive, and a quota that ends before it starts is
    ignored.
    """
    quota_ranges = join_senders(quotas, senders).selectExpr(
        "*",
        f"nvl(unix_date(valid_from), {_ALWAYS}L) AS first_day",
        f"nvl(unix_date(valid_to), {_NEVER}L) AS last_day",
    )
    account_keys = ["sender_esp", "sender_account_id"]
    # Encode each range as two deltas in a running total to avoid exploding it into daily rows.
    deltas = quota_ranges.filter("first_day <= last_day").selectExpr(
        *account_keys,
        "stack(2, first_day, daily_sends, last_day + 1, -daily_sends) AS (day, step)",
    )
    dated_sends = join_senders(
        eligible_sends(sends).dropna(subset="send_date"), senders
    )
    account_sends = dated_sends.selectExpr(
        *account_keys, "bigint(unix_date(send_date)) AS day", "1 AS sends"
    )

    send_week = expr("trunc(date_from_unix_date(day), 'week') AS send_week")
    usage = materialize(
        _with_capacity(account_sends, deltas, account_keys)
        .filter("sends > 0")
        .groupBy("sender_esp", send_week)
        .agg(
            F.sum("sends").alias("sends"),
            expr("sum(greatest(sends - capacity, 0)) AS excess_sends"),
            expr("count_if(sends > capacity) AS overrun_days"),
        )
    )
    explode_days = "explode(sequence(bigint(unix_date(send_week)), unix_date(send_week) + 6)) AS day"
    date_spine = usage.selectExpr("sender_esp", explode_days, "1 AS asked")
    daily_capacity = _with_capacity(
        date_spine, deltas.drop("sender_account_id"), ["sender_esp"]
    )
    daily_capacity = daily_capacity.filter("asked > 0").select(
        "sender_esp", send_week, "capacity"
    )
    weekly = union_and_sum(["sender_esp", "send_week"], daily_capacity, usage)
    return weekly.withColumn("used_pct", percent("sends", "capacity", 1))


def _with_capacity(days: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate to at most one row per group and day, and add the `capacity` in effect that day."""
    running_window = Window.partitionBy(*keys).orderBy("day")
    merged = union_and_sum([*keys, "day"], days, deltas)
    return merged.withColumn("capacity", F.sum("step").over(running_window))
