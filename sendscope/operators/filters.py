"""Filters that select the sends and weeks included in an analysis."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_date

from sendscope.functions.rules import is_eligible, is_null_or_not_in
from sendscope.functions.weeks import monday_on_or_after, sunday_of, week_of
from sendscope.operators.joins import lookup_join

# Above this many date ranges, the predicate tree is too deep to be worth pushing down.
MAX_PUSHED_RANGES = 32

_EPOCH = date(1970, 1, 1)


def eligible_sends(sends: DataFrame) -> DataFrame:
    """Return dispatched sends that are known to be neither warm-up nor test traffic."""
    return sends.filter(is_eligible())


def between(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter `column` to an inclusive range. Nulls are kept only if both bounds are None."""
    if start is not None:
        df = df.filter(col(column) >= start)
    if end is not None:
        df = df.filter(col(column) <= end)
    return df


def filter_week_range(
    cube: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep weeks whose Monday is between `start` and `end` inclusive. Weeks are never split."""
    return between(cube, "send_week", start, end)


def filter_sends_by_week_range(
    sends: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return sends in the weeks that `filter_week_range` keeps.

    Filters on the stored date because Spark cannot push down a predicate on the derived week.
    """
    return between(
        sends, "send_date", start and monday_on_or_after(start), end and sunday_of(end)
    )


def is_sent_in_weeks(weeks: Collection[date | None]) -> Column:
    """Build a non-null predicate for sends in `weeks`. A None entry matches a null `send_date`."""
    # Epoch days avoid overflow on sentinel dates, whose week can end after 9999-12-31.
    mondays = sorted((week - _EPOCH).days for week in weeks if week is not None)
    ranges: list[list[int]] = []
    for monday in mondays:
        if ranges and ranges[-1][1] + 1 == monday:
            ranges[-1][1] = monday + 6
        else:
            ranges.append([monday, monday + 6])
    send_date = col("send_date")
    if len(ranges) > MAX_PUSHED_RANGES:
        in_weeks = unix_date(week_of(send_date)).isin(mondays)
    else:
        range_sql = (
            "send_date BETWEEN date_from_unix_date({}) AND date_from_unix_date({})"
        )
        in_weeks = expr(
            " OR ".join(range_sql.format(*bounds) for bounds in ranges) or "false"
        )
    return (
        send_date.isNull() | in_weeks
        if None in weeks
        else send_date.isNotNull() & in_weeks
    )


def filter_trailing_days(
    df: DataFrame, column: str, as_of: date | None, days: int
) -> DataFrame:
    """Keep rows on or after `as_of` minus `days`, with no upper bound. No-op if `as_of` is None."""
    return between(df, column, as_of and as_of - timedelta(days=days), None)


def filter_trailing_weeks(cube: DataFrame, as_of: date | None, weeks: int) -> DataFrame:
    return filter_trailing_days(cube, "send_week", as_of, 7 * weeks)


def full_weeks_only(sends: DataFrame, start: date, end: date) -> DataFrame:
    """Keep sends in weeks fully contained in the date range, and add `send_week`."""
    sends_in_range = filter_sends_by_week_range(sends, start, end - timedelta(days=6))
    return sends_in_range.withColumn("send_week", week_of("send_date"))


def active_sender_sends(sends: DataFrame, senders: DataFrame) -> DataFrame:
    """Return sends from currently active accounts, regardless of send date."""
    active_ids = senders.filter("is_active").select("sender_account_id")
    return lookup_join(sends, active_ids, "sender_account_id", "left_semi").select(
        *sends.columns
    )


def unmailed_leads(leads: DataFrame, sends: DataFrame) -> DataFrame:
    """Return leads with no matching send of any status."""
    return leads.join(sends.select("lead_id").distinct(), "lead_id", "left_anti")


def filter_unlisted_values(
    df: DataFrame, column: str, allowed: Collection[str]
) -> DataFrame:
    """Return rows where `column` is null or not in `allowed`."""
    return df.filter(is_null_or_not_in(column, list(allowed)))
