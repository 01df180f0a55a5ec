"""Reporting calendar helpers. Weeks run Monday to Sunday and are identified by their Monday."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import trunc


def week_of(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def monday_of(day: date) -> date:
    return day - timedelta(days=day.weekday())


def sunday_of(day: date) -> date:
    return monday_of(day) + timedelta(days=6)


def monday_on_or_after(day: date) -> date:
    """Return the Monday on or after `day`."""
    return monday_of(day + timedelta(days=6))


def weeks_before(day: date, weeks: int) -> date:
    return day - timedelta(weeks=weeks)


def last_settled_week(as_of: date, settle_days: int) -> date:
    """Return the Monday of the latest week that ended at least `settle_days` before `as_of`."""
    return monday_of(as_of - timedelta(days=settle_days + 6))
