"""Calendar-month helpers.

A month is labelled by its last day throughout (``2019-08-31`` is August 2019).
The driver-side helpers turn parameters into literal bounds so that month
filters reach the Parquet scan; the column helpers do the same arithmetic on
data.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO ``YYYY-MM-DD`` text (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_end(value: str | dt.date) -> dt.date:
    """Last day of the month holding ``value``; any day of a month names it."""
    d = as_date(value)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def month_start(value: str | dt.date) -> dt.date:
    return as_date(value).replace(day=1)


def add_months(value: str | dt.date, n: int) -> dt.date:
    """Month label ``n`` months after (negative: before) the month of ``value``."""
    d = as_date(value)
    index = d.year * 12 + d.month - 1 + n
    return month_end(dt.date(index // 12, index % 12 + 1, 1))


def months_between(later: str | dt.date, earlier: str | dt.date) -> int:
    """Whole calendar months from ``earlier`` to ``later``."""
    a, b = as_date(later), as_date(earlier)
    return (a.year * 12 + a.month) - (b.year * 12 + b.month)


def month_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Month labels from ``first`` to ``last`` inclusive, oldest first."""
    n = months_between(last, first)
    return [add_months(first, k) for k in range(n + 1)]


def month_end_col(day: Column) -> Column:
    """Month label of a date (or ISO date text) column."""
    return F.last_day(day)


def previous_month_end_col(part_date: Column) -> Column:
    """Label of the month before ``part_date``'s month."""
    return F.last_day(F.add_months(part_date, -1))


def month_index_col(day: Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)
