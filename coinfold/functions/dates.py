"""Calendar arithmetic for training windows, scan bounds and refresh windows.

Run dates are always passed in (``as_of``) instead of read from the clock, so
every job can be repeated and backtested.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Interval:
    """A closed date interval."""

    start: dt.date
    end: dt.date


def add_months(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) + months
    y, m = divmod(total, 12)
    day = min(d.day, calendar.monthrange(y, m + 1)[1])
    return dt.date(y, m + 1, day)


def month_end(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def _months(value: int, unit: str) -> int:
    if unit == "year":
        return value * 12
    if unit == "month":
        return value
    raise ValueError(f"unit must be 'year' or 'month', got {unit!r}")


def time_intervals(as_of: dt.date, train_value: int = 3, train_unit: str = "year",
                   test_value: int = 3, test_unit: str = "month",
                   delay_one_month: bool = True) -> tuple[Interval, Interval]:
    """Training and test windows ending before the run month.

    With ``a`` the first day of the run month (one month earlier when
    delayed, because the latest month cannot be validated yet), the test
    window is the ``test`` months before ``a`` and the training window the
    ``train`` months before that.  Both are returned as closed intervals.
    """
    anchor = as_of.replace(day=1)
    if delay_one_month:
        anchor = add_months(anchor, -1)
    n_test = _months(test_value, test_unit)
    n_train = _months(train_value, train_unit)
    test_start = add_months(anchor, -n_test)
    train_start = add_months(test_start, -n_train)
    return (Interval(train_start, test_start - dt.timedelta(days=1)),
            Interval(test_start, anchor - dt.timedelta(days=1)))


def scan_bounds(train: Interval, test: Interval, max_lag: int = 12) -> Interval:
    """Daily rows a feature table needs: lag warm-up, one change month, one label month."""
    return Interval(add_months(train.start, -(max_lag + 1)),
                    month_end(add_months(test.end.replace(day=1), 1)))


def refresh_window(as_of: dt.date) -> Interval:
    """Default refresh window: first day of last month to the day before the run."""
    return Interval(add_months(as_of.replace(day=1), -1), as_of - dt.timedelta(days=1))


def forecast_month(d: str | Column) -> Column:
    """The month after a month-end date, as ``yyyy-MM`` text."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(F.add_months(c, 1), "yyyy-MM")


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
