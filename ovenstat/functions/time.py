"""Calendar helpers over timestamp_ntz columns (no time zone is involved)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of the seven-day reporting periods.
DEFAULT_ANCHOR = dt.date(2021, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(day: Column | str, anchor: dt.date = DEFAULT_ANCHOR, days: int = 7) -> Column:
    """Start of the ``days``-long period, counted from ``anchor``, holding ``day``.

    Periods are not calendar weeks: they start on the anchor's weekday, and
    dates before the anchor fall into earlier periods (floor division).
    """
    a = F.lit(anchor)
    offset = F.datediff(F.to_date(_col(day)), a)
    return F.date_add(a, offset - F.pmod(offset, F.lit(days)))


def hour_label(ts: Column | str) -> Column:
    """Hour of day without padding, then ':00' ('0:00', '9:00', '23:00')."""
    return F.concat(F.hour(_col(ts)).cast("string"), F.lit(":00"))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    return F.date_format(_col(ts), "EEEE")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (80 s is 1)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))
