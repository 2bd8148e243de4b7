"""Typed readings of the free-text pickup times, distances and durations.

Couriers type measures as ``'8.6km'``, ``' 7.5 km'``, ``'9 kms'``,
``'26 mins'`` or ``'35'``.  The reading keeps the leading number only: units
are ignored and never converted, and text without a leading number
(``'null'``, ``''``, ``'soon'``, ``'n/a'``) reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenstat.sources.schemas import MEASURE

# Digits with an optional fraction, after optional leading white space.
LEADING_NUMBER = r"^\s*([0-9]+(\.[0-9]+)?)"
# The only accepted pickup-time layout.
PICKUP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_number(text: Column | str) -> Column:
    """The leading number of ``text`` as decimal(10,2), rounded half up."""
    digits = F.regexp_extract(_col(text), LEADING_NUMBER, 1)
    return F.when(digits != "", digits.try_cast(MEASURE))


def parse_pickup_time(text: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text (surrounding spaces ignored) as timestamp_ntz.

    Impossible dates, other layouts, ``'null'`` and blanks give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PICKUP_LAYOUT), t.try_cast("timestamp_ntz"))


def is_missing_text(text: Column | str) -> Column:
    """NULL, empty, only spaces, or the word null in any case."""
    t = F.trim(_col(text))
    return F.coalesce((t == "") | (F.lower(t) == "null"), F.lit(True))


def plain_decimal(value: Column | str) -> Column:
    """A decimal as text without trailing fractional zeros: '12.1', '8', '0'."""
    text = _col(value).cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def with_unit(value: Column, unit: str) -> Column:
    """``plain_decimal(value)`` followed by a space and ``unit``; NULL stays NULL."""
    return F.concat(plain_decimal(value), F.lit(" " + unit))


# DuckDB spellings used by the SQL cross-checks.
LEADING_NUMBER_SQL = (
    "TRY_CAST(NULLIF(regexp_extract({col}, '^\\s*([0-9]+(\\.[0-9]+)?)', 1), '') "
    "AS DECIMAL(10,2))"
)
PICKUP_TIME_SQL = (
    "CASE WHEN regexp_full_match(trim({col}), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(trim({col}), '%Y-%m-%d %H:%M:%S') END"
)
PLAIN_DECIMAL_SQL = (
    "CASE WHEN contains(CAST({col} AS VARCHAR), '.') "
    "THEN regexp_replace(CAST({col} AS VARCHAR), '\\.?0+$', '') ELSE CAST({col} AS VARCHAR) END"
)
