"""Exact rounding.

Averages and percentages are reported rounded half up (away from zero) to a
fixed number of places.  Dividing first and rounding afterwards can round
twice; these helpers round an exact ratio once, with integer arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are exact numbers (integers or decimals).  The result is
    ``decimal(38, scale)``; NULL when either side is NULL or ``den`` is 0.
    """
    n = _col(num).cast("decimal(38,6)")
    d = _col(den).cast("decimal(38,6)")
    factor = 10 ** scale
    quotient = F.call_function(
        "div", F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2)
    )
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, (signed.cast("decimal(38,0)") * unit).cast(f"decimal(38,{scale})"))


def half_up_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """The exact mean ``total / count`` rounded half up, as a double."""
    return half_up_ratio(total, count, scale).cast("double")


def half_up_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up, as a double."""
    return half_up_ratio(_col(part) * F.lit(100), whole, scale).cast("double")


def half_up_sql(num: str, den: str, scale: int = 2) -> str:
    """DuckDB spelling of :func:`half_up_ratio` as a DOUBLE, by integer division."""
    f = 10 ** scale
    n = f"CAST(round(CAST({num} AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    d = f"CAST(round(CAST({den} AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    q = f"((abs({n}) * {2 * f} + abs({d})) // (abs({d}) * 2))"
    return f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {f} END"
