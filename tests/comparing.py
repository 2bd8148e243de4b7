"""Comparing result rows with each other and with SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def assert_matches_sql(df, con, sql):
    """The DataFrame holds the same columns and the same bag of rows as the SQL."""
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    got, exp = bag(df.collect()), bag(res.fetchall())
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(x)), (a, b)
            else:
                assert x == y, (a, b)
