"""Comma-separated topping-id lists, as typed into the order app.

A list such as ``' 4 ,1,\\t5,,x, 0'`` is split on commas, each token is
stripped of surrounding spaces and tabs, and only tokens made of digits alone
whose value fits 1..2147483647 are kept ('04' is 4).  Blank, junk ('null',
'NaN', 'x') and zero tokens drop out; order and repeats are kept.  This is
called *list parsing* throughout the library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters stripped around a list token.
TOKEN_BLANKS = " \t"
DIGITS = r"^[0-9]+\z"
# A whole number from 1 up, of any length.
POSITIVE = r"^0*[1-9][0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_token(token: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.trim(token, F.lit(TOKEN_BLANKS))


def list_pieces(text: Column | str) -> Column:
    """All comma-separated pieces of ``text`` (NULL text gives NULL)."""
    return F.split(_col(text), ",", -1)


def piece_count(text: Column | str) -> Column:
    """Number of comma-separated pieces: commas + 1, junk pieces included."""
    return F.size(list_pieces(text))


def token_id(token: Column) -> Column:
    """The id a single token stands for, or NULL when it is not a positive int."""
    t = strip_token(token)
    value = F.when(t.rlike(DIGITS), t.try_cast("int"))
    return F.when(value > 0, value)


def parse_id_list(text: Column | str) -> Column:
    """``array<int>`` of the ids in a list text; never NULL, empty when none.

    Each step (strip, digit check, cast, range check) runs once per token.
    """
    pieces = list_pieces(F.coalesce(_col(text), F.lit("")))
    digits = F.filter(F.transform(pieces, strip_token), lambda t: t.rlike(DIGITS))
    ids = F.transform(digits, lambda t: t.try_cast("int"))
    return F.filter(ids, lambda i: F.coalesce(i > 0, F.lit(False)))


def is_junk_token(token: Column) -> Column:
    """True for a non-empty token that is not a positive decimal integer."""
    t = strip_token(token)
    return (t != "") & ~t.rlike(POSITIVE)


def has_junk_token(text: Column | str) -> Column:
    """True when a list text holds a junk token; False for NULL text."""
    return F.coalesce(F.exists(list_pieces(text), is_junk_token), F.lit(False))


# DuckDB spelling of list parsing, used by the SQL cross-checks.
PARSE_ID_LIST_SQL = (
    "list_filter(list_transform(string_split(coalesce({col}, ''), ','), "
    "lambda t: CASE WHEN regexp_full_match(trim(t, ' ' || chr(9)), '[0-9]+') "
    "THEN TRY_CAST(trim(t, ' ' || chr(9)) AS INTEGER) END), "
    "lambda i: i IS NOT NULL AND i > 0)"
)
