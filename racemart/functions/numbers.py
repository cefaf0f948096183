"""Lenient number parsing that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racemart.functions.text import unicode_trim


def plain_double(text: Column) -> Column:
    """Trimmed text as a double; NULL if it is unreadable. It may be NaN or infinite."""
    # A cast also takes hexadecimal numbers and the suffixes d and f, which are no part of a number here.
    return F.when(~text.rlike("[dDfFxXpP]"), text).try_cast("double")


def finite(d: Column) -> Column:
    """The number, or NULL if it is NaN or infinite."""
    # NaN sorts above infinity.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def to_double(c: Column) -> Column:
    """Text (or any value) read as a finite double; anything unreadable, NaN or infinite is NULL."""
    return finite(plain_double(unicode_trim(c.cast("string"))))


def to_whole(c: Column, type_name: str = "bigint") -> Column:
    """Text that reads as a whole number (``12``, ``12.0``) as an integer type, else NULL."""
    text = unicode_trim(c.cast("string"))
    # NaN and infinity differ from their floor. Each use of ``d`` repeats its code, and the JVM interprets long methods.
    d = plain_double(text)
    return F.coalesce(text.try_cast(type_name), F.when(d == F.floor(d), d.try_cast(type_name)))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text read as an exact decimal, rounded half away from zero to ``scale`` places.

    The result keeps the integer digits it needs (so range checks can still see values that
    do not fit ``decimal(precision, scale)``); narrow it with ``fit_decimal``.
    """
    exact = unicode_trim(c.cast("string")).try_cast("decimal(38,12)")
    return F.round(exact, scale)


def fits_decimal(c: Column, precision: int, scale: int) -> Column:
    """True when a value fits ``decimal(precision, scale)`` (NULL counts as fitting)."""
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return c.isNull() | (F.abs(c) < limit)


INT_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}


def fits_int(c: Column, type_name: str) -> Column:
    """True when a value fits the integer type (NULL counts as fitting)."""
    lo, hi = INT_RANGES[type_name]
    return c.isNull() | c.between(lo, hi)
