"""Date and time-of-day rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racemart.functions.text import unicode_trim

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIME_OF_DAY = r"^\d{1,2}:\d{1,2}:\d{1,2}$"


def iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text as a DATE; impossible dates (``2003-02-30``) and other text are NULL."""
    t = unicode_trim(c.cast("string"))
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def day_first_text(d: Column) -> Column:
    """A DATE written as ``dd/MM/yyyy``."""
    return F.date_format(d, "dd/MM/yyyy")


def parse_day_first(c: Column) -> Column:
    """``dd/MM/yyyy`` text back to a DATE."""
    return F.try_to_date(c, "d/M/yyyy")


def time_of_day(c: Column) -> Column:
    """A valid 24-hour ``H:M:S`` time as ``HH:mm:ss`` text; ``25:61:00`` and other text are NULL."""
    t = unicode_trim(c.cast("string"))
    ts = F.try_to_timestamp(t, F.lit("H:m:s"))
    return F.when(t.rlike(_TIME_OF_DAY), F.date_format(ts, "HH:mm:ss"))


def decade(year: Column) -> Column:
    """A year rounded down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Day, month, English month name, quarter, year, decade and weekend flag of a DATE."""
    return {
        "day": F.dayofmonth(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("smallint"),
        "year": F.year(d).cast("smallint"),
        "decade": decade(F.year(d)).cast("smallint"),
        "is_weekend": F.weekday(d) >= 5,
    }
