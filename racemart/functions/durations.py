"""The two duration rules used for lap, stop and qualifying times.

* lenient: ``m:s`` gives ``60*m + s``; any other number of ``:``-separated fields gives the
  first field read as seconds (``1:02:03.5`` is 1.0); unreadable text gives NULL.
* strict: ``m:s`` gives ``60*m + s`` and text without a colon is seconds, rounded half away
  from zero to 4 places; two or more colons or an unreadable part give NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.functions.numbers import to_double

#: The usual forms, ``1:23.456`` and ``23.456``, which both rules read alike.
MINUTES = r"\A[0-9]{1,9}:[0-9]{1,9}([.][0-9]{1,9})?\z"
SECONDS = r"\A[0-9]{1,9}([.][0-9]{1,9})?\z"


def _seconds(c: Column, rule: Callable[[Column], Column]) -> Column:
    """The usual forms read directly, any other text by ``rule`` from its fields as numbers."""
    text = c.cast("string")
    usual = F.substring_index(text, ":", 1).try_cast("double") * 60 + F.substring_index(text, ":", -1).try_cast("double")
    fields = F.transform(F.split(text, ":", -1), to_double)
    # The inner function names the fields, so that the text isn't split and read again for every use of them.
    other = F.transform(F.array(fields), rule)[0]
    return F.when(text.rlike(MINUTES), usual).when(text.rlike(SECONDS), text.try_cast("double")).otherwise(other)


def lenient_seconds(c: Column) -> Column:
    return _seconds(c, lambda x: F.when(F.size(x) == 2, x[0] * 60 + x[1]).otherwise(x[0]))


def with_lenient_seconds(df: DataFrame, source: str, name: str) -> DataFrame:
    """``lenient_seconds`` of a text column as a further column."""
    return df.withColumn(name, lenient_seconds(F.col(source)))


def strict_seconds(c: Column, scale: int = 4) -> Column:
    return F.round(_seconds(c, lambda x: F.when(F.size(x) == 1, x[0]).when(F.size(x) == 2, x[0] * 60 + x[1])), scale)
