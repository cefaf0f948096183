"""One cleaning recipe per raw table, chosen by the table's lower-cased name.

Every cleaner normalises headers first, keeps all input columns and passes the optional
file-order ordinal ``_ord`` through, so later keep-first rules can still see export order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from racemart.functions.dates import day_first_text, iso_date, time_of_day
from racemart.functions.durations import lenient_seconds, with_lenient_seconds
from racemart.functions.numbers import finite, to_double, to_whole
from racemart.functions.text import MISSING_TOKENS, UNICODE_WHITESPACE, full_name, year_round
from racemart.operators.cleaning import clean_text, dedup_keep_first, normalize_columns
from racemart.sources.raw import ORDINAL


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Give the listed columns their numeric type, whether they arrive typed or as text."""
    fields = {f.name: f.dataType for f in df.schema.fields}

    def fix(name: str) -> Column:
        t = types.get(name)
        if t is None:
            return F.col(name)
        if isinstance(fields[name], NumericType):
            if t == "double" and isinstance(fields[name], DoubleType):
                return finite(F.col(name)).alias(name)
            if t == "double":
                return to_double(F.col(name)).alias(name)
            return F.col(name).cast(t).alias(name)
        if t == "double":
            return to_double(F.col(name)).alias(name)
        return to_whole(F.col(name), t).alias(name)

    return df.select(*[fix(c) for c in df.columns])


def _prepare(df: DataFrame, trim: bool = True) -> DataFrame:
    return clean_text(normalize_columns(df), trim=trim, tokens=MISSING_TOKENS, exclude=(ORDINAL,))


def _without_ordinal(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ORDINAL]


def clean_races(df: DataFrame) -> DataFrame:
    """Trim and null text, ``date`` as ``dd/MM/yyyy`` text, ``time`` as ``HH:mm:ss``, add ``year_round``."""
    out = _typed(_prepare(df), {"raceid": "bigint", "year": "bigint", "round": "bigint", "circuitid": "bigint"})
    cols = {}
    if "date" in out.columns:
        cols["date"] = day_first_text(iso_date(F.col("date")))
    if "time" in out.columns:
        cols["time"] = time_of_day(F.col("time"))
    cols["year_round"] = year_round(F.col("year"), F.col("round"))
    return out.withColumns(cols)


def _keep_first(df: DataFrame, key: str) -> DataFrame:
    if ORDINAL in df.columns:
        return dedup_keep_first(df, [key], ORDINAL, keep_order_col=True)
    return df.dropDuplicates([key])


def clean_drivers(df: DataFrame) -> DataFrame:
    """Trim and null text, build ``full_name``, keep the first row of each ``driverid``."""
    out = _typed(_prepare(df), {"driverid": "bigint"})
    out = out.withColumn("full_name", full_name(F.col("forename"), F.col("surname")))
    return _keep_first(out, "driverid")


def clean_constructors(df: DataFrame) -> DataFrame:
    """Trim and null text, keep the first row of each ``constructorid``."""
    return _keep_first(_typed(_prepare(df), {"constructorid": "bigint"}), "constructorid")


def clean_circuits(df: DataFrame) -> DataFrame:
    """Trim and null text, keep the first row of each ``circuitid``; coordinates stay text."""
    out = _typed(_prepare(df), {"circuitid": "bigint"})
    out = out.select(*[F.col(c).cast("string").alias(c) if c in ("lat", "lng", "alt") else F.col(c) for c in out.columns])
    return _keep_first(out, "circuitid")


RESULT_NUMBERS = {
    "resultid": "bigint", "raceid": "bigint", "driverid": "bigint", "constructorid": "bigint",
    "grid": "bigint", "statusid": "bigint",
    "points": "double", "laps": "bigint", "positionorder": "bigint", "milliseconds": "bigint",
    "fastestlap": "bigint", "rank": "bigint",
}


def clean_results(df: DataFrame) -> DataFrame:
    """Trim and null text; points, laps, order, milliseconds, fastest lap and rank become numbers."""
    return _typed(_prepare(df), RESULT_NUMBERS)


def _distinct_keeping_first(df: DataFrame) -> DataFrame:
    """Exact repeated rows reduced to one (NULLs equal), keeping the earliest ordinal if any."""
    cols = _without_ordinal(df)
    if ORDINAL in df.columns:
        return df.groupBy(*cols).agg(F.min(ORDINAL).alias(ORDINAL))
    return df.distinct()


def pit_stop_rows(df: DataFrame) -> DataFrame:
    """Row-level part of the pit-stop cleaner (no dedup), usable on streams."""
    out = _typed(_prepare(df), {"raceid": "bigint", "driverid": "bigint", "stop": "bigint", "lap": "bigint",
                                "milliseconds": "bigint"})
    return out.withColumn("pit_duration_s", lenient_seconds(F.col("duration"))).drop(ORDINAL)


def clean_pit_stops(df: DataFrame) -> DataFrame:
    """Trim and null text, ``pit_duration_s`` by the lenient rule, drop exact repeated rows."""
    return pit_stop_rows(df).distinct()


def lap_time_cells(df: DataFrame) -> DataFrame:
    """Lap times with missing tokens nulled and numbers typed, before ``lap_time_seconds``."""
    return _typed(_prepare(df, trim=False), {"raceid": "bigint", "driverid": "bigint", "lap": "bigint",
                                             "position": "bigint", "milliseconds": "bigint"}).drop(ORDINAL)


def lap_time_seconds(cells: DataFrame) -> DataFrame:
    """Add ``lap_time_s`` by the lenient rule."""
    return with_lenient_seconds(cells, "time", "lap_time_s")


def lap_time_rows(df: DataFrame) -> DataFrame:
    """Row-level part of the lap-time cleaner (no dedup), usable on streams."""
    return lap_time_seconds(lap_time_cells(df))


def clean_lap_times(df: DataFrame) -> DataFrame:
    """Null missing tokens (no trim), ``lap_time_s`` by the lenient rule, drop exact repeated rows."""
    # Equal rows belong to one entry. Its laps stay together, so later steps by entry need no further shuffle.
    # The seconds follow from the text, so they are read after repeated rows are gone and need no shuffle.
    cells = lap_time_cells(df)
    entry = [c for c in ("raceid", "driverid") if c in cells.columns]
    return lap_time_seconds((cells.repartition(*entry) if entry else cells).distinct())


def clean_qualifying(df: DataFrame) -> DataFrame:
    """Null missing tokens (no trim), ``q1_s``..``q3_s`` by the lenient rule, drop exact repeated rows."""
    out = _typed(_prepare(df, trim=False), {"qualifyid": "bigint", "raceid": "bigint", "driverid": "bigint",
                                            "constructorid": "bigint", "position": "bigint"})
    out = out.withColumns({f"{q}_s": lenient_seconds(F.col(q)) for q in ("q1", "q2", "q3") if q in out.columns})
    return _distinct_keeping_first(out)


def clean_status(df: DataFrame) -> DataFrame:
    """Trim and null text; nothing is dropped."""
    return _typed(_prepare(df), {"statusid": "bigint"})


def clean_seasons(df: DataFrame) -> DataFrame:
    """Trim and null text; nothing is dropped."""
    return _typed(_prepare(df), {"year": "bigint"})


def clean_default(df: DataFrame) -> DataFrame:
    """Any other table: headers normalised, text trimmed, then missing tokens nulled."""
    return _prepare(df)


# Cleaner per lower-cased table name; callers may extend it.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "races": clean_races,
    "drivers": clean_drivers,
    "constructors": clean_constructors,
    "results": clean_results,
    "pit_stops": clean_pit_stops,
    "lap_times": clean_lap_times,
    "qualifying": clean_qualifying,
    "circuits": clean_circuits,
    "status": clean_status,
    "status_codes": clean_status,
    "seasons": clean_seasons,
}


#: Tables whose cleaner has no use for the file order; attaching it costs a join when there are several files.
UNORDERED = ("pit_stops", "lap_times")


def cleaner_for(name: str) -> Callable[[DataFrame], DataFrame]:
    return CLEANERS.get(name.lower(), clean_default)


def clean_table(name: str, df: DataFrame) -> DataFrame:
    return cleaner_for(name)(df)


def _sql_text(expr: str) -> str:
    """SQL (DuckDB dialect) for the trim-then-null rule of one text column."""
    ws = UNICODE_WHITESPACE.replace("'", "''")
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    trimmed = f"trim({expr}, '{ws}')"
    return f"CASE WHEN {trimmed} IN ({tokens}) THEN NULL ELSE {trimmed} END"


# The cleaned status codes restated in SQL over the raw table.
CLEAN_STATUS_SQL = (
    f'SELECT "statusId" AS statusid, {_sql_text("status")} AS status FROM status_codes'
)
# The cleaned season list restated in SQL over the raw table.
CLEAN_SEASONS_SQL = f'SELECT "year" AS year, {_sql_text("url")} AS url FROM seasons'
