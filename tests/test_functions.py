"""Golden cases for the column rules."""

import datetime as dt

from pyspark.sql import functions as F

from racemart.functions.dates import iso_date, day_first_text, time_of_day
from racemart.functions.durations import lenient_seconds, strict_seconds, with_lenient_seconds
from racemart.functions.rules import best_time, grid_band, keyword_classify, outcome_flags
from racemart.functions.text import full_name, normalize_header, unicode_trim


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_seconds_of_a_column_split_each_text_once(spark):
    texts = ["1:23.456", "23.5", "1:02:03.5", "1:", ":5", "", ":", "abc", " 1:15.623 ", "1:34,567", "NaN", "1:inf", "1e999", "5d", "0x1p3", None]
    table = with_lenient_seconds(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "s")
    assert table.columns == ["t", "s"]
    assert table.where(~table["s"].eqNullSafe(lenient_seconds(F.col("t")))).count() == 0
    assert table._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_duration_rules(spark):
    rows = [("1:23.456",), ("23.5",), ("1:02:03.5",), ("1:",), ("abc",), (" 1:15.623",), ("1:34,567",), (None,)]
    lenient = values(spark, rows, "t string", lenient_seconds(F.col("t")))
    strict = values(spark, rows, "t string", strict_seconds(F.col("t")))
    assert [None if v is None else round(v, 6) for v in lenient] == [83.456, 23.5, 1.0, None, None, 75.623, None, None]
    assert [None if v is None else round(v, 6) for v in strict] == [83.456, 23.5, None, None, None, 75.623, None, None]


def test_dates_and_times(spark):
    d = values(spark, [("1950-05-13",), ("1950-02-31",), (" 2003-02-30",), (None,)], "d string",
               day_first_text(iso_date(F.col("d"))))
    assert d == ["13/05/1950", None, None, None]
    t = values(spark, [("7:05:03",), ("25:61:00",), ("\xa010:08:16  ",)], "t string", time_of_day(F.col("t")))
    assert t == ["07:05:03", None, "10:08:16"]


def test_text_rules(spark):
    assert normalize_header(" Lap Time (ms) ") == "lap_time_ms"
    assert normalize_header("raceId") == "raceid"
    trimmed = values(spark, [("\t Gearbox \xa0",), ("x",)], "s string", unicode_trim(F.col("s")))
    assert trimmed == ["Gearbox", "x"]
    names = values(spark, [(None, "Smith"), (None, None), ("Ann", "Lee")], "f string, s string",
                   full_name(F.col("f"), F.col("s")))
    assert names == ["Smith", "", "Ann Lee"]


def test_status_groups(spark):
    rows = [("Finished",), ("+1 Lap",), ("Collision damage",), ("ENGINE fire",), ("Brake duct",), ("Engine accident",)]
    groups = values(spark, rows, "s string", keyword_classify(F.col("s")))
    assert groups == ["Finished", "Other", "Accident", "Mechanical", "Other", "Accident"]


def test_flags_best_time_and_bands(spark):
    df = spark.createDataFrame([(1, 25.0), (4, 0.5), (None, 0.0)], "f int, p double")
    flags = df.select(*[c.alias(k) for k, c in outcome_flags(F.col("f"), F.col("p")).items()]).collect()
    assert [tuple(r) for r in flags] == [(True, True, True, True), (False, False, True, True), (None, None, False, False)]
    q = spark.createDataFrame([(80.1, 79.5, None), (None, None, None)], "a double, b double, c double").select(
        *[F.col(c).cast("decimal(10,4)").alias(c) for c in "abc"])
    best = [float(r[0]) for r in q.select(best_time(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert best == [79.5, 9999.0]
    bands = values(spark, [(g,) for g in (0, 1, 3, 4, 20, 30, 31)], "g int", grid_band(F.col("g")))
    assert bands == [None, "P1", "P2-3", "P4-5", "P11-20", "P21+", None]


def test_dates_table_sizes(spark):
    from racemart.plans.warehouse import dim_date_rows

    days = dim_date_rows(spark)
    assert days.count() == 27394
    assert days.where("is_weekend").count() == 7827
    first = days.orderBy("date_key").first()
    assert first["full_date"] == dt.date(1950, 1, 1) and first["date_key"] == 1
