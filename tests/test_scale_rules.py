"""Rules that only show on larger, wider or dirtier tables."""

from pyspark.sql import functions as F

from racemart.functions.durations import lenient_seconds, strict_seconds
from racemart.functions.numbers import to_double, to_whole
from racemart.operators.keys import with_dense_key
from racemart.plans.cleaning import clean_lap_times
from racemart.plans.pace import race_trace
from racemart.plans.warehouse import cleaned_tables, write_clean_outputs
from racemart.sources.sinks import read_csv, write_csv


def test_dense_keys_number_a_wide_table_in_order(spark):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("k"), F.lit("x").alias("name"), F.rand(1).alias("r"))
    keyed = with_dense_key(rows, ["k"], "key")
    row = keyed.agg(F.count("*"), F.countDistinct("key"), F.min("key"), F.max("key")).first()
    assert tuple(row) == (200_000, 200_000, 1, 200_000)
    behind = keyed.alias("a").join(keyed.alias("b"), F.col("a.key") == F.col("b.key") - 1).where("a.k >= b.k")
    assert behind.count() == 0


def test_text_with_letters_is_no_number(spark):
    rows = spark.createDataFrame([("12f",), ("1:5d",), ("0x1p3",), ("1e3",), (" 12.0 ",)], "t string")
    t = F.col("t")
    found = [tuple(row) for row in rows.select(to_double(t), to_whole(t), lenient_seconds(t), strict_seconds(t)).collect()]
    assert found == [(None,) * 4] * 3 + [(1000.0, 1000, 1000.0, 1000.0), (12.0, 12, 12.0, 12.0)]


def test_csv_keeps_padding_quotes_and_line_breaks(spark, tmp_path):
    rows = [(" a ", 'say "x"'), ("two\nlines", "a,b"), ("\ttab", "end\\")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t")).collect())) == sorted(rows)


def test_whole_numbers_beyond_every_integer_are_null(spark):
    rows = spark.createDataFrame([("NaN",), ("Infinity",), ("-Infinity",), ("1e300",), ("2.5",), ("7.0",)], "t string")
    assert [row[0] for row in rows.select(to_whole(F.col("t"))).collect()] == [None] * 5 + [7]


def test_lap_times_of_several_files_are_cleaned_without_a_join(spark, tmp_path):
    laps = [(1, 1, lap, 1, "1:30.5", 90500) for lap in range(1, 9)]  # invented
    schema = "raceId bigint, driverId bigint, lap bigint, position bigint, time string, milliseconds bigint"
    spark.createDataFrame(laps, schema).repartition(2).write.parquet(str(tmp_path / "lap_times.parquet"))
    cleaned = cleaned_tables(spark, str(tmp_path), names=["lap_times"])["lap_times"]
    assert cleaned.count() == 8
    assert "Join" not in cleaned._jdf.queryExecution().toString()


def test_unusual_durations_are_read_beside_usual_ones(spark):
    rows = spark.createDataFrame([("1:23.456",), ("23.5",), (" 1 : 2 ",), ("1:02:03.5",), ("1:",), ("1:34,567",), ("1:1e3",), (None,)], "t string")
    found = [tuple(row) for row in rows.select(lenient_seconds(F.col("t")), strict_seconds(F.col("t"))).collect()]
    assert found == [(83.456, 83.456), (23.5, 23.5), (62.0, 62.0), (1.0, None), (None, None), (None, None), (1060.0, 1060.0), (None, None)]


def test_a_race_trace_shuffles_the_laps_once_by_entry_and_once_by_lap(spark):
    laps = spark.range(80).selectExpr("id % 2 AS raceId", "id % 4 AS driverId", "id AS lap", "1L AS position", "'1:30.5' AS time", "90500L AS milliseconds")  # invented
    plan = race_trace(clean_lap_times(laps))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_cleaned_tables_are_saved_compressed_and_read_back(spark, tmp_path):
    rows = [(" a ", 'say "x"'), ("two\nlines", "a,b")]
    path = write_clean_outputs({"notes": spark.createDataFrame(rows, "a string, b string")}, str(tmp_path))["notes"]
    assert sorted(map(tuple, read_csv(spark, path).collect())) == sorted(rows)
    assert {file.suffix for file in (tmp_path / "notes_clean").glob("part-*")} == {".gz"}
