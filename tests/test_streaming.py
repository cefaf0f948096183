"""Rows that arrive in batches."""

from racemart.streaming.jobs import stream_clean_lap_times

SCHEMA = "raceId bigint, driverId bigint, lap bigint, position bigint, time string, milliseconds bigint"


def test_lap_times_are_written_once_even_without_their_checkpoint(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Invented laps: one is repeated in a batch, one across batches, and one without a time in both ways.
    first = [(1, 1, 1, 1, "1:30.5", 90500), (1, 1, 1, 1, "1:30.5", 90500), (1, 2, 1, None, r"\N", None), (1, 2, 1, None, r"\N", None)]
    second = [(1, 2, 1, None, r"\N", None), (1, 1, 1, 1, "1:30.5", 90500), (1, 1, 2, 1, "1:29", 89000)]
    wanted = {(1, 1, 1, 1, "1:30.5", 90500, 90.5), (1, 2, 1, None, None, None, None), (1, 1, 2, 1, "1:29", 89000, 89.0)}
    for checkpoint, rows in (("a", first), ("a", second), ("b", [])):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        schema = spark.read.parquet(landing).schema
        stream_clean_lap_times(spark, landing, schema, out, str(tmp_path / checkpoint), max_files=1).awaitTermination()
    found = [tuple(row) for row in spark.read.parquet(out).collect()]
    assert len(found) == 3 and set(found) == wanted
