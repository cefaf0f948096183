"""Races lap by lap: pace per entry and per stint between pit stops, and the gaps between drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY = ["raceid", "driverid"]


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per entry and stint with a lap: its laps and median time, and the entry's median and best lap.

    ``laps`` and ``stops`` are the cleaned tables. A stint ends with the lap of a stop; two stops on one lap count
    once, and stops without laps add nothing. Laps without a time count as laps only. Laps and stops of an entry
    are sorted together, so finding a lap's stint needs no join on ranges.
    """
    marks = stops.where("lap IS NOT NULL").select(*ENTRY, "lap").distinct()
    events = laps.select(*ENTRY, "lap", "lap_time_s", F.lit(0).alias("stop")).unionByName(
        marks.withColumns({"lap_time_s": F.lit(None).cast("double"), "stop": F.lit(1)}))
    earlier = Window.partitionBy(*ENTRY).orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*ENTRY)
    placed = events.select(
        *ENTRY, "lap", "lap_time_s", "stop", (F.coalesce(F.sum("stop").over(earlier), F.lit(0)) + 1).alias("stint"),
        F.median("lap_time_s").over(whole).alias("median_lap_s"), F.min("lap_time_s").over(whole).alias("best_lap_s"))
    return placed.where("stop = 0").groupBy(*ENTRY, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"), F.median("lap_time_s").alias("stint_pace_s"),
        F.first("median_lap_s").alias("median_lap_s"), F.first("best_lap_s").alias("best_lap_s"))


def race_trace(laps: DataFrame) -> DataFrame:
    """Every lap with the driver's race time so far, the gap to the leader and the interval to the next car ahead.

    ``laps`` is the cleaned table. Drivers are compared on the same lap by the sum of their milliseconds, so equal
    times share gap and interval. After a lap that has no row a driver's race time is unknown, so all three are null.
    """
    raced = F.col("lap") >= 1
    so_far = Window.partitionBy(*ENTRY).orderBy("lap").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    driven = F.count_if(raced & F.col("milliseconds").isNotNull()).over(so_far)
    timed = laps.select(
        *ENTRY, "lap", "position",
        F.when(raced & (driven == F.col("lap")), F.sum(F.when(raced, F.col("milliseconds"))).over(so_far)).alias("race_time_ms"))
    same_lap = Window.partitionBy("raceid", "lap")
    ahead = same_lap.orderBy("race_time_ms").rangeBetween(Window.unboundedPreceding, -1)
    time = F.col("race_time_ms")
    return timed.select(
        "*", (time - F.min(time).over(same_lap)).alias("gap_ms"), (time - F.max(time).over(ahead)).alias("interval_ms"))
