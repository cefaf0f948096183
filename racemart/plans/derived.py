"""Tables derived from the whole racing history: driver form, championship progress and circuit profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.keys import with_dense_key
from racemart.plans.views import ENTRY, pit_summary

PREVIOUS = 5


def driver_form(t: dict[str, DataFrame], previous: int = PREVIOUS) -> DataFrame:
    """Per race and driver: how many of the driver's ``previous`` races before it there were, and the share with a podium.

    The rate is null for a driver's first race. All races are numbered by driver and date over many tasks, and
    each then reports to the next five numbers, so a driver with very many races isn't sorted in one task.
    """
    races = t["dim_race"].select("race_key", "race_id", "date_key").join(
        t["dim_date"].select("date_key", F.col("full_date").alias("race_date")), "date_key")
    entered = t["fact_race_results"].groupBy(*ENTRY).agg(F.max(F.coalesce("is_podium", F.lit(False))).cast("int").alias("podium"))
    numbered = with_dense_key(entered.join(races, "race_key"), ["driver_key", "race_date", "race_id"], "place")
    own = F.struct("race_key", "race_date").alias("own")
    ahead = numbered.select(
        "driver_key", F.explode(F.sequence(F.col("place"), F.col("place") + previous)).alias("at"), "place", "podium", own)
    before = F.col("at") > F.col("place")
    counted = ahead.groupBy("driver_key", "at").agg(
        F.max(F.when(~before, F.col("own"))).alias("own"), F.count_if(before).alias("previous_races"),
        (F.sum(F.when(before, F.col("podium"))) / F.count_if(before)).alias("podium_rate"))
    return counted.where(F.col("own").isNotNull()).select(
        "own.race_key", "driver_key", "own.race_date", "previous_races", F.when(F.col("previous_races") > 0, F.col("podium_rate")).alias("podium_rate"))


def championship_progress(t: dict[str, DataFrame]) -> DataFrame:
    """Points of every driver per round and so far in the season, with the place that they had at its end.

    Races of one year and round count as one round, null points as zero. Drivers with equal points share a rank,
    which comes from the counts of distinct totals, so a season's drivers needn't meet in one task.
    """
    rounds = t["fact_race_results"].join(t["dim_race"].select("race_key", "year", "round"), "race_key").groupBy(
        "year", "round", "driver_key").agg(F.sum(F.coalesce("points", F.lit(0).cast("decimal(5,2)"))).cast("decimal(15,2)").alias("round_points"))
    totals = rounds.groupBy("year", "driver_key").agg(F.sum("round_points").cast("decimal(15,2)").alias("season_points"))
    better = Window.partitionBy("year").orderBy(F.desc("season_points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy("year", "season_points").count().select(
        "year", "season_points", (F.coalesce(F.sum("count").over(better), F.lit(0)) + 1).alias("final_rank"))
    so_far = Window.partitionBy("year", "driver_key").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = totals.join(ranks, ["year", "season_points"]).select("year", "driver_key", "final_rank")
    running = rounds.withColumn("total_points", F.sum("round_points").over(so_far).cast("decimal(15,2)"))
    names = t["dim_driver"].select("driver_key", F.col("full_name").alias("driver_name"))
    return running.join(final, ["year", "driver_key"]).join(names, "driver_key").select(
        "year", "round", "driver_key", "driver_name", "round_points", "total_points", "final_rank")


def _pct(condition: Column) -> Column:
    return 100 * F.avg(condition.cast("double"))


def circuit_profile(t: dict[str, DataFrame]) -> DataFrame:
    """Per circuit: wins from pole, places gained, retirements by cause, and stops of the entries that stopped.

    A figure with nothing to average is null. Circuits are told apart by id, not by name.
    """
    races = t["dim_race"].select("race_key", "circuit_key").join(t["dim_circuit"].select("circuit_key", "circuit_id", "circuit_name"), "circuit_key")
    entries = (
        t["fact_race_results"].select(*ENTRY, "status_key", "grid_position", "finish_position", "is_winner")
        .join(races, "race_key").join(t["dim_status"].select("status_key", "status_group"), "status_key")
        .join(pit_summary(t).select(*ENTRY, "total_stops"), ENTRY, "left")
    )
    from_pole = F.when(F.col("is_winner"), F.coalesce(F.col("grid_position") == 1, F.lit(False)))
    return entries.groupBy("circuit_id", "circuit_name").agg(
        F.count_distinct("race_key").alias("races"), F.count("*").alias("entries"), _pct(from_pole).alias("pole_win_pct"),
        F.avg(F.col("grid_position").cast("int") - F.col("finish_position")).alias("mean_places_gained"),
        _pct(F.col("status_group") == "Accident").alias("accident_pct"), _pct(F.col("status_group") == "Mechanical").alias("mechanical_pct"),
        F.avg("total_stops").alias("mean_stops"))
