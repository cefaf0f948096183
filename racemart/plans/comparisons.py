"""Drivers in equal cars, and the figures behind a dashboard's season, driver and team filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.plans.views import ENTRY

FILTERS = ["year", "driver_key", "constructor_key"]
_POINTS = "SUM(COALESCE(points, 0BD))"


def teammate_duels(t: dict[str, DataFrame]) -> DataFrame:
    """Per season, team and pair of drivers: races together, who was ahead in race and qualifying, and their points.

    A driver with several entries for a team in one race counts with the best place and all points. Equal or missing
    places count for neither. Drivers meet by race and team, so pairs grow with the cars of a team, not with the table.
    """
    car = ["race_key", "constructor_key", "driver_key"]
    finishes = t["fact_race_results"].groupBy(*car).agg(F.min("finish_position").alias("finish"), F.expr(_POINTS).alias("points"))
    places = t["fact_qualifying"].groupBy(*car).agg(F.min("quali_position").alias("quali"))
    drivers = finishes.join(places, car, "left")
    side = lambda name: drivers.select("race_key", "constructor_key", *[F.col(c).alias(f"{c}_{name}") for c in ("driver_key", "finish", "quali", "points")])
    pairs = side("a").join(side("b"), ["race_key", "constructor_key"]).where("driver_key_a < driver_key_b")
    named = pairs.withColumnsRenamed({"driver_key_a": "driver_a", "driver_key_b": "driver_b"})
    wins = {f"{kind}_{who}": F.count_if(F.col(f"{column}_{who}") < F.col(f"{column}_{other}"))
            for kind, column in (("race", "finish"), ("quali", "quali")) for who, other in ("ab", "ba")}
    return named.join(t["dim_race"].select("race_key", "year"), "race_key").groupBy("year", "constructor_key", "driver_a", "driver_b").agg(
        F.count("*").alias("races"), *[count.alias(name) for name, count in wins.items()],
        *[F.sum(name).cast("decimal(15,2)").alias(name) for name in ("points_a", "points_b")])


def dashboard_figures(t: dict[str, DataFrame]) -> DataFrame:
    """Results and pit stops for every choice of season, driver and team; a null filter is left open.

    Entries are summed up per race and driver within each choice first, so that a stop counts once, also where a
    driver raced for two teams. Nothing is rounded; a mean or minimum of nothing is null.
    """
    d = F.col("pit_duration_s")
    stops = t["fact_pit_stops"].groupBy(*ENTRY).agg(
        F.count("*").alias("stops"), F.count(d).alias("timed"), F.sum(d).alias("stopped_s"), F.min(d).alias("fastest_stop_s"))
    years = t["dim_race"].select("race_key", "year")
    entries = t["fact_race_results"].join(years, "race_key").withColumn("entered", F.col("driver_key"))
    choices = [["race_key", "entered", *chosen] for n in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, n)]
    raced = entries.groupingSets(choices, "race_key", "entered", *FILTERS).agg(
        F.count("*").alias("entries"), F.count_if("is_winner").alias("wins"), F.count_if("is_podium").alias("podiums"),
        F.expr(_POINTS).alias("total_points"), F.min("finish_position").alias("best_result"))
    with_stops = raced.join(stops.withColumnRenamed("driver_key", "entered"), ["race_key", "entered"], "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return with_stops.groupBy(*FILTERS).agg(
        F.count_distinct("race_key").alias("races"), total("entries"), total("wins"), total("podiums"),
        F.sum("total_points").cast("decimal(15,2)").alias("total_points"), F.min("best_result").alias("best_result"), total("stops"),
        F.try_divide(F.sum("stopped_s").cast("double"), F.sum("timed")).alias("avg_stop_s"), F.min("fastest_stop_s").alias("fastest_stop_s"))
