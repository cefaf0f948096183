"""Analytical views over the published warehouse tables.

Every view is a lazy DataFrame over the table DataFrames passed in (``Warehouse.tables()``),
so Catalyst prunes columns down to the Parquet scans and picks the join strategy. Pit stops
are always aggregated to one row per (race, driver) before they are joined to entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY = ["race_key", "driver_key"]


def flag_count(flag: Column) -> Column:
    """Count of true flags; NULL when every flag of the group is NULL (SQL ``SUM`` of 0/1)."""
    return F.sum(flag.cast("int")).cast("bigint")


def rounded_mean(c: Column, places: int, sum_type: str = "decimal(28,4)") -> Column:
    """Mean of an exact column rounded half away from zero, computed as exact sum / count."""
    return F.round(F.try_divide(F.sum(c.cast(sum_type)), F.count(c).cast("decimal(20,0)")), places)


def pit_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Stop count, mean, total, shortest and longest stop per race and driver key."""
    d = F.col("pit_duration_s")
    return t["fact_pit_stops"].groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.avg(d).cast("double").alias("avg_duration_s"),
        F.sum(d).cast("decimal(18,4)").alias("total_pit_time_s"),
        F.min(d).alias("min_stop_s"),
        F.max(d).alias("max_stop_s"),
    )


def _results_with_dims(t: dict[str, DataFrame], circuit: bool = True, status: bool = True, date: bool = True) -> DataFrame:
    f = t["fact_race_results"]
    race = t["dim_race"].select("race_key", "year", "round", "race_name", F.col("circuit_key").alias("_circuit_key"))
    out = f.join(race, "race_key")
    if date:
        out = out.join(t["dim_date"].select("date_key", F.col("full_date").alias("race_date")), "date_key")
    if circuit:
        c = t["dim_circuit"].select(F.col("circuit_key").alias("_circuit_key"), "circuit_name",
                                    F.col("country").alias("circuit_country"))
        out = out.join(c, "_circuit_key")
    d = t["dim_driver"].select("driver_key", F.col("full_name").alias("driver_name"),
                               F.col("nationality").alias("driver_nationality"))
    k = t["dim_constructor"].select("constructor_key", "constructor_name",
                                    F.col("nationality").alias("constructor_nationality"))
    out = out.join(d, "driver_key").join(k, "constructor_key")
    if status:
        out = out.join(t["dim_status"].select("status_key", "status", "status_group"), "status_key")
    return out


RACE_ANALYSIS_COLUMNS = [
    "result_id", "race_key", "year", "round", "race_name", "race_date", "circuit_name", "circuit_country",
    "driver_key", "driver_name", "driver_nationality", "constructor_name", "constructor_nationality", "status",
    "status_group", "grid_position", "finish_position", "position_order", "points", "laps_completed",
    "race_time_ms", "fastest_lap_time_s", "fastest_lap_speed", "is_podium", "is_winner", "is_points_finish",
    "finished_race", "quali_position", "best_quali_time_s", "total_pit_stops", "avg_pit_duration_s",
]
PIT_EXTRA_COLUMNS = ["total_stops", "total_pit_time_s", "min_stop_s", "max_stop_s"]


def _entries_with_pits(t: dict[str, DataFrame], pits: DataFrame) -> DataFrame:
    quali = t["fact_qualifying"].select(*ENTRY, "quali_position", "best_quali_time_s")
    base = _results_with_dims(t).join(quali, ENTRY, "left")
    p = pits.select(
        *ENTRY,
        F.col("total_stops").alias("total_pit_stops"),
        F.col("avg_duration_s").alias("avg_pit_duration_s"),
        *PIT_EXTRA_COLUMNS,
    )
    return base.join(p, ENTRY, "left")


def race_analysis(t: dict[str, DataFrame]) -> DataFrame:
    """Every entry with race, date, circuit, driver, team, status, optional qualifying and stop totals."""
    return _entries_with_pits(t, pit_summary(t)).select(*RACE_ANALYSIS_COLUMNS)


def enriched_results(t: dict[str, DataFrame]) -> DataFrame:
    """The main view plus per-entry stop statistics: the shared input of the reports.

    The stop summary is computed once and joined once; it supplies both the view's
    ``total_pit_stops``/``avg_pit_duration_s`` and the extra statistics.
    """
    return _entries_with_pits(t, pit_summary(t)).select(*RACE_ANALYSIS_COLUMNS, *PIT_EXTRA_COLUMNS)


def driver_season(t: dict[str, DataFrame]) -> DataFrame:
    """Season totals per driver name, nationality and team name."""
    e = _results_with_dims(t, circuit=False, status=False, date=False)
    return e.groupBy("year", "driver_name", "driver_nationality", "constructor_name").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("points").cast("decimal(15,2)").alias("total_points"),
        flag_count(F.col("is_winner")).alias("wins"),
        flag_count(F.col("is_podium")).alias("podiums"),
        rounded_mean(F.col("grid_position"), 2, "decimal(20,0)").cast("decimal(10,2)").alias("avg_grid"),
        rounded_mean(F.col("finish_position"), 2, "decimal(20,0)").cast("decimal(10,2)").alias("avg_finish"),
        F.min("finish_position").alias("best_result"),
    )


def constructor_season(t: dict[str, DataFrame]) -> DataFrame:
    """Season totals per team name and nationality."""
    f = t["fact_race_results"].join(t["dim_race"].select("race_key", "year"), "race_key")
    k = t["dim_constructor"].select("constructor_key", "constructor_name",
                                    F.col("nationality").alias("constructor_nationality"))
    return f.join(k, "constructor_key").groupBy("year", "constructor_name", "constructor_nationality").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("points").cast("decimal(15,2)").alias("total_points"),
        flag_count(F.col("is_winner")).alias("wins"),
        flag_count(F.col("is_podium")).alias("podiums"),
        F.count_distinct("driver_key").alias("drivers_used"),
    )


def qualifying_vs_race(t: dict[str, DataFrame]) -> DataFrame:
    """Each qualified entry beside its race result, with grid penalty and places gained."""
    q = t["fact_qualifying"].where(F.col("quali_position").isNotNull()).select(
        *ENTRY, "quali_position", "best_quali_time_s")
    e = _results_with_dims(t, circuit=False, status=False, date=False)
    j = q.join(e, ENTRY)
    return j.select(
        "year", "race_name", "driver_name", "constructor_name", "quali_position", "grid_position",
        "finish_position",
        (F.col("grid_position").cast("int") - F.col("quali_position").cast("int")).alias("grid_penalty"),
        (F.col("grid_position").cast("int") - F.col("finish_position").cast("int")).alias("positions_gained"),
        "is_podium", "best_quali_time_s",
    )


def pitstop_strategy(t: dict[str, DataFrame]) -> DataFrame:
    """Stop count, mean, total and fastest stop per race, circuit, driver, team and result."""
    p = t["fact_pit_stops"].select(*ENTRY, "pit_duration_s")
    e = _results_with_dims(t, circuit=True, status=False, date=False)
    keys = ["year", "race_name", "circuit_name", "driver_name", "constructor_name", "finish_position", "is_podium"]
    d = F.col("pit_duration_s")
    return p.join(e, ENTRY).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_stops"),
        rounded_mean(d, 3).cast("decimal(12,3)").alias("avg_stop_s"),
        F.round(F.sum(d), 3).cast("decimal(18,3)").alias("total_pit_time_s"),
        F.min(d).alias("fastest_stop_s"),
    )


def quali_results(t: dict[str, DataFrame]) -> DataFrame:
    """Entries with both a qualifying and a finishing position."""
    q = t["fact_qualifying"].select(*ENTRY, "quali_position", "best_quali_time_s")
    f = t["fact_race_results"].select(*ENTRY, "finish_position", "grid_position", "is_podium", "points")
    r = t["dim_race"].select("race_key", "year")
    return (
        q.join(f, ENTRY).join(r, "race_key")
        .where(F.col("quali_position").isNotNull() & F.col("finish_position").isNotNull())
        .select(*ENTRY, "quali_position", "best_quali_time_s", "finish_position", "grid_position", "is_podium",
                "points", "year")
    )


def ranking_dataset(t: dict[str, DataFrame], from_year: int = 1994) -> DataFrame:
    """Entries from ``from_year`` with grid and finish, with optional qualifying position."""
    f = t["fact_race_results"]
    r = t["dim_race"].where(F.col("year") >= from_year).select("race_key", "race_id", "year", "round", "race_name")
    d = t["dim_driver"].select("driver_key", F.col("full_name").alias("driver_name"))
    k = t["dim_constructor"].select("constructor_key", "constructor_name")
    q = t["fact_qualifying"].select(*ENTRY, "quali_position")
    e = (
        f.where(F.col("grid_position").isNotNull() & F.col("finish_position").isNotNull())
        .join(r, "race_key").join(d, "driver_key").join(k, "constructor_key")
        .join(q, ENTRY, "left")
    )
    return e.select("race_id", "year", "round", "race_name", "driver_name", "constructor_name", "quali_position",
                    "grid_position", "finish_position", "position_order", "is_podium", "points")
