"""The published warehouse in the session's catalog: tables and permanent SQL views under one namespace.

The tables are external, so registering or dropping names never touches their files. The views are stored as
SQL and read the tables anew each time, so they show rows that are appended later.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from racemart.plans.warehouse import NAMESPACE, Warehouse
from racemart.schemas import WAREHOUSE_TABLES

#: Results with race, driver and team, shared by three views.
_ENTRIES = """
  FROM {ns}.fact_race_results f
  JOIN {ns}.dim_race r ON f.race_key = r.race_key
  JOIN {ns}.dim_driver d ON f.driver_key = d.driver_key
  JOIN {ns}.dim_constructor k ON f.constructor_key = k.constructor_key"""
#: Sum of 0/1 flags, null where a group has only null flags; a mean of whole numbers, rounded half up.
_FLAGS = "CAST(SUM(CAST({0} AS INT)) AS BIGINT)"
_MEAN = "CAST(ROUND(TRY_DIVIDE(SUM(CAST({0} AS DECIMAL(20,0))), CAST(COUNT({0}) AS DECIMAL(20,0))), 2) AS DECIMAL(10,2))"

VIEWS = {
    "vw_race_analysis": """
SELECT f.result_id, f.race_key, r.year, r.round, r.race_name, t.full_date AS race_date, c.circuit_name, c.country AS circuit_country,
       f.driver_key, d.full_name AS driver_name, d.nationality AS driver_nationality, k.constructor_name,
       k.nationality AS constructor_nationality, s.status, s.status_group, f.grid_position, f.finish_position, f.position_order,
       f.points, f.laps_completed, f.race_time_ms, f.fastest_lap_time_s, f.fastest_lap_speed, f.is_podium, f.is_winner,
       f.is_points_finish, f.finished_race, q.quali_position, q.best_quali_time_s, p.total_pit_stops, p.avg_pit_duration_s""" + _ENTRIES + """
  JOIN {ns}.dim_date t ON f.date_key = t.date_key
  JOIN {ns}.dim_circuit c ON r.circuit_key = c.circuit_key
  JOIN {ns}.dim_status s ON f.status_key = s.status_key
  LEFT JOIN {ns}.fact_qualifying q ON f.race_key = q.race_key AND f.driver_key = q.driver_key
  LEFT JOIN (SELECT race_key, driver_key, COUNT(*) AS total_pit_stops, CAST(AVG(pit_duration_s) AS DOUBLE) AS avg_pit_duration_s
               FROM {ns}.fact_pit_stops GROUP BY race_key, driver_key) p
    ON f.race_key = p.race_key AND f.driver_key = p.driver_key""",
    "vw_driver_season": f"""
SELECT r.year, d.full_name AS driver_name, d.nationality AS driver_nationality, k.constructor_name, COUNT(*) AS races,
       CAST(SUM(f.points) AS DECIMAL(15,2)) AS total_points, {_FLAGS.format("f.is_winner")} AS wins, {_FLAGS.format("f.is_podium")} AS podiums,
       {_MEAN.format("f.grid_position")} AS avg_grid, {_MEAN.format("f.finish_position")} AS avg_finish, MIN(f.finish_position) AS best_result"""
    + _ENTRIES + """
 GROUP BY r.year, d.full_name, d.nationality, k.constructor_name""",
    "vw_constructor_season": f"""
SELECT r.year, k.constructor_name, k.nationality AS constructor_nationality, COUNT(*) AS entries,
       CAST(SUM(f.points) AS DECIMAL(15,2)) AS total_points, {_FLAGS.format("f.is_winner")} AS wins, {_FLAGS.format("f.is_podium")} AS podiums,
       COUNT(DISTINCT f.driver_key) AS drivers_used
  FROM {{ns}}.fact_race_results f
  JOIN {{ns}}.dim_race r ON f.race_key = r.race_key
  JOIN {{ns}}.dim_constructor k ON f.constructor_key = k.constructor_key
 GROUP BY r.year, k.constructor_name, k.nationality""",
    "vw_qualifying_vs_race": """
SELECT r.year, r.race_name, d.full_name AS driver_name, k.constructor_name, q.quali_position, f.grid_position, f.finish_position,
       CAST(f.grid_position AS INT) - CAST(q.quali_position AS INT) AS grid_penalty,
       CAST(f.grid_position AS INT) - CAST(f.finish_position AS INT) AS positions_gained, f.is_podium, q.best_quali_time_s""" + _ENTRIES + """
  JOIN {ns}.fact_qualifying q ON f.race_key = q.race_key AND f.driver_key = q.driver_key
 WHERE q.quali_position IS NOT NULL""",
    "vw_pitstop_strategy": """
SELECT r.year, r.race_name, c.circuit_name, d.full_name AS driver_name, k.constructor_name, f.finish_position, f.is_podium,
       COUNT(*) AS total_stops,
       CAST(ROUND(TRY_DIVIDE(SUM(CAST(p.pit_duration_s AS DECIMAL(28,4))), CAST(COUNT(p.pit_duration_s) AS DECIMAL(20,0))), 3) AS DECIMAL(12,3)) AS avg_stop_s,
       CAST(ROUND(SUM(p.pit_duration_s), 3) AS DECIMAL(18,3)) AS total_pit_time_s, MIN(p.pit_duration_s) AS fastest_stop_s""" + _ENTRIES + """
  JOIN {ns}.dim_circuit c ON r.circuit_key = c.circuit_key
  JOIN {ns}.fact_pit_stops p ON f.race_key = p.race_key AND f.driver_key = p.driver_key
 GROUP BY r.year, r.race_name, c.circuit_name, d.full_name, k.constructor_name, f.finish_position, f.is_podium""",
}


def _location(spark: SparkSession, name: str) -> str | None:
    """The folder of a registered table, or None if the catalog doesn't know the name."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _plain(path: str) -> str:
    return re.sub(r"^file:/+", "/", path)


def register(wh: Warehouse) -> None:
    """Make the nine tables and five views of a published build readable by name; names of another build move to it."""
    spark, namespace = wh.spark, wh.namespace
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for spec in WAREHOUSE_TABLES:
        name, path = f"{namespace}.{spec.name}", wh.table_path(spec.name)
        if _plain(_location(spark, name) or "") != _plain(path):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=path, source=wh.fmt)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query.format(ns=namespace)}")
    wh.refresh()


def object_counts(spark: SparkSession, namespace: str = NAMESPACE) -> DataFrame:
    """The row count that SQL returns for every table and view of the namespace."""
    kinds = {spec.name: "table" for spec in WAREHOUSE_TABLES} | dict.fromkeys(VIEWS, "view")
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS object_name, '{kind}' AS object_type, COUNT(*) AS row_count FROM {namespace}.{name}" for name, kind in kinds.items()))
