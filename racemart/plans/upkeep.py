"""Saved derived tables, brought up to date after new races by recomputing only the parts that changed.

Each table is saved in parts: by season, circuit, or a share of the drivers. Every append to the warehouse leaves
a log of its rows. An update finds the parts that logged rows touch, computes them from the warehouse as it is now
and replaces them. A log counts as applied to a table only after that, so an update that stopped anywhere
repeats the parts in question, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.plans import derived, reports, views
from racemart.plans.warehouse import Warehouse, append_batch, run_together
from racemart.sources.files import entries

Tables = dict[str, DataFrame]
PART = "_part"
#: How a table is cut into parts (SQL), and the warehouse table to filter when only some parts are computed.
SEASON = ("CAST(year AS INT)", "dim_race")
CIRCUIT = ("CAST(circuit_id AS INT)", "dim_circuit")
DRIVERS = ("CAST(pmod(xxhash64(driver_key), 64) AS INT)", "fact_race_results")


@dataclass(frozen=True)
class DerivedTable:
    build: Callable[[Tables], DataFrame]
    parts: tuple[str, str]
    races: str
    """How its races are counted (SQL)."""


DERIVED = {
    "enriched_results": DerivedTable(views.enriched_results, SEASON, "COUNT(DISTINCT race_key)"),
    "spearman_by_race": DerivedTable(lambda t: reports.spearman_by_race(views.ranking_dataset(t)), SEASON, "COUNT(DISTINCT race_id)"),
    "driver_form": DerivedTable(derived.driver_form, DRIVERS, "COUNT(DISTINCT race_key)"),
    "championship_progress": DerivedTable(derived.championship_progress, SEASON, "COUNT(DISTINCT year, round)"),
    "circuit_profile": DerivedTable(derived.circuit_profile, CIRCUIT, "COALESCE(SUM(races), 0)"),
}


def _path(wh: Warehouse, name: str) -> str:
    return f"{wh.path}/_saved/{name}"


def _logs(wh: Warehouse) -> set[str]:
    return {name for name, _ in entries(wh.spark, f"{wh.path}/_appended")}


def _applied(wh: Warehouse, name: str) -> set[str]:
    marker = f"{_path(wh, name)}-applied"
    return {row[0] for row in wh.spark.read.text(marker).collect()} if entries(wh.spark, marker) else set()


def _replace(wh: Warehouse, name: str, parts: list[int] | None, logs: set[str]) -> None:
    """Compute some parts, or all, and put them in place of the saved ones; then mark the logs as applied."""
    table, tables = DERIVED[name], wh.tables()
    expression, source = table.parts
    if parts is not None:
        tables[source] = tables[source].where(F.expr(expression).isin(parts))
    if parts is None or parts:
        # Rebalancing gives a part few files, yet splits one that is too large for a task.
        table.build(tables).withColumn(PART, F.expr(expression)).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).option(
            "partitionOverwriteMode", "static" if parts is None else "dynamic").format(wh.fmt).save(_path(wh, name))
    wh.spark.createDataFrame([(log,) for log in sorted(logs)], "log string").coalesce(1).write.mode("overwrite").text(f"{_path(wh, name)}-applied")


def _touched(wh: Warehouse, name: str, logs: set[str]) -> list[int]:
    """Parts of a table with rows in any of the logs: seasons, circuits or shares of drivers, so never many."""
    paths = [(fact, path) for log in logs for fact, path in entries(wh.spark, f"{wh.path}/_appended/{log}") if fact.startswith("fact_")]
    rows = [wh.spark.read.schema(wh.table(fact).schema).format(wh.fmt).load(path).select("race_key", "driver_key") for fact, path in paths]
    if not rows:
        return []
    races = wh.table("dim_race").select("race_key", "year", "circuit_key").join(wh.table("dim_circuit").select("circuit_key", "circuit_id"), "circuit_key", "left")
    located = reduce(DataFrame.union, rows).distinct().join(races, "race_key")
    part = F.expr(DERIVED[name].parts[0])
    return [row[0] for row in located.select(part.alias("part")).where("part IS NOT NULL").distinct().collect()]


def save_derived(wh: Warehouse, names: Iterable[str] = tuple(DERIVED)) -> None:
    """Compute and save derived tables in full."""
    logs = _logs(wh)
    run_together({name: (lambda n=name: _replace(wh, n, None, logs)) for name in names})


def refresh_derived(wh: Warehouse, names: Iterable[str] = tuple(DERIVED)) -> None:
    """Bring saved tables up to date with every append since; tables that were never saved are computed in full."""
    logs = _logs(wh)

    def refresh(name: str) -> None:
        new = logs - _applied(wh, name)
        if not entries(wh.spark, _path(wh, name)):
            _replace(wh, name, None, logs)
        elif new:
            _replace(wh, name, _touched(wh, name, new), logs)

    run_together({name: (lambda n=name: refresh(n)) for name in names})


def saved_table(wh: Warehouse, name: str) -> DataFrame:
    return wh.spark.read.format(wh.fmt).load(_path(wh, name)).drop(PART)


def derived_counts(wh: Warehouse) -> dict[str, tuple[int, int]]:
    """Rows and races of each saved table."""
    parts = [saved_table(wh, name).agg(F.lit(name).alias("name"), F.count("*").alias("n"), F.expr(table.races).alias("races"))
             for name, table in DERIVED.items()]
    return {row["name"]: (row["n"], row["races"]) for row in reduce(DataFrame.union, parts).collect()}


def race_weekend_update(wh: Warehouse, cleaned: Tables) -> DataFrame:
    """Append cleaned races, results, qualifying and stops, and update all derived tables; report what they gained.

    A second run with the same rows, or one after a stop, leaves every table as one full run does.
    """
    before = derived_counts(wh)
    append_batch(wh, cleaned)
    refresh_derived(wh)
    after = derived_counts(wh)
    return wh.spark.createDataFrame(
        [(name, *before[name], *after[name]) for name in DERIVED],
        "table_name string, rows_before bigint, races_before bigint, rows_after bigint, races_after bigint")
