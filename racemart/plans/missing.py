"""Why race results never reach the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.operators.constraints import BROKEN, check_rows
from racemart.plans.views import race_analysis
from racemart.plans.warehouse import result_candidates
from racemart.schemas import FACT_RACE_RESULTS
from racemart.sources.raw import ORDINAL
from racemart.sources.saved import saved

#: Raw table that a result refers to, the id by which it does, and the dimension's table and id.
PARENTS = [
    ("races", "raceid", "dim_race", "race_id"), ("drivers", "driverid", "dim_driver", "driver_id"),
    ("constructors", "constructorid", "dim_constructor", "constructor_id"), ("status_codes", "statusid", "dim_status", "status_id"),
]


def _fault(table: str, row: str, cause: str | Column, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(table).alias("table_name"), F.col(row).cast("long").alias("id"), (F.lit(cause) if isinstance(cause, str) else cause).alias("cause")))


def _absent(raw: str) -> Column:
    """``unknown`` if the raw file has no such row, ``rejected`` if it has one that was not loaded."""
    return F.when(F.col(raw).isNull(), "unknown").otherwise("rejected")


def missing_results(cleaned: dict[str, DataFrame], t: dict[str, DataFrame]) -> DataFrame:
    """One row per result outside the race analysis and file at fault: ``result_id``, ``table_name``, ``id`` and ``cause``.

    ``cleaned`` holds the cleaned raw tables, ``t`` the warehouse tables. Causes are ``unknown`` and ``rejected`` rows
    that the result needs, ``no_date`` for a race outside the calendar, and ``bad_value`` for a value of the result
    itself that its column can't hold. Repeated rows count once. Results without an id are passed over.
    """
    loaded = race_analysis(t).select(F.col("result_id").alias("resultid"))
    missing = saved(cleaned["results"].where("resultid IS NOT NULL").join(loaded, "resultid", "left_anti"))

    found, faults = missing, []
    for table, own, dimension, key in PARENTS:
        raw = cleaned[table].select(own, F.lit(True).alias(f"_{table}")).distinct()
        rows = t[dimension].select(F.col(key).alias(own), F.lit(True).alias(f"_{dimension}"))
        found = found.join(raw, own, "left").join(rows, own, "left")
        faults.append(_fault(table, own, _absent(f"_{table}"), F.col(f"_{dimension}").isNull()))
    # The circuit of a race is that of its first row, as when races are loaded.
    circuits = cleaned["circuits"].select("circuitid", F.lit(True).alias("_circuits")).distinct()
    races = cleaned["races"].groupBy("raceid").agg(F.min_by("circuitid", ORDINAL).alias("circuitid")).join(circuits, "circuitid", "left")
    keys = t["dim_race"].select(F.col("race_id").alias("raceid"), "date_key", "circuit_key")
    found = found.join(races.join(keys, "raceid"), "raceid", "left")
    raced = F.col("_dim_race").isNotNull()
    faults += [_fault("circuits", "circuitid", _absent("_circuits"), raced & F.col("circuit_key").isNull()),
               _fault("races", "raceid", "no_date", raced & F.col("date_key").isNull())]
    named = found.select(F.col("resultid").alias("result_id"), F.explode(F.array_compact(F.array(*faults))).alias("fault")).select("result_id", "fault.*")

    unfit = F.exists(BROKEN, lambda b: b["rule"].isin("range", "max_length"))
    own = check_rows(FACT_RACE_RESULTS, result_candidates(missing.drop(ORDINAL), t)).where(unfit).select(
        "result_id", F.lit("results").alias("table_name"), F.col("result_id").alias("id"), F.lit("bad_value").alias("cause"))
    return named.unionByName(own).distinct()
