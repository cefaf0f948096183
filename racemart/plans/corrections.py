"""Corrected results of races that a published warehouse already holds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.operators.constraints import loaded_rows, rejected_rows
from racemart.plans.warehouse import KEY_ORDER, Warehouse, checked_candidates, declared, keyed, publish, result_candidates
from racemart.schemas import FACT_RACE_RESULTS
from racemart.sources.sinks import write_table

NAME, KEY = FACT_RACE_RESULTS.name, FACT_RACE_RESULTS.key


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed in a column other than the surrogate key: ``result_id``, ``old`` and ``new``."""
    columns = [c for c in old.columns if c != KEY]
    row = lambda df, name: df.select("result_id", F.struct(*columns).alias(name))
    return row(old, "old").join(row(new, "new"), "result_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))


def correct_results(wh: Warehouse, cleaned: DataFrame, races: DataFrame) -> DataFrame:
    """Replace the results of some races by those of a corrected export, and list what changed.

    ``races`` has the ``raceid`` of every corrected race, ``cleaned`` all results that these races now have; results
    of theirs that it lacks are removed. Rows that stay keep their surrogate key, new ones continue from the largest.
    Rows that break a rule are set aside. The new table is written beside the old one and published by the
    warehouse's marker, so a stopped run changes nothing, and neither does a second one. Changed rows are logged like
    appended ones, so that an update of derived tables finds the parts that they touch.
    """
    token, tables = uuid.uuid4().hex[:12], wh.tables()
    facts = tables[NAME]
    corrected = tables["dim_race"].join(races.select(F.col("raceid").alias("race_id")), "race_id", "left_semi").select("race_key")
    others, old = facts.join(corrected, "race_key", "left_anti"), facts.join(corrected, "race_key", "left_semi")

    staged = f"{wh.path}/_staging_corrected/{token}"
    write_table(checked_candidates(FACT_RACE_RESULTS, result_candidates(cleaned, tables), others.select("result_id")), staged, wh.fmt)
    checked = wh.spark.read.format(wh.fmt).load(staged)
    write_table(rejected_rows(checked, NAME), f"{wh.path}/_rejects_corrected/{token}", wh.fmt)

    rows, known = loaded_rows(checked), old.select("result_id", KEY)
    last = facts.agg(F.coalesce(F.max(KEY), F.lit(0))).first()[0]
    added = keyed(FACT_RACE_RESULTS, rows.join(known, "result_id", "left_anti"), KEY_ORDER[NAME], last)
    new = f"{wh.path}/_corrected/{token}"
    write_table(declared(FACT_RACE_RESULTS, rows.join(known, "result_id")).unionByName(added), new, wh.fmt)
    changes = _changes(old, wh.spark.read.format(wh.fmt).load(new))

    if not changes.isEmpty():
        touched = changes.select(F.explode(F.array_compact(F.array("old", "new"))).alias("row")).select("row.*")
        write_table(touched, f"{wh.path}/_appended/{token}/{NAME}", wh.fmt)
        folder = f"{NAME}-{token}"
        write_table(others.unionByName(wh.spark.read.format(wh.fmt).load(new)).select(facts.columns), f"{wh.path}/{folder}", wh.fmt)
        publish(wh.spark, wh.root, wh.build, wh.moved | {NAME: folder})
        wh.moved[NAME] = folder
    return changes.select(
        "result_id", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("finish_position", "points") for side in ("old", "new")])
