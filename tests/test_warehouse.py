"""End-to-end build over the small tables: keys, rules, rebuilds and view invariants."""

import tempfile

import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.plans import views as V
from racemart.plans.warehouse import build_warehouse, row_counts


@pytest.fixture(scope="module")
def built(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return build_warehouse(spark, small_dir, root)


def test_keys_dense_and_unique(built):
    for name, key in [("dim_driver", "driver_key"), ("dim_race", "race_key"), ("fact_race_results", "result_key"),
                      ("fact_pit_stops", "pitstop_key")]:
        df = built.table(name)
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"), F.min(key).alias("lo"),
                       F.max(key).alias("hi")).first()
        assert stats["n"] == stats["d"] == stats["hi"] and stats["lo"] == 1


def test_rank_of_natural_id(built):
    rows = built.table("fact_race_results").select("result_id", "result_key").toPandas().sort_values("result_id")
    assert list(rows["result_key"]) == list(range(1, len(rows) + 1))


def test_rules_reject_orphans_and_repeats(built):
    facts = built.table("fact_race_results")
    assert facts.groupBy("result_id").count().where("count > 1").count() == 0
    assert facts.where(F.col("driver_key").isNull() | F.col("date_key").isNull()).count() == 0
    assert facts.where(F.col("points") >= 1000).count() == 0


def test_rebuild_is_identical(spark, small_dir, built):
    again = build_warehouse(spark, small_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in ("dim_race", "fact_race_results", "fact_qualifying"):
        a, b = built.table(name), again.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_row_counts(built):
    counts = {r["table_name"]: r["row_count"] for r in row_counts(built).collect()}
    assert counts["dim_date"] == 27394 and counts["fact_race_results"] == built.table("fact_race_results").count()


def test_enriched_keeps_entries(built):
    t = built.tables()
    base = V.race_analysis(t)
    enriched = V.enriched_results(t)
    assert base.count() == enriched.count()
    no_stops = enriched.where(F.col("total_stops").isNull())
    assert no_stops.where(F.col("total_pit_stops").isNotNull()).count() == 0


def test_jobs_reuse_the_published_build(spark, small_dir):
    first = jobs.ensure_warehouse(spark, small_dir)
    second = jobs.ensure_warehouse(spark, small_dir)
    assert first.build == second.build
