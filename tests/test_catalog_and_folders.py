"""Warehouses opened by name in SQL, and folders of CSV files cleaned without a list of names."""

import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.plans import views as V
from racemart.plans.catalog import VIEWS, object_counts, register
from racemart.sources.raw import csv_tables

FRAMES = {"vw_race_analysis": V.race_analysis, "vw_driver_season": V.driver_season, "vw_constructor_season": V.constructor_season,
          "vw_qualifying_vs_race": V.qualifying_vs_race, "vw_pitstop_strategy": V.pitstop_strategy}


@pytest.fixture(scope="module")
def opened(spark, small_dir):
    wh = jobs.ensure_warehouse(spark, small_dir)
    register(wh)
    return wh


def test_a_new_session_reads_all_objects_by_name(spark, opened):
    counts = {r["object_name"]: r["row_count"] for r in object_counts(spark.newSession()).collect()}
    assert len(counts) == 14
    assert counts["dim_date"] == 27394 and counts["vw_race_analysis"] == V.race_analysis(opened.tables()).count()


@pytest.mark.parametrize("name", VIEWS)
def test_sql_views_equal_the_data_frames(spark, opened, name):
    by_sql, by_frame = spark.table(f"{opened.namespace}.{name}"), FRAMES[name](opened.tables())
    assert dict(by_sql.dtypes) == dict(by_frame.dtypes) and by_sql.columns == by_frame.columns
    assert by_sql.exceptAll(by_frame).count() == 0 and by_frame.exceptAll(by_sql).count() == 0


def test_views_show_appended_rows_and_opening_changes_no_table(spark, small_dir, tmp_path):
    built = jobs.ensure_warehouse(spark, small_dir)
    copy = type(built)(spark, str(tmp_path), "copy", namespace="append_test")
    for name, table in built.tables().items():
        table.write.parquet(copy.table_path(name))
    register(copy)
    before = object_counts(spark, "append_test").collect()
    register(copy)
    assert object_counts(spark, "append_test").collect() == before
    fact = copy.table("fact_race_results").orderBy("result_key").limit(1).withColumn("result_id", F.lit(-1).cast("long"))
    fact.write.mode("append").parquet(copy.table_path("fact_race_results"))
    copy.refresh()
    assert spark.sql("SELECT * FROM append_test.vw_race_analysis WHERE result_id = -1").count() >= 1


def test_files_that_name_one_table_twice_are_refused(spark, tmp_path):
    for name in ("races.csv", "Races.csv"):
        (tmp_path / name).write_text("a\n1\n")
    with pytest.raises(ValueError, match="name the same table"):
        csv_tables(spark, str(tmp_path))
