"""The SQL restatements of the simple cleaners agree with the Spark jobs."""

import duckdb
import pandas as pd

from racemart import jobs
from racemart.plans.cleaning import CLEAN_SEASONS_SQL, CLEAN_STATUS_SQL


def _same(spark_df, sql, tables, folder):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).df()
    got = spark_df.toPandas()
    key = list(got.columns)
    want = want[key].sort_values(key, na_position="last").reset_index(drop=True)
    got = got.sort_values(key, na_position="last").reset_index(drop=True)
    pd.testing.assert_frame_equal(got.astype(object).where(got.notna(), None),
                                  want.astype(object).where(want.notna(), None), check_dtype=False)


def test_clean_status_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _same(jobs.clean_status(spark, folder), CLEAN_STATUS_SQL, ["status_codes"], folder)


def test_clean_seasons_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _same(jobs.clean_seasons(spark, folder), CLEAN_SEASONS_SQL, ["seasons"], folder)
