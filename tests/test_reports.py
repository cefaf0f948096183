"""Reports over invented entries with ties, nulls and namesakes, against pandas."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from racemart.operators.cleaning import sample_n
from racemart.operators.stats import equal_width_histogram, exact_median

SCHEMA = ("result_id long, race_key long, driver_key long, year int, round int, circuit_name string, driver_name string, driver_nationality string, "
          "constructor_name string, grid_position int, finish_position int, points double, laps_completed int, fastest_lap_time_s double, "
          "fastest_lap_speed double, quali_position int, best_quali_time_s double, total_stops long, total_pit_stops long, avg_pit_duration_s double")


@pytest.fixture(scope="module")
def both(spark):
    random = np.random.default_rng(6)
    pick = lambda value, share: None if random.random() < share else value
    rows = []
    for i in range(900):
        race = i // 12
        finish, stops = pick(int(random.integers(1, 13)), 0.3), pick(int(random.integers(0, 8)), 0.4)
        rows.append((i, race, i % 31, 1988 + race % 34, race // 34, f"c{race % 5}", f"d{i % 29}", pick(f"n{i % 13}", 0.1), pick(f"t{int(random.integers(0, 9)) ** 2 // 8}", 0.05),
                     pick(int(random.integers(0, 26)), 0.1), finish, float(max(0, 11 - (finish or 11))), 50 + i % 9, pick(80 + random.random(), 0.5), pick(200 + random.random(), 0.5),
                     pick(i % 12 + 1, 0.3), pick(70 + random.random(), 0.3), stops, stops, None if stops is None else 20 + random.random()))
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({
        "is_podium": F.col("finish_position") <= 3, "is_winner": F.col("finish_position") == 1, "points": F.col("points").cast("decimal(5,2)")})
    table = frame.toPandas()
    table["points"] = table["points"].astype(float)
    return frame.cache(), table


def as_dict(frame, keys=1):
    """Rows by their first columns, decimals as floats."""
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    found = {tuple(map(plain, row[:keys])): tuple(map(plain, row[keys:])) for row in frame.collect()}
    return {k[0] if keys == 1 else k: v[0] if len(v) == 1 else v for k, v in found.items()}


def rate(flags):
    known = flags.dropna()
    return 100 * known.astype(float).mean() if len(known) else None


def test_histograms_and_medians_of_crowded_groups(spark):
    rows = spark.range(5000).select((F.col("id") % 2 == 0).alias("g"), F.when(F.col("id") % 11 > 0, F.col("id") % 97).cast("double").alias("v"))
    t = rows.toPandas().dropna()
    for group, own in t.groupby("g"):
        found = equal_width_histogram(rows, "v", 30, ["g"]).where(F.col("g") == group).orderBy("bin").collect()
        assert [r["n"] for r in found] == np.histogram(own.v, bins=30)[0].tolist()
    assert as_dict(exact_median(rows, "v", ["g"])) == t.groupby("g").v.median().to_dict()


def test_samples_sort_little_more_than_they_keep(spark):
    rows = spark.range(200_000).repartition(40)
    first = [r["id"] for r in sample_n(rows, 50, 3).collect()]
    hashed = rows.select("id", F.xxhash64(F.lit(3), "id").alias("h")).toPandas().sort_values("h")
    assert first == hashed.id.head(50).tolist()
    assert sample_n(rows.limit(20), 50, 3).count() == 20 and sample_n(rows.limit(0), 50, 3).count() == 0
