from racemart.plans.model import features


def test_entries_of_other_years_are_dropped_before_races_are_put_together(spark):
    entries = spark.createDataFrame(
        [(1, 2021, "A", "T", 1, 1, 80.0, 1), (2, 2022, "A", "T", 2, 2, 81.0, 1), (2, 2022, "B", "T", 0, None, 83.5, 5)],  # invented
        "race_key int, year int, driver_name string, constructor_name string, grid_position int, quali_position int, best_quali_time_s double, finish_position int")
    later = features(entries).where("year = 2022")
    found = {row["driver_name"]: (row["quali_gap_s"], row["driver_prior_rate"], row["driver_prior_entries"]) for row in later.collect()}
    assert found == {"A": (0.0, 1.0, 1.0), "B": (2.5, 0.0, 0.0)}
    plan = later._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("= 2022")
