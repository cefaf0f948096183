"""Every view on a small hand-made star schema: namesakes, a pit-lane start, missing places, and a race without a circuit."""

import datetime as dt
from decimal import Decimal

import pytest

from racemart.plans import views as V


@pytest.fixture(scope="module")
def star(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    s = Decimal
    entry = lambda i, race, driver, team, status, grid, finish, order, points: (
        i, race, driver, team, status, race, grid, finish, order, None if points is None else s(points), 50, None, None, None,
        *((None,) * 2 if finish is None else (finish <= 3, finish == 1)), None if points is None else points > 0, finish is not None)
    return {
        "dim_date": frame([(1, dt.date(2020, 3, 1)), (2, dt.date(2020, 3, 8))], "date_key long, full_date date"),
        "dim_circuit": frame([(1, "Ring", "AA")], "circuit_key long, circuit_name string, country string"),
        "dim_race": frame([(1, 11, 2020, 1, "Opening", 1), (2, 12, 2020, 2, "Second", None)],
                          "race_key long, race_id long, year smallint, round smallint, race_name string, circuit_key long"),
        "dim_driver": frame([(1, "A. Same", "X"), (2, "A. Same", "X"), (3, "B. Other", "Y")], "driver_key long, full_name string, nationality string"),
        "dim_constructor": frame([(1, "Red", "X"), (2, "Blue", "Y")], "constructor_key long, constructor_name string, nationality string"),
        "dim_status": frame([(1, "Finished", "Finished"), (2, "Engine", "Mechanical")], "status_key long, status string, status_group string"),
        "fact_race_results": frame(
            [entry(101, 1, 1, 1, 1, 1, 1, 1, 25), entry(102, 1, 2, 1, 1, 3, 2, 2, 18), entry(103, 1, 3, 2, 2, 0, None, 3, 0),
             entry(104, 2, 1, 1, 1, 2, 2, 2, 18), entry(105, 2, 3, 2, 1, 1, 3, 3, None)],
            "result_id long, race_key long, driver_key long, constructor_key long, status_key long, date_key long, grid_position smallint, "
            "finish_position smallint, position_order smallint, points decimal(5,2), laps_completed smallint, race_time_ms long, "
            "fastest_lap_time_s decimal(10,4), fastest_lap_speed decimal(8,3), is_podium boolean, is_winner boolean, is_points_finish boolean, finished_race boolean"),
        "fact_qualifying": frame(
            [(1, 1, 1, s("80.5")), (1, 2, None, s("9999")), (1, 3, 2, s("82.25")), (2, 1, 3, s("81"))],
            "race_key long, driver_key long, quali_position smallint, best_quali_time_s decimal(10,4)"),
        "fact_pit_stops": frame(
            [(1, 1, s("20.5")), (1, 1, s("30.25")), (1, 1, None), (1, 3, None), (2, 3, s("25.0005"))],
            "race_key long, driver_key long, pit_duration_s decimal(8,4)"),
    }


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=str)


def test_stop_summary(star):
    d = Decimal
    assert rows(V.pit_summary(star)) == [
        (1, 1, 3, 25.375, d("50.75"), d("20.5"), d("30.25")), (1, 3, 1, None, None, None, None), (2, 3, 1, 25.0005, d("25.0005"), d("25.0005"), d("25.0005"))]


def test_race_analysis_and_enriched_results(star):
    own = ["result_id", "race_date", "circuit_name", "driver_name", "constructor_name", "status_group", "quali_position", "total_pit_stops", "avg_pit_duration_s"]
    day = dt.date(2020, 3, 1)
    want = [(101, day, "Ring", "A. Same", "Red", "Finished", 1, 3, 25.375), (102, day, "Ring", "A. Same", "Red", "Finished", None, None, None),
            (103, day, "Ring", "B. Other", "Blue", "Mechanical", 2, 1, None)]
    assert rows(V.race_analysis(star), *own) == rows(V.enriched_results(star), *own) == want
    extra = rows(V.enriched_results(star), "result_id", "total_stops", "total_pit_time_s", "min_stop_s", "max_stop_s")
    assert extra == [(101, 3, Decimal("50.75"), Decimal("20.5"), Decimal("30.25")), (102, None, None, None, None), (103, 1, None, None, None)]


def test_seasons_of_drivers_and_teams(star):
    d = Decimal
    assert rows(V.driver_season(star)) == [
        (2020, "A. Same", "X", "Red", 3, d(61), 1, 3, d("2.00"), d("1.67"), 1), (2020, "B. Other", "Y", "Blue", 2, d(0), 0, 1, d("0.50"), d("3.00"), 3)]
    assert rows(V.constructor_season(star)) == [(2020, "Blue", "Y", 2, d(0), 0, 1, 1), (2020, "Red", "X", 3, d(61), 1, 3, 2)]


def test_qualifying_beside_the_race(star):
    own = ["race_name", "driver_name", "quali_position", "grid_position", "finish_position", "grid_penalty", "positions_gained"]
    assert rows(V.qualifying_vs_race(star), *own) == [
        ("Opening", "A. Same", 1, 1, 1, 0, 0), ("Opening", "B. Other", 2, 0, None, -2, None), ("Second", "A. Same", 3, 2, 2, -1, 0)]
    assert rows(V.quali_results(star), "race_key", "driver_key", "quali_position", "finish_position", "year") == [(1, 1, 1, 1, 2020), (2, 1, 3, 2, 2020)]


def test_stop_strategy_leaves_out_races_without_a_circuit(star):
    d = Decimal
    assert rows(V.pitstop_strategy(star)) == [
        (2020, "Opening", "Ring", "A. Same", "Red", 1, True, 3, d("25.375"), d("50.750"), d("20.5")),
        (2020, "Opening", "Ring", "B. Other", "Blue", None, None, 1, None, None, None)]


def test_ranking_needs_grid_and_finish(star):
    own = ["race_id", "driver_name", "quali_position", "grid_position", "finish_position"]
    assert rows(V.ranking_dataset(star), *own) == [
        (11, "A. Same", 1, 1, 1), (11, "A. Same", None, 3, 2), (12, "A. Same", 3, 2, 2), (12, "B. Other", None, 1, 3)]
    assert V.ranking_dataset(star, from_year=2021).count() == 0
