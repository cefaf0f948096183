"""Every cleaning recipe on hand-made rows: padding, missing tokens, unreadable values and repeated rows."""

import pytest

from racemart.plans.cleaning import clean_table
from racemart.sources.raw import ORDINAL


@pytest.fixture
def cleaned(spark):
    def run(name, columns, *rows):
        """Cleaned rows as dictionaries; text columns in, with the order of rows in the file."""
        schema = ", ".join(f"`{c}` string" for c in columns.split()) + f", {ORDINAL} long"
        out = clean_table(name, spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], schema))
        return sorted((row.asDict() for row in out.drop(ORDINAL).collect()), key=str)
    return run


def test_races(cleaned):
    found = cleaned("races", "raceId year round circuitId name date time fp1_date",
                    ("1", "1987", "3", "7", "\tMonaco ", "1987-05-31", "7:05:03", "1987-05-29"), ("2", "2003", "1", "7", "nan", "2003-02-30", "25:61:00", "\\N"))
    assert found == [
        {"raceid": 1, "year": 1987, "round": 3, "circuitid": 7, "name": "Monaco", "date": "31/05/1987", "time": "07:05:03", "fp1_date": "1987-05-29", "year_round": "1987_3"},
        {"raceid": 2, "year": 2003, "round": 1, "circuitid": 7, "name": None, "date": None, "time": None, "fp1_date": None, "year_round": "2003_1"}]


def test_drivers_keep_the_first_row_of_an_id(cleaned):
    found = cleaned("drivers", "driverId forename surname dob", ("5", " Ann ", "Lee", "1990-01-01"), ("5", "Late", "Row", None), ("6", "\\N", "Smith", ""), ("7", None, "NA", None))
    assert found == [
        {"driverid": 5, "forename": "Ann", "surname": "Lee", "dob": "1990-01-01", "full_name": "Ann Lee"},
        {"driverid": 6, "forename": None, "surname": "Smith", "dob": None, "full_name": "Smith"}, {"driverid": 7, "forename": None, "surname": None, "dob": None, "full_name": ""}]


def test_teams_and_circuits_keep_the_first_row_of_an_id(cleaned):
    assert cleaned("constructors", "constructorId name", ("1", " Red "), ("1", "Blue"), ("2", "null")) == [
        {"constructorid": 1, "name": "Red"}, {"constructorid": 2, "name": None}]
    assert cleaned("circuits", "circuitId lat alt", ("1", " 43.70", "n/a"), ("1", "0", "0")) == [{"circuitid": 1, "lat": "43.70", "alt": None}]


def test_results_keep_every_row(cleaned):
    row = ("9", "1.5", " 12 ", "x", "NA", "\\N", "R ", "1:02.5")
    found = cleaned("results", "resultId points laps milliseconds position rank positionText fastestLapTime", row, row)
    assert found == 2 * [{"resultid": 9, "points": 1.5, "laps": 12, "milliseconds": None, "position": None, "rank": None, "positiontext": "R", "fastestlaptime": "1:02.5"}]


def test_timed_tables_drop_repeated_rows_and_read_durations(cleaned):
    stops = cleaned("pit_stops", "raceId duration", ("1", "16:44.718"), ("1", " 16:44.718 "), ("1", "1:"), ("1", None), ("1", "\\N"))
    assert stops == [{"raceid": 1, "duration": "16:44.718", "pit_duration_s": pytest.approx(1004.718)}, {"raceid": 1, "duration": "1:", "pit_duration_s": None},
                     {"raceid": 1, "duration": None, "pit_duration_s": None}]
    laps = cleaned("lap_times", "raceId lap time", ("1", "2", "1:34,567"), ("1", "3", "1:02:03.5"), ("1", "3", "1:02:03.5"))
    assert laps == [{"raceid": 1, "lap": 2, "time": "1:34,567", "lap_time_s": None}, {"raceid": 1, "lap": 3, "time": "1:02:03.5", "lap_time_s": 1.0}]
    (quali,) = cleaned("qualifying", "qualifyId q1 q2 q3", *2 * [("1", " 1:15.623", "abc", "")])
    assert quali == {"qualifyid": 1, "q1": " 1:15.623", "q2": "abc", "q3": None, "q1_s": pytest.approx(75.623), "q2_s": None, "q3_s": None}
