"""Derived tables on hand-made history, and their upkeep after appends, stopped runs included."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from racemart import jobs
from racemart.plans import derived as D
from racemart.plans import upkeep
from racemart.plans.cleaning import clean_table
from racemart.plans.warehouse import build_from_cleaned
from racemart.sources.raw import RAW_TABLES, read_raw


@pytest.fixture(scope="module")
def history(spark):
    """Twelve races over two seasons; driver 1 enters all, twice in race 3, and 2 shares its name; ties, nulls, a double round."""
    races = [(i, 100 + i, 2000 + i // 6, i % 6 + (i != 5), i % 3 + 1, i + 1) for i in range(12)]
    podium = {1: {0, 2, 3, 9}, 2: {1, 2}, 3: set()}
    entries = [(r[0], d, 1 + (r[0] + d) % 2, 1 if r[0] in podium[d] else None if r[0] == 4 else 9, r[0] in podium[d] or (None if r[0] == 4 else False))
               for r in races for d in podium if d == 1 or (r[0] + d) % 3]
    entries.append((3, 1, 2, 12, False))
    facts = [(n, r, d, s, g, f, f == 1 if f else None, p, None if n % 7 == 3 else 25 - 2.5 * (f or 10)) for n, (r, d, s, f, p) in enumerate(entries) for g in [n % 4]]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return {
        "dim_race": frame(races, "race_key long, race_id long, year smallint, round smallint, circuit_key long, date_key long"),
        "dim_date": frame([(i, dt.date(2000, 1, 1) + dt.timedelta(i // 2)) for i in range(1, 13)], "date_key long, full_date date"),
        "dim_driver": frame([(1, "A. Same"), (2, "A. Same"), (3, "C. Other")], "driver_key long, full_name string"),
        "dim_circuit": frame([(1, 11, "Ring"), (2, 12, "Ring"), (3, 13, "Oval"), (4, 14, "Unused")], "circuit_key long, circuit_id long, circuit_name string"),
        "dim_status": frame([(1, "Accident"), (2, "Finished")], "status_key long, status_group string"),
        "fact_race_results": frame(facts, "result_id long, race_key long, driver_key long, status_key long, grid_position smallint, finish_position smallint, "
                                   "is_winner boolean, is_podium boolean, points double").withColumn("points", F.col("points").cast("decimal(5,2)")),
        "fact_pit_stops": frame([(0, 1, 20.0), (0, 1, 21.0), (3, 1, 30.0), (3, 2, None)], "race_key long, driver_key long, pit_duration_s double").withColumn(
            "pit_duration_s", F.col("pit_duration_s").cast("decimal(8,4)")),
    }


def rows(t, name):
    return [r.asDict() for r in t[name].collect()]


def test_driver_form_looks_back_only(spark, history):
    races, dates = {r["race_key"]: r for r in rows(history, "dim_race")}, {r["date_key"]: r["full_date"] for r in rows(history, "dim_date")}
    podium = defaultdict(bool)
    for f in rows(history, "fact_race_results"):
        podium[f["driver_key"], f["race_key"]] |= bool(f["is_podium"])
    want = {}
    for driver, race in podium:
        order = lambda r: (dates[races[r]["date_key"]], races[r]["race_id"])
        before = sorted((r for d, r in podium if d == driver and order(r) < order(race)), key=order)[-5:]
        want[race, driver] = (len(before), sum(podium[driver, r] for r in before) / len(before) if before else None)
    form = D.driver_form(history)
    assert {(r["race_key"], r["driver_key"]): (r["previous_races"], r["podium_rate"]) for r in form.collect()} == want
    changed = history | {"fact_race_results": history["fact_race_results"].withColumn(
        "is_podium", F.when(F.col("race_key") == 7, ~F.coalesce("is_podium", F.lit(False))).otherwise(F.col("is_podium")))}
    day = dates[races[7]["date_key"]]
    moved = D.driver_form(changed).exceptAll(form).collect()
    assert moved and all((r["race_date"], races[r["race_key"]]["race_id"]) > (day, 107) for r in moved)


def test_championship_progress_restarts_each_season(history):
    races = {r["race_key"]: r for r in rows(history, "dim_race")}
    rounds, season = defaultdict(float), defaultdict(float)
    for f in rows(history, "fact_race_results"):
        race = races[f["race_key"]]
        rounds[race["year"], race["round"], f["driver_key"]] += float(f["points"] or 0)
        season[race["year"], f["driver_key"]] += float(f["points"] or 0)
    want = {}
    for (year, number, driver), points in rounds.items():
        so_far = sum(p for (y, n, d), p in rounds.items() if (y, d) == (year, driver) and n <= number)
        want[year, number, driver] = (points, so_far, 1 + sum(p > season[year, driver] for (y, _), p in season.items() if y == year))
    found = D.championship_progress(history).collect()
    assert {(r["year"], r["round"], r["driver_key"]): (float(r["round_points"]), float(r["total_points"]), r["final_rank"]) for r in found} == want
    assert {r["driver_name"] for r in found if r["driver_key"] < 3} == {"A. Same"}


def test_circuit_profile_matches_a_plain_count(history):
    races = {r["race_key"]: r["circuit_key"] for r in rows(history, "dim_race")}
    mean = lambda values: sum(values) / len(values) if values else None
    stops = defaultdict(int)
    for stop in rows(history, "fact_pit_stops"):
        stops[stop["race_key"], stop["driver_key"]] += 1
    facts = rows(history, "fact_race_results")
    for r in D.circuit_profile(history).collect():
        own = [f for f in facts if races[f["race_key"]] == r["circuit_id"] - 10]
        assert (r["entries"], r["races"]) == (len(own), len({f["race_key"] for f in own}))
        assert r["pole_win_pct"] == pytest.approx(mean([100.0 * (f["grid_position"] == 1) for f in own if f["is_winner"]]))
        assert r["mean_places_gained"] == pytest.approx(mean([f["grid_position"] - f["finish_position"] for f in own if f["finish_position"] is not None]))
        assert r["accident_pct"] == pytest.approx(mean([100.0 * (f["status_key"] == 1) for f in own])) and r["accident_pct"] is not None
        assert r["mean_stops"] == mean([stops[f["race_key"], f["driver_key"]] for f in own if (f["race_key"], f["driver_key"]) in stops])
    assert D.circuit_profile(history).count() == 3


def test_updates_equal_a_full_build_also_after_a_stop(spark, small_dir, tmp_path):
    raw = {n: read_raw(spark, small_dir, n, with_ordinal=True) for n in RAW_TABLES}
    late = raw["races"].where("year >= 2021").select("raceId")
    first = {n: df.join(late, "raceId", "left_anti") if "raceId" in df.columns else df for n, df in raw.items()}
    later = {n: clean_table(n, raw[n].join(late, "raceId", "left_semi")) for n in ("races", "results", "qualifying", "pit_stops")}
    wh = build_from_cleaned(spark, {n: clean_table(n, df) for n, df in first.items()}, str(tmp_path))
    upkeep.save_derived(wh)
    old = upkeep.derived_counts(wh)
    # A run that stopped after the append and one derived table, whose mark it did not write either.
    upkeep.append_batch(wh, later)
    upkeep._replace(wh, "driver_form", upkeep._touched(wh, "driver_form", upkeep._logs(wh)), set())
    gained = {r["table_name"]: r for r in upkeep.race_weekend_update(wh, later).collect()}
    assert gained["enriched_results"]["rows_before"] == old["enriched_results"][0] < gained["enriched_results"]["rows_after"]
    full = jobs.ensure_warehouse(spark, small_dir).tables()
    race_ids = {True: wh.table("dim_race"), False: full["dim_race"]}
    for name, table in upkeep.DERIVED.items():
        sides = [(upkeep.saved_table(wh, name), race_ids[True]), (table.build(full), race_ids[False])]
        named = [df.join(ids.select("race_key", F.col("race_id").alias("_race")), "race_key").drop("race_key") if "race_key" in df.columns else df for df, ids in sides]
        rounded = [df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in sorted(df.dtypes)]) for df in named]
        assert rounded[0].exceptAll(rounded[1]).count() == 0 and rounded[1].exceptAll(rounded[0]).count() == 0, name
    again = upkeep.race_weekend_update(wh, later).collect()
    assert all((r["rows_before"], r["races_before"]) == (r["rows_after"], r["races_after"]) for r in again)
