"""Race traces, duels, dashboard figures and podium factors against plain loops; missing and corrected results by cases."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from racemart.plans.cleaning import clean_table
from racemart.plans.comparisons import dashboard_figures, teammate_duels
from racemart.plans.corrections import correct_results
from racemart.plans.missing import missing_results
from racemart.plans.pace import race_trace
from racemart.plans.podiums import FACTORS, podium_factors, predicted_podium
from racemart.plans.warehouse import build_from_cleaned, load_lap_times, open_warehouse
from racemart.sources.raw import RAW_TABLES, read_raw


def test_race_trace_matches_a_plain_loop(spark):
    dice = random.Random(4)
    laps = {(race, driver, lap): dice.choice([900, 1000, 1100]) for race in (1, 2) for driver in range(6) for lap in range(0, 9)}
    del laps[1, 2, 4], laps[1, 3, 1], laps[2, 5, 8]
    total = {(r, d, lap): sum(laps[r, d, i] for i in range(1, lap + 1)) if lap > 0 and all((r, d, i) in laps for i in range(1, lap + 1)) else None for r, d, lap in laps}
    want = {}
    for (race, driver, lap), own in total.items():
        field = [t for (r, _, n), t in total.items() if (r, n) == (race, lap) and t is not None]
        ahead = [t for t in field if own is not None and t < own]
        want[race, driver, lap] = (own, None if own is None else own - min(field), own - max(ahead) if ahead else None)
    frame = spark.createDataFrame([(*key, 1, ms) for key, ms in laps.items()], "raceid long, driverid long, lap long, position long, milliseconds long")
    assert {(r["raceid"], r["driverid"], r["lap"]): (r["race_time_ms"], r["gap_ms"], r["interval_ms"]) for r in race_trace(frame).collect()} == want


@pytest.fixture(scope="module")
def season(spark):
    """Eight races over two seasons; drivers change teams, some within a race, and places and points are missing at times."""
    dice = random.Random(8)
    facts = [(race, dice.randrange(5), dice.randrange(2), dice.choice([None, 1, 2, 3, 9]), dice.choice([None, "1.50", "10"])) for race in range(8) for _ in range(7)]
    quali = [(race, driver, team, dice.choice([None, 1, 2, 3])) for race, driver, team in sorted({f[:3] for f in facts}) if dice.random() < 0.8]
    stops = [(race, dice.randrange(5), dice.choice([None, "20.5", "31.0001"])) for race in range(8) for _ in range(6)]
    decimal = lambda rows: [(*row[:-1], row[-1] and Decimal(row[-1])) for row in rows]
    t = {
        "dim_race": spark.createDataFrame([(race, 2000 + race // 4) for race in range(8)], "race_key long, year smallint"),
        "fact_race_results": spark.createDataFrame(decimal(facts), "race_key long, driver_key long, constructor_key long, finish_position smallint, points decimal(5,2)").withColumns(
            {"is_winner": F.col("finish_position") == 1, "is_podium": F.col("finish_position") <= 3}),
        "fact_qualifying": spark.createDataFrame(quali, "race_key long, driver_key long, constructor_key long, quali_position smallint"),
        "fact_pit_stops": spark.createDataFrame(decimal(stops), "race_key long, driver_key long, pit_duration_s decimal(8,4)"),
    }
    return t, facts, quali, stops


def test_duels_match_a_plain_loop(season):
    t, facts, quali, _ = season
    want = defaultdict(lambda: [0] * 7)
    least = lambda values: min([v for v in values if v is not None], default=99)
    for race, team, a, b in product(range(8), range(2), range(5), range(5)):
        own = {d: [f for f in facts if f[:3] == (race, d, team)] for d in (a, b)}
        if a < b and own[a] and own[b]:
            row = want[2000 + race // 4, team, a, b]
            finish = [least(f[3] for f in own[d]) for d in (a, b)]
            place = [least(q[3] for q in quali if q[:3] == (race, d, team)) for d in (a, b)]
            known = [max(pair) < 99 for pair in (finish, place)]
            gained = [1, known[0] and finish[0] < finish[1], known[0] and finish[1] < finish[0], known[1] and place[0] < place[1], known[1] and place[1] < place[0]]
            want[2000 + race // 4, team, a, b] = [x + y for x, y in zip(row, [*gained, *(sum(Decimal(f[4] or 0) for f in own[d]) for d in (a, b))], strict=True)]
    assert {tuple(r)[:4]: list(r)[4:] for r in teammate_duels(t).collect()} == want


def test_dashboard_figures_match_a_plain_loop(season):
    t, facts, _, stops = season
    found = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard_figures(t).collect()}
    want = {}
    for year, driver, team in product((None, 2000, 2001), (None, *range(5)), (None, 0, 1)):
        own = [f for f in facts if year in (None, 2000 + f[0] // 4) and driver in (None, f[1]) and team in (None, f[2])]
        if own:
            at = {f[:2] for f in own}
            served = [s[2] for s in stops if s[:2] in at]
            timed = [Decimal(s) for s in served if s]
            finishes = [f[3] for f in own if f[3]]
            want[year, driver, team] = (
                len({f[0] for f in own}), len(own), finishes.count(1), sum(f <= 3 for f in finishes), sum(Decimal(f[4] or 0) for f in own), min(finishes, default=None),
                len(served), pytest.approx(float(sum(timed) / len(timed))) if timed else None, min(timed, default=None))
    assert found == want


def test_podium_factors_match_a_plain_count(spark):
    dice = random.Random(2)
    entries = [(dice.choice([2019, 2021, 2022, 2024, 2025]), dice.choice([None, 1, 3, 7]), *[dice.choice([None, 1, 2, 3]) for _ in range(2)],
                *[dice.choice([None, "a", "A", "b "]) for _ in range(3)]) for _ in range(150)] + [(2023, 1, 8, 8, "new", "new", "new")]
    frame = spark.createDataFrame(entries, "year int, finish_position int, grid_position int, driver_key int, constructor_name string, circuit_name string, driver_nationality string")
    found = {r["factor"]: tuple(r)[1:] for r in podium_factors(frame.withColumn("quali_position", -F.col("grid_position"))).collect()}
    yes = lambda e: e[1] is not None and e[1] <= 3
    early, late = [e for e in entries if e[0] <= 2021], [e for e in entries if 2021 < e[0] <= 2024]
    for factor, i in zip(FACTORS, (2, 2, 3, 4, 5, 6), strict=True):
        rate = lambda rows: sum(map(yes, rows)) / len(rows)
        scores = [(rate([e for e in early if e[i] == x[i]] or early), yes(x)) for x in late]
        pairs = [(a > b) + (a == b) / 2 for (a, won), (b, lost) in product(scores, scores) if won and not lost]
        assert found[factor] == (len({e[i] for e in early}), len(late), 1, pytest.approx(sum(pairs) / len(pairs)))


def test_predicted_podium_takes_each_driver_once(spark):
    facts = [(1, 1, 1, 3), (2, 1, 1, None), (3, 1, 2, 1), (4, 1, 3, 1), (5, 1, 4, 9), (6, 2, 4, 2)]
    t = {"fact_race_results": spark.createDataFrame(facts, "result_id long, race_key long, driver_key long, finish_position smallint"),
         "dim_driver": spark.createDataFrame([(i, 10 + i) for i in range(1, 5)], "driver_key long, driver_id long"),
         "dim_race": spark.createDataFrame([(1, 21, 2022, "One"), (2, 22, 2023, "Two")], "race_key long, race_id long, year smallint, race_name string")}
    scored = spark.createDataFrame([(1, 0.2), (2, 0.9), (3, 0.5), (4, 0.4), (5, 0.5), (6, 0.1)], "result_id long, podium_probability double")
    found = sorted(tuple(r)[0:1] + tuple(r)[3:] for r in predicted_podium(scored, t).collect())
    assert found == [(21, 1, 11, 0.9, 12, True), (21, 2, 12, 0.5, None, True), (21, 3, 14, 0.5, 11, False),
                     (22, 1, 14, 0.1, None, True), (22, 2, None, None, 14, None), (22, 3, None, None, None, None)]


def test_laps_missing_results_and_corrections_of_a_warehouse(spark, small_dir, tmp_path):
    raw = {n: read_raw(spark, small_dir, n, with_ordinal=True) for n in RAW_TABLES}
    # Faults made up for the test: an unknown driver, a team that is nowhere, and points that don't fit.
    good = build_from_cleaned(spark, {n: clean_table(n, df) for n, df in raw.items()}, str(tmp_path))
    kept = [r["result_id"] for r in good.table("fact_race_results").orderBy("result_id").limit(3).collect()]
    cleaned = {n: clean_table(n, df) for n, df in raw.items()}
    own = F.col("resultid")
    cleaned["results"] = cleaned["results"].withColumns({
        "driverid": F.when(own == kept[0], -5).otherwise(F.col("driverid")), "constructorid": F.when(own == kept[0], -6).otherwise(F.col("constructorid")),
        "points": F.when(own == kept[1], 5000.0).otherwise(F.col("points"))})
    wh = build_from_cleaned(spark, cleaned, str(tmp_path))
    faults = missing_results(cleaned, wh.tables()).collect()
    assert {tuple(r) for r in faults if r["result_id"] in kept} == {
        (kept[0], "drivers", -5, "unknown"), (kept[0], "constructors", -6, "unknown"), (kept[1], "results", kept[1], "bad_value")}
    shown = {r["result_id"] for r in wh.table("fact_race_results").join(wh.table("dim_race").where("circuit_key IS NOT NULL"), "race_key").select("result_id").collect()}
    assert {r["result_id"] for r in faults} == {r["resultid"] for r in cleaned["results"].collect()} - shown

    laps = load_lap_times(wh, cleaned["lap_times"])
    n, least, most, keys = laps.agg(F.count("*"), F.min("laptime_key"), F.max("laptime_key"), F.count_distinct("laptime_key")).first()
    known = cleaned["lap_times"].join(wh.table("dim_race").where("date_key IS NOT NULL"), F.col("raceid") == F.col("race_id")).join(
        wh.table("dim_driver"), F.col("driverid") == F.col("driver_id"))
    assert (n, least, most) == (keys, 1, known.count()) and n > 0

    # The corrected export holds the untouched results of these races again, but lacks the third.
    before = {r["result_id"]: r for r in wh.table("fact_race_results").collect()}
    races = raw["results"].where(F.col("resultId").isin(kept)).select(F.col("raceId").alias("raceid")).distinct()
    corrected = clean_table("results", raw["results"]).where(own != kept[2]).join(races, "raceid", "left_semi")
    changes = {r["result_id"]: r["change"] for r in correct_results(wh, corrected, races).collect()}
    assert changes == {kept[0]: "added", kept[1]: "added", kept[2]: "removed"}
    again = open_warehouse(spark, str(tmp_path))
    after = {r["result_id"]: r for r in again.table("fact_race_results").collect()}
    assert after.keys() == before.keys() - {kept[2]} | {kept[0], kept[1]}
    assert all(after[i] == before[i] for i in before if i != kept[2])
    assert {after[i]["result_key"] for i in kept[:2]} == {len(before) + 1, len(before) + 2}
    assert correct_results(again, corrected, races).count() == 0
    assert open_warehouse(spark, str(tmp_path)).moved == again.moved
