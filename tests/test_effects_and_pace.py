"""Two-way effects against an exact solution, stints against a plain loop, and the comparison of models."""

from statistics import median

import numpy as np
import pytest

from racemart import jobs
from racemart.operators.effects import two_way_effects
from racemart.plans.pace import stint_pace


def test_effects_equal_the_exact_solution(spark):
    random = np.random.default_rng(4)
    rows = [(int(min(random.integers(0, 30), random.integers(0, 30))), int(random.integers(0, 12)), 2000 + int(random.integers(0, 3)), float(random.integers(1, 20))) for _ in range(600)]
    rows += [(0, i % 12, 2000, 1.0) for i in range(300)] + [(99, 77, 1999, 20.0)]  # one very frequent driver, and one who meets no other
    odd = [(None, 1, 2000, 3.0), (1, 1, 2000, None)]
    found = two_way_effects(spark.createDataFrame(rows + odd, "d int, t int, y int, v double"), ["d"], ["t", "y"], "v", tolerance=1e-9).collect()
    drivers, teams = sorted({r[0] for r in rows}), sorted({r[1:3] for r in rows})
    design = np.zeros((len(rows) + len(drivers) + len(teams), 1 + len(drivers) + len(teams)))
    for i, (d, t, y, _) in enumerate(rows):
        design[i, [0, 1 + drivers.index(d), 1 + len(drivers) + teams.index((t, y))]] = 1
    design[len(rows) :, 1:] = np.eye(len(drivers) + len(teams))
    exact = np.linalg.lstsq(design, np.array([r[3] for r in rows] + [0] * (len(drivers) + len(teams))), rcond=None)[0]
    assert len(found) == len({r[:3] for r in rows}) and sum(r["n"] for r in found) == len(rows)
    for r in found:
        want = exact[0], exact[1 + drivers.index(r["d"])], exact[1 + len(drivers) + teams.index((r["t"], r["y"]))]
        assert (r["mean"], r["left_effect"], r["right_effect"]) == pytest.approx(want, abs=1e-6)


def test_effects_of_an_empty_table_and_a_single_value(spark):
    schema = "d int, t int, v double"
    assert two_way_effects(spark.createDataFrame([], schema), ["d"], ["t"], "v").collect() == []
    one = two_way_effects(spark.createDataFrame([(1, 1, 5.0)] * 3, schema), ["d"], ["t"], "v").first()
    assert tuple(one)[2:] == pytest.approx((3, 5.0, 0.0, 0.0), abs=1e-9)


def test_stints_equal_a_plain_loop(spark):
    random = np.random.default_rng(8)
    laps = [(r, d, lap, None if lap % 9 == 4 else float(random.integers(80, 99))) for r in range(3) for d in range(4) for lap in range(1, 25) if (d, lap) != (2, 12)]
    laps += [(0, 0, 7, 70.5), (9, 9, 1, None)]
    stops = [(r, d, int(lap)) for r in range(3) for d in range(4) for lap in random.integers(1, 25, 3)]
    stops += [(0, 1, 10), (0, 1, 10), (2, 2, 12), (5, 5, 3), (1, 1, 24)]  # two on one lap, one without a lap row, one without laps, one on the last lap
    found = stint_pace(spark.createDataFrame(laps, "raceid long, driverid long, lap long, lap_time_s double"),
                       spark.createDataFrame(stops, "raceid long, driverid long, lap long"))
    mid = lambda times: median(times) if times else None
    want = {}
    for entry in {lap[:2] for lap in laps}:
        own, at = [lap[2:] for lap in laps if lap[:2] == entry], {s[2] for s in stops if s[:2] == entry}
        times = [t for _, t in own if t is not None]
        for stint in {1 + sum(s < lap for s in at) for lap, _ in own}:
            held = [(lap, t) for lap, t in own if 1 + sum(s < lap for s in at) == stint]
            numbers = [lap for lap, _ in held]
            want[*entry, stint] = (min(numbers), max(numbers), len(held), mid([t for _, t in held if t is not None]), mid(times), min(times, default=None))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want


def test_models_are_compared_on_the_same_entries(spark, small_dir):
    rows = {r["model"]: r for r in jobs.podium_model_comparison(spark, small_dir).collect()}
    assert len(rows) == 5 and len({r["test_rows"] for r in rows.values()}) == 1
    entries = jobs.entries(spark, small_dir).where("year BETWEEN 2022 AND 2024").select("grid_position", "finish_position").toPandas()
    podium = (entries["finish_position"] <= 3).to_numpy()
    score = np.where(entries["grid_position"].fillna(0) > 0, -entries["grid_position"].fillna(0), -1e9).astype(float)
    wins = (score[podium][:, None] > score[~podium]).mean() + (score[podium][:, None] == score[~podium]).mean() / 2
    assert rows["grid_only"]["auc"] == pytest.approx(wins) and rows["grid_only"]["test_rows"] == len(entries)
    assert max(r["auc"] for name, r in rows.items() if name != "grid_only") >= wins - 0.02
