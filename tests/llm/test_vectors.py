"""Hard negatives and whitening against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from racemart.llm.negatives import hard_negatives
from racemart.llm.vectors import usable, whole
from racemart.llm.whitening import count_above, fit, identity_error, leading, whiten


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>, score string")


def plain_negatives(rows, is_anchor):
    found = []
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
    for anchor, label, vector, _ in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(vector, r[2])), r[0], r[1]) for r in rows if r[0] != anchor)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            close = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            found += [(anchor, positive, i + 1, r[1], -s, -r[0]) for i, r in enumerate(close)]
    return sorted(found)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    from racemart.llm import negatives
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(negatives, "PACK_ROWS", 7)
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(4)), random.integers(-9, 10, 12).tolist(), "x") for i in range(300)]
    rows += [(i, i % 3, [3] * 12, None) for i in range(300, 380)]  # many ties
    rows += [(400, None, [1] * 12, "x"), (401, 1, None, "x"), (402, 1, [1, None], "x"), (None, 1, [1] * 12, "x"), (405, 77, [5] * 12, "x"), (406, 1, [9], "x")]
    found = hard_negatives(vectors(spark, rows), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 5 == 0)


def test_hard_negatives_from_several_cells_of_few_rows(spark, monkeypatch):
    from racemart.llm import negatives
    for name, most in {"BLOCK_ROWS": 10, "PACK_ROWS": 5, "CELL_ROWS": 80, "CELL_ANCHORS": 20, "CELLS": 2, "BATCH": 3, "STEP": 5}.items():
        monkeypatch.setattr(negatives, name, most)
    random = np.random.default_rng(8)
    rows = [(i, int(random.integers(3)), random.integers(-4, 9, 12).tolist(), "x") for i in range(200)]
    rows += [(i, i % 3, [4] * 12, None) for i in range(200, 260)]  # equal scores in different cells
    found = hard_negatives(vectors(spark, rows), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 4 == 0)


def test_hard_negatives_of_repeated_rows_and_an_empty_table(spark):
    rows = [(1, 0, [2, 1], "a"), (1, 0, [2, 1], "b"), (2, 0, [2, 2], "c"), (3, 1, [2, 0], "d"), (3, 1, [2, 0], "d")]
    assert [tuple(r) for r in hard_negatives(vectors(spark, rows), F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 6, 4)]
    assert hard_negatives(vectors(spark, []), F.lit(True)).collect() == []
    with pytest.raises(ValueError):
        hard_negatives(vectors(spark, [(1, 0, [2**30], "a")]), F.lit(True))


@pytest.mark.parametrize("name", ["spread", "ties", "one"])
def test_leading_components_equal_a_full_solution(name):
    random = np.random.default_rng(3)
    rows = random.standard_normal((200, 30)) * np.linspace(1, 4, 30)
    if name == "ties":
        rows = np.vstack([np.eye(30), -np.eye(30), np.eye(30)[:1] * 9])
    matrix = np.ones((1, 1)) if name == "one" else rows.T @ rows / len(rows)
    values, components = leading(matrix, 12)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, want[:12], rtol=1e-12)
    assert np.allclose(components.T @ components, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ components, components * values, atol=1e-11)
    assert count_above(matrix, want.mean() + 1e-3) == (want > want.mean() + 1e-3).sum()


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(1)
    table = (random.standard_normal((500, 6)) @ random.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    frame = vectors(spark, [(i, None, row.tolist(), "x") for i, row in enumerate(table)]).repartition(7)
    fitted = fit(frame, components=4)
    white = frame.select("vec_id", whiten(F.col("embedding"), fitted).alias("w")).select("vec_id", "w.*")
    rows = white.orderBy("vec_id").collect()
    values, components = np.linalg.eigh(np.cov(table.T, bias=True))
    want = (table - table.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([r["whitened"] for r in rows]), np.abs(want), atol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert [r["deviation"] for r in rows] == ((500 * table - table.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(white) < 1e-10


def test_whitening_of_constant_ragged_and_missing_vectors(spark):
    assert fit(vectors(spark, [])).n == 0
    same = vectors(spark, [(1, 1, [3, 4], "x")] * 3)
    fitted = fit(same)
    assert len(fitted.explained) == 0
    white = same.select(whiten(F.col("embedding"), fitted).alias("w")).select("w.*")
    assert [tuple(r) for r in white.collect()] == [([], 0)] * 3 and identity_error(white) == 0
    ragged = vectors(spark, [(1, 1, [2, 4], "x"), (2, 1, [0], "x")])
    assert fit(ragged).sums.tolist() == [2, 4] and len(fit(ragged).explained) == 1


def test_usable_vectors_and_whole_numbers(spark):
    rows = [([0.5, -0.26],), ([float("nan")],), ([float("-inf"), 1.0],), ([None],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in frame.select(usable(F.col("v"))).collect()] == [True, False, False, False, False, True]
    assert frame.limit(1).select(whole(F.col("v"), 4)).first()[0] == [2, -2]
