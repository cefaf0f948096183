"""Generic operators checked against brute-force Python/NumPy versions."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from racemart.functions.text import MISSING_TOKENS
from racemart.operators.cleaning import clean_text, dedup_keep_first, profile_columns
from racemart.operators.keys import with_dense_key
from racemart.operators.stats import (
    correlation_matrix,
    equal_width_histogram,
    exact_median,
    spearman_by_group,
    unit_density,
)


def test_missing_tokens(spark):
    cells = ["\\N", "None", "", "NULL", "NaN", "nan", "NA", "n/a", "#N/A", " \\N ", "Nancy", "none"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = [r[0] for r in clean_text(df, tokens=MISSING_TOKENS).collect()]
    assert out == [None] * 10 + ["Nancy", "none"]


def test_keep_first_follows_order(spark):
    df = spark.createDataFrame([(1, "b", 0), (2, "c", 1), (1, "a", 2)], "k int, v string, o bigint")
    out = sorted(tuple(r) for r in dedup_keep_first(df, ["k"], "o").collect())
    assert out == [(1, "b"), (2, "c")]


def test_dense_key_is_dense_and_ordered(spark):
    ids = random.Random(3).sample(range(10**9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(13)
    out = with_dense_key(df, ["id"], "key", start=100).select("id", "key").toPandas().sort_values("id")
    assert list(out["key"]) == list(range(101, 5101))


def test_profile_counts(spark):
    # made-up rows with repeats and padded tokens
    df = spark.createDataFrame([("a", " NA "), ("a", " NA "), (None, "x")], "p string, q string")
    rows = {r["column_name"]: r for r in profile_columns(df, "t").collect()}
    assert rows["p"]["missing"] == 1 and rows["q"]["missing"] == 2
    assert rows["p"]["n_rows"] == 3 and rows["p"]["repeated_rows"] == 1


def test_histograms(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4]], "v double")
    h = equal_width_histogram(df, "v", 2).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 3]
    const = equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 2).orderBy("bin").collect()
    assert [r["n"] for r in const] == [0, 2] and [r["lo"] for r in const] == [1.5, 2.0]
    vals = [1, 1, 2, 10, 11, 12]
    d = unit_density(spark.createDataFrame([("e", v) for v in vals], "g string, v int"), "v", "g", 0, 11)
    dens = {r["bin"]: round(r["density"], 6) for r in d.collect()}
    assert dens[1] == 0.4 and dens[2] == 0.2 and dens[10] == 0.4 and sum(dens.values()) == 1.0 and len(dens) == 11
    rng = np.random.default_rng(1)
    x = rng.normal(size=997)
    counts, _ = np.histogram(x, bins=30)
    got = equal_width_histogram(spark.createDataFrame([(float(v),) for v in x], "v double"), "v", 30)
    assert [r["n"] for r in got.orderBy("bin").collect()] == list(counts)


def test_pearson_pairwise(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, None), (4.0, 4.0)], "a double, b double")
    r = correlation_matrix(df, ["a", "b"]).collect()
    assert round(r[0]["r"], 6) == 0.928571
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert correlation_matrix(const, ["a", "b"]).collect()[0]["r"] is None


def test_spearman_golden_cases(spark):
    cases = {1: [2, 1, 4, 3, 5], 2: [0, 0, 3, 4, 2, 6], 3: [5, 4, 3, 2, 1], 4: [7] * 5, 5: [1, 2, 3, 4]}
    rows = [(g, grid, finish + 1) for g, grids in cases.items() for finish, grid in enumerate(grids)]
    df = spark.createDataFrame(rows, "race int, grid int, finish int")
    out = {r["race"]: r for r in spearman_by_group(df, ["race"], "grid", "finish", min_rows=5).collect()}
    assert round(out[1]["spearman"], 6) == 0.8 and round(out[1]["pval"], 6) == 0.104088
    assert round(out[2]["spearman"], 6) == 0.811679 and round(out[2]["pval"], 6) == 0.049858
    assert round(out[3]["spearman"], 6) == -1.0 and out[3]["pval"] == 0.0
    assert out[4]["spearman"] is None and out[4]["pval"] is None
    assert 5 not in out


def test_pvalue_matches_integration(spark):
    # compare with a numerical integral of the t density for a few sizes, odd and even
    def pval(rho, n):
        v = n - 2
        t = abs(rho) * math.sqrt(v / (1 - rho * rho))
        xs = np.linspace(t, t + 200, 400001)
        dens = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2)) * (1 + xs ** 2 / v) ** (-(v + 1) / 2)
        return 2 * np.trapezoid(dens, xs)

    from racemart.operators.stats import t_test_pvalue

    cases = [(0.3, 7), (0.55, 12), (-0.2, 20), (0.9, 9)]
    df = spark.createDataFrame(cases, "rho double, n int")
    got = [r[0] for r in df.select(t_test_pvalue(F.col("rho"), F.col("n"))).collect()]
    for (rho, n), p in zip(cases, got):
        assert abs(p - pval(rho, n)) < 1e-6


def test_exact_median_matches_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 5, 2001), "v": rng.normal(size=2001)})
    # one hot group holding most rows
    pdf.loc[:1500, "g"] = 9
    df = spark.createDataFrame(pdf)
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    want = pdf.groupby("g")["v"].median().to_dict()
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
