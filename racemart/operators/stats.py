"""Statistics as distributed aggregations: rates, histograms, correlations, ranks, medians, top-k.

None of these collects data to the driver or sorts a whole table in one task. Grouped
statistics use partial (map-side) aggregation; exact medians use a range-partitioned rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racemart.operators.keys import with_dense_key

#: Tasks that the rows of one group are dealt to before its range is attached.
SALTS = 64


def rate_pct(flag: Column) -> Column:
    """100 x the share of true among non-NULL flags; NULL when there are none."""
    return F.avg(flag.cast("double")) * 100.0


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL for fewer than two rows or a constant column (where ``F.corr`` would divide by zero).
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(col_a, col_b, r)`` for every pair below the diagonal: col_a the later column in ``cols``.

    All pairs are aggregated in one pass over the table, each pair on its own complete rows.
    """
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    aggs = [pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{n}") for n, (a, b) in enumerate(pairs)]
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{n}").alias("r"))
                      for n, (a, b) in enumerate(pairs)])
    return wide.select(F.explode(cells).alias("c")).select("c.col_a", "c.col_b", "c.r")


def average_rank(value: str, partition_cols: list[str], alias: str) -> Column:
    """Rank within a group with ties sharing the mean of their ranks (1-based, ascending)."""
    ordered = Window.partitionBy(*partition_cols).orderBy(F.col(value).asc_nulls_last())
    tied = Window.partitionBy(*partition_cols, value)
    return (F.rank().over(ordered) + (F.count(F.lit(1)).over(tied) - 1) / 2.0).alias(alias)


def t_test_pvalue(rho: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation under Student's t with ``n - 2`` degrees of freedom.

    p equals the regularised incomplete beta ``I(1 - r^2; v/2, 1/2)``, which for whole ``v`` is a
    finite series (Abramowitz and Stegun 26.7.3-4), summed with ``aggregate`` over a sequence:

    * even v: ``p = r * sum t_k`` subtracted from 1, ``t_0 = 1``, ``t_{k+1} = t_k c (2k+1)/(2k+2)``;
    * odd v:  ``p = 1 - (2/pi)(asin r + r sqrt(c) sum t_k)``, ``t_{k+1} = t_k c (2k+2)/(2k+3)``;

    with ``r = |rho|``, ``c = 1 - r^2``. 0 when ``|rho| = 1``; NULL when rho is NULL or v < 1.
    """
    v = n - 2
    r = F.abs(rho)
    c = 1 - r * r
    even = (v % 2) == 0
    terms = F.when(even, F.floor(v / 2)).otherwise(F.floor((v - 1) / 2)).cast("int")

    def series(num_offset: int, den_offset: int) -> Column:
        acc = F.aggregate(
            F.sequence(F.lit(0), F.greatest(terms - 1, F.lit(0))),
            F.struct(F.lit(1.0).alias("t"), F.lit(0.0).alias("s")),
            lambda a, k: F.struct(
                (a["t"] * c * (2 * k + num_offset) / (2 * k + den_offset)).alias("t"),
                (a["s"] + a["t"]).alias("s"),
            ),
        )
        return F.when(terms > 0, acc["s"]).otherwise(F.lit(0.0))

    p_even = 1 - r * series(1, 2)
    p_odd = 1 - (2 / math.pi) * (F.asin(r) + r * F.sqrt(c) * series(2, 3))
    p = F.when(even, p_even).otherwise(p_odd)
    return (
        F.when(rho.isNull() | (v < 1), F.lit(None).cast("double"))
        .when(r >= 1, F.lit(0.0))
        .otherwise(F.greatest(F.least(p, F.lit(1.0)), F.lit(0.0)))
    )


def spearman_by_group(df: DataFrame, group_cols: list[str], x: str, y: str, min_rows: int = 2) -> DataFrame:
    """Spearman rank correlation of ``x`` and ``y`` per group, with its count and p-value.

    Average ranks come from windows partitioned by the group, so one shuffle on the group key
    serves both rankings and the grouped Pearson that follows.
    """
    ranked = df.select(
        *group_cols,
        average_rank(x, group_cols, "_rx"),
        average_rank(y, group_cols, "_ry"),
    )
    out = ranked.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        pearson(F.col("_ry"), F.col("_rx")).alias("spearman"),
    ).where(F.col("n") >= min_rows)
    return out.withColumn("pval", t_test_pvalue(F.col("spearman"), F.col("n")))


def equal_width_histogram(df: DataFrame, value: str, bins: int, group_cols: list[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins spanning each group's own range.

    Bin i spans ``[a + (i-1)w, a + iw)`` with ``w = (b - a) / bins``; the maximum falls in the
    last bin, a constant group spans its value +-0.5, and empty bins are reported with n = 0.
    """
    group_cols = list(group_cols) or []
    keys = group_cols or ["_all"]
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"))
    if not group_cols:
        vals = vals.withColumn("_all", F.lit(0))
    ranges = vals.groupBy(*keys).agg(F.min("_v").alias("_a"), F.max("_v").alias("_b"))
    ranges = ranges.select(
        *keys,
        F.when(F.col("_a") == F.col("_b"), F.col("_a") - 0.5).otherwise(F.col("_a")).alias("_lo"),
        F.when(F.col("_a") == F.col("_b"), F.col("_b") + 0.5).otherwise(F.col("_b")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("_lo") + (i - 1) * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    down = F.when(F.col("_v") < edge(guess), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (F.col("_v") >= edge(down + 1)), down + 1).otherwise(down)
    # A few groups may hold all rows, so each is dealt to many tasks and its range goes to all of them.
    spread = vals.withColumn("_salt", F.pmod(F.xxhash64("_v"), F.lit(SALTS)).cast("int"))
    salted = ranges.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    binned = (
        spread.groupBy(*keys, "_salt", "_v").agg(F.count("*").alias("_c")).join(salted, [*keys, "_salt"]).select(*keys, up.alias("bin"), "_c").groupBy(*keys, "bin").agg(F.sum("_c").alias("n"))
    )
    grid = ranges.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(binned, [*keys, "bin"], "left").select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out


def unit_density(df: DataFrame, value: str, group_col: str, low: int, high: int) -> DataFrame:
    """Density over unit bins ``[b, b+1)`` from ``low`` to ``high`` (last bin closed), per group.

    Values outside ``[low, high]`` are left out, also from the denominator; every bin is reported.
    """
    nbins = high - low
    vals = df.where(F.col(group_col).isNotNull() & F.col(value).between(low, high))
    b = F.least(F.floor(F.col(value)).cast("int"), F.lit(high - 1))
    counts = vals.groupBy(group_col, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    totals = Window.partitionBy(group_col)
    groups = counts.select(group_col).distinct()
    grid = groups.select(group_col, F.explode(F.sequence(F.lit(low), F.lit(low + nbins - 1))).alias("bin"))
    full = grid.join(counts, [group_col, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return full.select(
        group_col, F.col("bin").cast("int").alias("bin"),
        (F.col("n") / F.sum("n").over(totals)).alias("density"),
    )


def exact_median(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Rows are range-partitioned on (group, value) and numbered with a global dense rank, so a
    group of any size is spread over many tasks; each group's start rank and count come from
    a grouped aggregation, which gives the ranks of its one or two middle rows. Only those are looked up.
    """
    keys = list(group_cols) or ["_all"]
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).alias("_v"))
    if not group_cols:
        vals = vals.withColumn("_all", F.lit(0))
    ranked = with_dense_key(vals, [*keys, "_v"], "_rank")
    bounds = ranked.groupBy(*keys).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    half = lambda n: F.col("_first") + F.floor(n / 2)
    wanted = bounds.select(*keys, F.explode(F.array_distinct(F.array(half(F.col("_n") - 1), half(F.col("_n"))))).alias("_rank"))
    middle = ranked.select("_rank", "_v").join(wanted, "_rank")
    return middle.groupBy(*keys).agg(F.avg("_v").alias("median")).select(*group_cols, "median")


def approx_median(value: str, accuracy: int = 10000) -> Column:
    """Approximate median (rank error about 1/accuracy) in bounded memory per group."""
    return F.percentile_approx(F.col(value), 0.5, accuracy)


def top_k(df: DataFrame, k: int, measure: str, tie: str, ascending: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) measure, rounded to 12 places, ties to ``tie``."""
    m = F.round(F.col(measure).cast("double"), 12)
    order = m.asc_nulls_last() if ascending else m.desc_nulls_last()
    return df.orderBy(order, F.col(tie).asc()).limit(k)


def top_per_group(df: DataFrame, group_cols: list[str], measure: str, tie: str) -> DataFrame:
    """The row with the highest measure in each group, ties to the lowest ``tie`` value.

    ``row_number() == 1`` is planned with a partial window group limit before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc(), F.col(tie).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
