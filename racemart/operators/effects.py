"""Two-way effects: how much of a value belongs to each of two things that always occur together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.sources.saved import saved


def two_way_effects(rows: DataFrame, left: list[str], right: list[str], value: str, tolerance: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """Fit ``value`` as ``mean + left effect + right effect`` by least squares, each squared effect penalised once.

    One row per pair of keys that occur together: the keys, ``n`` rows, ``mean``, ``left_effect``, ``right_effect``.
    Rows with a null value or key are left out. The left effects follow from the right ones in closed form, so only
    those are solved for, by conjugate gradients. A round joins the table of pairs to the effects and adds up by
    key; only sums over all keys reach the driver. Raises ``ArithmeticError`` if ``max_rounds`` don't suffice.
    """
    known = F.lit(True)
    for name in (*left, *right, value):
        known &= F.col(name).isNotNull()
    pairs = rows.where(known).groupBy(*left, *right).agg(F.count("*").alias("n"), F.sum(F.col(value).cast("double")).alias("total"))
    sizes = pairs.groupBy(*left).agg((F.sum("n") + 1).alias("size"))
    pairs = saved(pairs.join(sizes, left))
    share = F.sum(F.col("n") / F.col("size"))  # of a right key, or of all: what the mean moves with

    def by_left(x: Column, frame: DataFrame) -> DataFrame:
        """Sum of ``x`` over the pairs of each left key, shrunk by its size."""
        return frame.groupBy(*left).agg((F.sum(x) / F.first("size")).alias("shrunk"))

    def pulled(x: Column, frame: DataFrame) -> DataFrame:
        """What the left effects that answer to ``x`` take away from each right key."""
        return pairs.join(by_left(x, frame), left).groupBy(*right).agg(F.sum(F.col("n") * F.col("shrunk")).alias("pulled"))

    start = pairs.groupBy(*right).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), share.alias("g")).join(pulled(F.col("total"), pairs), right)
    weight, first = pairs.agg(share, F.sum(F.col("total") / F.col("size"))).first()
    if not weight:
        return pairs.select(*left, *right, "n", *[F.lit(None).cast("double").alias(c) for c in ("mean", "left_effect", "right_effect")])
    r = F.col("total") - F.col("pulled") - first / weight * F.col("g")
    state = saved(start.select(*right, "n", "g", F.lit(0.0).alias("x"), r.alias("r"), (r / (F.col("n") + 1)).alias("p")))
    dot = lambda a, b: F.sum(F.col(a) * F.col(b) / (F.col("n") + 1))
    error, along = state.agg(dot("r", "r"), F.sum(F.col("p") * F.col("g"))).first()
    begin = error
    for _ in range(max_rounds):
        if error <= tolerance**2 * begin:
            break
        held = pairs.join(state.select(*right, "p"), right)
        q = (F.col("n") + 1) * F.col("p") - F.col("pulled") - along / weight * F.col("g")
        state = saved(state.join(pulled(F.col("n") * F.col("p"), held), right).select(*right, "n", "g", "x", "r", "p", q.alias("q")))
        # The error is read anew each round: carried on, its rounding would outgrow it.
        error, pq, rq, qq, gr, gq = state.agg(
            dot("r", "r"), F.sum(F.col("p") * F.col("q")), dot("r", "q"), dot("q", "q"), dot("g", "r"), dot("g", "q")).first()
        step = error / pq
        before, error = error, max(error - 2 * step * rq + step**2 * qq, 0.0)
        turn = error / before
        left_over = F.col("r") - step * F.col("q")
        along = gr - step * gq + turn * along
        state = state.select(*right, "n", "g", (F.col("x") + step * F.col("p")).alias("x"), left_over.alias("r"),
                             (left_over / (F.col("n") + 1) + turn * F.col("p")).alias("p"))
    else:
        raise ArithmeticError(f"effects not settled after {max_rounds} rounds")
    fitted = saved(pairs.join(state.select(*right, F.col("x").alias("right_effect")), right))
    rest = F.col("total") - F.col("n") * F.col("right_effect")
    mean = fitted.agg(F.sum(rest / F.col("size"))).first()[0] / weight
    own = by_left(rest - F.col("n") * mean, fitted).withColumnRenamed("shrunk", "left_effect")
    return fitted.join(own, left).select(*left, *right, "n", F.lit(mean).alias("mean"), "left_effect", "right_effect")
