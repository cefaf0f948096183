"""A uniform shuffle of rows into shards of exact size, by DataFrame operations.

How many rows of each input partition go to each shard follows the multivariate hypergeometric law of a
uniform shuffle, drawn once as a matrix of counts. Rows are permuted within their partition and cut by
those counts, exchanged, and permuted again within their shard.
"""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racemart.sources.saved import saved

#: Rows that one task numbers, about.
BUCKET = 20_000


def _hypergeometric(random: Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good: inversion outwards from the mode."""
    low, high = max(0, draws - bad), min(draws, good)
    lower = upper = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    down = up = math.exp(choose(good, lower) + choose(bad, draws - lower) - choose(good + bad, draws))
    rest = random.random() - down
    at = lower
    while rest > 0 and (lower > low or upper < high):
        if upper < high:
            up *= (good - upper) * (draws - upper) / ((upper + 1) * (bad - draws + upper + 1))
            upper, at, rest = upper + 1, upper + 1, rest - up
        if rest > 0 and lower > low:
            down *= lower * (bad - draws + lower) / ((good - lower + 1) * (draws - lower + 1))
            lower, at, rest = lower - 1, lower - 1, rest - down
    return at


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; shard sizes differ by one at most."""
    random, total = Random(seed), sum(sizes)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for size in sizes:
        row, free = [], sum(room)
        for place in room:
            free -= place
            row.append(_hypergeometric(random, place, free, size) if size else 0)
            size -= row[-1]
        room = [place - taken for place, taken in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """All rows and columns, with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    An input column of either name is replaced. Values play no part, so null, repeated and equal rows are
    dealt like any others; an empty table stays empty. The driver holds one list of counts per partition.
    """
    rows = rows.drop("shard", "slot")
    own = F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row")
    # The number of a row holds its partition above bit 33 and its place there after the first permutation.
    local = rows.select(own, F.rand(seed).alias("r")).sortWithinPartitions("r").select("row", F.monotonically_increasing_id().alias("n"))
    local = saved(local).select("row", "n", F.shiftright("n", 33).alias("part"), F.col("n").bitwiseAND(F.lit(2**33 - 1)).alias("place"))
    counts = sorted((r["part"], r["count"]) for r in local.groupBy("part").count().collect())
    matrix = communication_matrix([count for _, count in counts], shards, seed)
    ends = [(part, [sum(row[: i + 1]) for i in range(shards)]) for (part, _), row in zip(counts, matrix, strict=True)]
    cuts = rows.sparkSession.createDataFrame(ends, "part long, ends array<long>")

    total = sum(count for _, count in counts)
    bits = max(1, math.ceil(math.log2(max(1, total / shards / BUCKET))))
    again = F.xxhash64("n", F.lit(seed))
    dealt = local.join(F.broadcast(cuts), "part").select(  # as large as the list that the driver holds anyway
        "row", "n", again.alias("again"), F.shiftrightunsigned(again, 64 - bits).alias("bucket"),
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "bucket").orderBy("again", "n")
    return dealt.withColumn("rank", F.row_number().over(order)).join(offsets, ["shard", "bucket"]).select(
        "row", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")).select("row.*", "shard", "slot")
