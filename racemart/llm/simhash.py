"""Near-duplicate documents by 64-bit SimHash fingerprints and pivot distance tables.

Fingerprints are compared only if two of their five blocks of bits agree, which holds for every pair
within three bits. Each fingerprint carries its distances to fixed reference fingerprints (pivots). By
the triangle inequality, a pair whose distances to any pivot differ by more than the radius is further
apart than that, so it is discarded before its bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.llm.components import components
from racemart.sources.saved import saved

SEED = 42
PIVOTS = tuple(Random(SEED).getrandbits(64) - 2**63 for _ in range(16))
CHUNK = 1 << 14


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes fold and split by ASCII only
    shingles = zip(*(words[i:] for i in range(size)), strict=False) if len(words) >= size else [words] * bool(words)
    ones, total, digest = np.zeros(64, np.int64), 0, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), "<u8")
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
        total += len(part)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, size: int = 3) -> Column:
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, size) for text in texts], dtype="int64")

    return run(text)


def _masks(radius: int) -> list[int]:
    """Bits that must agree: every two of radius + 2 blocks, since radius bits spoil at most radius blocks."""
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in pairwise(cuts)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _pivot_table(code: Column) -> list[Column]:
    """Distances to the pivots, eight to a long."""
    packed = []
    for k in range(0, len(PIVOTS), 8):
        total = F.lit(0).cast("long")
        for i, pivot in enumerate(PIVOTS[k : k + 8]):
            total = total.bitwiseOR(F.shiftleft(F.bit_count(code.bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
        packed.append(total.alias(f"pivots{k // 8}"))
    return packed


def _within(radius: int, a: str, b: str) -> Column:
    """The largest difference of pivot distances first, then the bits themselves."""
    gaps = [
        F.abs(F.shiftright(F.col(f"{a}.pivots{k // 8}"), 8 * (k % 8)).bitwiseAND(F.lit(255))
              - F.shiftright(F.col(f"{b}.pivots{k // 8}"), 8 * (k % 8)).bitwiseAND(F.lit(255)))
        for k in range(len(PIVOTS))
    ]
    near = F.bit_count(F.col(f"{a}.code").bitwiseXOR(F.col(f"{b}.code"))) <= radius
    return F.when(F.greatest(*gaps) > radius, False).otherwise(near)


def link_near(codes: DataFrame, radius: int = 3) -> DataFrame:
    """The smallest fingerprint that each one reaches by links: columns ``node``, ``component``.

    ``codes`` has distinct fingerprints ``code`` and ``first``, which says whom to try as a centre first.
    Fingerprints that reach no smaller one have no row. Links within a dense group are not all listed:
    first every fingerprint is compared with one centre per block pair. Then, in each block pair, those
    outside the most frequent component so found are compared with all others. Any link still missing
    would lie inside one component, where it changes nothing.
    """
    keys = F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(mask)) for mask in _masks(radius)]))
    table = codes.select("code", "first", *_pivot_table(F.col("code")))
    keyed = table.select("*", keys.alias("mask", "bits"))
    hubs = (
        keyed.groupBy("mask", "bits")
        .agg(F.min_by(F.struct(*table.columns), F.struct("first", "code")).alias("hub"), F.count("*").alias("n"))
        .where("n > 1").select("mask", "bits", "hub.*")
    )
    ends = F.col("a.code").alias("a"), F.col("b.code").alias("b")
    stars = keyed.alias("a").join(hubs.alias("b"), ["mask", "bits"])
    stars = saved(stars.where((ends[0] != ends[1]) & _within(radius, "a", "b")).select(*ends).distinct())
    found = components(stars).withColumnRenamed("node", "code")
    known = keyed.join(found, "code", "left").withColumn("component", F.coalesce("component", "code"))
    main = (
        known.groupBy("mask", "bits", "component").count()
        .groupBy("mask", "bits").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    mixed = saved(known.join(main, ["mask", "bits"]))
    across = mixed.where(F.col("component") != F.col("main")).alias("a").join(mixed.alias("b"), ["mask", "bits"])
    across = across.where((F.col("a.component") != F.col("b.component")) & _within(radius, "a", "b")).select(*ends)
    return components(stars.union(across))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, radius: int = 3
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (signed long) and ``component_id``, the smallest id in reach.

    ``group`` tells components apart even where they share an id, and ``text_hash`` the texts of one id.
    Texts without words (null, empty, blank) have fingerprint 0 and are linked like any other. Repeated
    rows stay and share a component. A component of null ids alone has a null ``component_id``.
    """
    rows = saved(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), size).alias("fingerprint"),
                             F.xxhash64(text_col).alias("text_hash")))
    codes = saved(rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min("id").alias("first")))
    classes = codes.join(link_near(codes, radius).withColumnRenamed("node", "code"), "code", "left")
    classes = classes.select("code", "first", F.coalesce("component", "code").alias("component"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "component").select("code", "component_id", F.col("component").alias("group"))
    return rows.join(named, F.col("fingerprint") == F.col("code")).select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "group", "text_hash")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, all columns, of one document from each group of near copies: the one with the smallest id.

    A row with a null id gives way to any other. Of texts that share the smallest id, the one with the smallest
    hash stays; different texts that share an id but lie in different groups all stay. Repeated rows become one.
    """
    late = F.xxhash64(F.coalesce(text_col, F.lit(""))).bitwiseAND(F.lit(2**62 - 1)) + 2**62
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), late).alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    stays = near_duplicates(keyed, "key", "text").groupBy("group").agg(F.min(F.struct("key", "text_hash")).alias("first")).select("first.*")
    hashed = keyed.select("key", F.xxhash64("text").alias("text_hash"), "row")
    return hashed.join(stays, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")
