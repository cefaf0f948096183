"""Benchmark passages inside training documents.

Each benchmark item is compared with windows of its own length in words, or with the whole text if that
is shorter. A window's SimHash must lie within ``RADIUS`` bits of the item's. Blocks of bits find all such
items: if all bytes differed in more than an eighth of the radius, the whole would be further away. The
similarity of the pair's weighted word shingles then decides, a shingle's weight being how often it occurs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
SHINGLE = 5
RADIUS = 24
KEPT_WORDS = 500_000
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 5_000

BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class _Words(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code

    def shingles(self, text: str | None) -> tuple[np.ndarray, int]:
        """Codes of all runs of five words, or of the whole text if it is shorter; and the number of words."""
        found = WORD.findall((text or "").lower())
        codes = np.fromiter(map(self.__getitem__, found), np.uint64, len(found))
        size = min(SHINGLE, len(codes))
        total = np.zeros(len(codes) - size + 1 if size else 0, np.uint64)
        for i in range(size):
            total += (codes[i : i + len(total)] ^ (codes[i : i + len(total)] >> np.uint64(29))) * FACTORS[i]
        total ^= total >> np.uint64(32)
        return total * FACTORS[0], len(codes)


def _simhash(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of runs of ``size`` shingles: bits set in more than half of them. Eight bytes a row."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits((sums[starts + size] - sums[starts]) * 2 > size, axis=1)


class Index:
    """Benchmark items by length, with their fingerprints in blocks of bits."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float):
        self.similarity, self.by_size = similarity, {}
        words = _Words()
        for item, text in items:
            codes, n = words.shingles(text)
            if n:
                self.by_size.setdefault((n, len(codes)), []).append((item, Counter(codes.tolist()), _simhash(codes, np.zeros(1, int), len(codes))[0]))
        self.known = np.unique(np.array([c for group in self.by_size.values() for _, own, _ in group for c in own], np.uint64))
        #: Which of the known shingles stand in items of each length.
        self.held = {key: np.isin(self.known, np.array([c for _, own, _ in group for c in own], np.uint64)) for key, group in self.by_size.items()}
        self.blocks = {key: np.array([prints for _, _, prints in group]) for key, group in self.by_size.items()}

    def near(self, key: tuple[int, int], prints: np.ndarray) -> list[int]:
        """Items of this length within the radius, of those with a byte that differs in few enough bits."""
        distance = BYTE_DISTANCE[self.blocks[key], prints]
        some = np.nonzero((distance <= RADIUS // 8).any(axis=1))[0]
        return some[distance[some].sum(axis=1, dtype=np.int32) <= RADIUS].tolist()

    def find(self, words: _Words, text: str | None) -> dict[int, tuple[float, int]]:
        """For each item found: its highest similarity and the word where that window starts."""
        codes, n = words.shingles(text)
        if not n or not len(self.known):
            return {}
        place = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        shared = self.known[place] == codes
        if not shared.any():
            return {}
        best: dict[int, tuple[float, int]] = {}
        for (size, length), group in self.by_size.items():
            span, least = min(length, len(codes)), self.similarity * length - 1e-9
            if span < least or (size < SHINGLE and size != n):
                continue
            # A window can reach the similarity only if it shares that part of an item's shingles.
            before = np.concatenate([[0], np.cumsum(shared & self.held[size, length][place])])
            starts = np.nonzero(before[span:] - before[:-span] >= least)[0]
            if not len(starts):
                continue
            first, last = starts[0], starts[-1] + span
            for start, prints in zip(starts.tolist(), _simhash(codes[first:last], starts - first, span), strict=True):
                window = None
                for i in self.near((size, length), prints):
                    item, own, _ = group[i]
                    window = window or Counter(codes[start : start + span].tolist())
                    both = (window & own).total()
                    score = both / (length + span - both)
                    if score >= self.similarity and score > best.get(item, (0, 0))[0]:
                        best[item] = (score, start)
        return best


def _searched(index: Broadcast):
    @F.pandas_udf("array<struct<item:bigint,similarity:double,start:bigint>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Words()
        for texts in batches:
            found = [index.value.find(words, text) for text in texts]
            yield pd.Series([[{"item": i, "similarity": s, "start": at} for i, (s, at) in sorted(x.items())] for x in found], dtype=object)

    return run


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", similarity: float = 0.8, into: str = "leaks",
) -> DataFrame:
    """All rows and columns, with ``leaks``: the items found in the row's text, each an ``item``, the
    highest ``similarity`` of a window and the word where it ``start``s.

    Case and punctuation do not count. An item of under five words is one shingle and matches only a
    document of just these words. Items and texts without words match nothing. An input column named
    ``leaks`` is replaced. Benchmarks are searched for in blocks of ``BLOCK_ITEMS`` items.
    """
    items = iter(benchmark.select(F.col(item_col).cast("long"), item_text_col).distinct().toLocalIterator())
    context, found = docs.sparkSession.sparkContext, []
    while (block := [tuple(row) for row in islice(items, BLOCK_ITEMS)]) or not found:
        found.append(_searched(context.broadcast(Index(block, similarity)))(text_col))
    return docs.withColumn(into, F.concat(*found))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document and item found in it: id, ``item_id``, ``similarity`` and ``start``.

    Options are those of ``mark_benchmark_passages``. Repeated rows each give their own rows.
    """
    marked = mark_benchmark_passages(docs, benchmark, **options, into="leaks")
    return marked.select(id_col, F.explode("leaks").alias("leak")).select(
        id_col, F.col("leak.item").alias("item_id"), "leak.similarity", "leak.start")
