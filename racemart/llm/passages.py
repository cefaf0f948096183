"""Removal of long passages that an earlier document already holds.

Every window of ``WINDOW`` consecutive words names one phrase inside it, the one with the smallest hash,
so equal windows name equal phrases. Phrases that only one text holds are dropped. The stretches of text
around the others are dealt by phrase into shards. Each shard compiles its passages, word by word, into an
Aho-Corasick automaton and streams its stretches through it, which finds every window that an earlier
document holds. A stretch meets only the automaton that can match it, so the work grows with the text.

A phrase that stands in very many texts, such as a common line, would bring more stretches than one task
can hold. Around such a phrase, windows are compared by a digest of all their words, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.sources.saved import saved

WINDOW, PHRASE = 50, 10
KEPT_WORDS = 500_000
#: Texts that a task takes apart at once.
PART_ROWS = 64
#: Words of distinct stretches that one automaton is compiled from, about.
SHARD_WORDS = 50_000
#: Stretches around one phrase that one automaton takes, at most.
SHARD_STRETCHES = 1_000
FACTORS = (2 * np.arange(PHRASE, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def stretches(words: list[bytes], codes: _Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase hash, first window and last window of each run of windows that name the same phrase."""
    own = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    phrases = np.zeros(len(own) - PHRASE + 1, np.uint64)
    for i in range(PHRASE):
        part = own[i : i + len(phrases)]
        phrases += (part ^ (part >> np.uint64(31))) * FACTORS[i]
    phrases = (phrases ^ (phrases >> np.uint64(33))) * FACTORS[3]
    view = np.lib.stride_tricks.sliding_window_view(phrases, WINDOW - PHRASE + 1)
    named = np.concatenate([view[at : at + 4096].argmin(axis=1) + np.arange(at, min(at + 4096, len(view))) for at in range(0, len(view), 4096)])
    first = np.concatenate([[0], np.flatnonzero(np.diff(named)) + 1])
    return phrases[named[first]].view(np.int64), first, np.concatenate([first[1:], [len(named)]]) - 1


def _parts(batches: Iterator[pd.Series | tuple[pd.Series, ...]]) -> Iterator[tuple[pd.Series, ...]]:
    """The same columns a few rows at a time, so that the words of a whole batch are never held together."""
    for columns in batches:
        columns = columns if isinstance(columns, tuple) else (columns,)
        for at in range(0, len(columns[0]), PART_ROWS):
            yield tuple(column.iloc[at : at + PART_ROWS] for column in columns)


def _phrases(texts: DataFrame) -> DataFrame:
    """The phrases that each text's windows name, once for each stretch."""
    @F.pandas_udf("array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = _Codes()
        for (series,) in _parts(batches):
            split = (text.encode().split() for text in series)
            yield pd.Series([stretches(words, codes)[0] if len(words) >= WINDOW else [] for words in split], dtype=object)

    return texts.select("digest", F.explode(run("text")).alias("phrase"))


def _surroundings(texts: DataFrame) -> DataFrame:
    """For each text with ``phrases`` to look at: the stretches of words around them, and which are around ``frequent`` ones."""
    kind = "array<struct<phrase:bigint,start:int,words:string,often:boolean>>"

    @F.pandas_udf(kind)
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        codes = _Codes()
        for series, wanted, frequent in _parts(batches):
            found = []
            for text, phrases, often in zip(series, wanted, frequent, strict=True):
                words, phrases, often = text.encode().split(), set(phrases.tolist()), set(often.tolist())
                found.append([
                    {"phrase": phrase, "start": start, "words": b" ".join(words[start : end + WINDOW]).decode(), "often": phrase in often}
                    for phrase, start, end in zip(*map(np.ndarray.tolist, stretches(words, codes)), strict=True) if phrase in phrases
                ])
            yield pd.Series(found, dtype=object)

    return texts.select("digest", "first", F.explode(run("text", "phrases", "frequent")).alias("s")).select("digest", "first", "s.*")


def _located_singly(crowded: DataFrame) -> DataFrame:
    """From distinct stretches: each window that an earlier document holds, found by a digest of its words."""
    @F.pandas_udf("array<binary>")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for (series,) in _parts(batches):
            split = (text.encode().split() for text in series)
            yield pd.Series([[xxhash.xxh3_128_digest(b" ".join(words[at : at + WINDOW])) for at in range(len(words) - WINDOW + 1)] for words in split], dtype=object)

    windows = crowded.select("phrase", "key", "first", F.posexplode(digests("words")).alias("low", "window"))
    held = windows.groupBy("window").agg(F.min("first").alias("owner"), F.max("first").alias("last")).where("owner < last")
    return windows.join(held, "window").where("first > owner").select("phrase", "key", "low", F.col("low") + WINDOW)


def _compile(passages: list[tuple[int, tuple[int, ...]]]) -> ahocorasick.Automaton:
    """Windows of the passages, which come by document, each with the first document that holds it."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for first, words in passages:
        for at in range(len(words) - WINDOW + 1):
            window = words[at : at + WINDOW]
            if automaton.get(window, None) is None:
                automaton.add_word(window, (first,))
    automaton.make_automaton()
    return automaton


def _located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From distinct stretches by phrase and document: the places that an earlier document holds."""
    def rows() -> Iterator[tuple[int, int, str, int]]:
        for frame in batches:
            yield from zip(frame["phrase"], frame["key"], frame["words"], frame["first"], strict=True)

    def search(held: list) -> pd.DataFrame:
        number: dict[str, int] = {}
        coded = [(first, tuple(number.setdefault(word, len(number) + 1) for word in words.split(" "))) for _, _, words, first in held]
        automaton, found = _compile(coded), []
        for (phrase, key, _, _), (first, words) in zip(held, coded, strict=True):
            ends = [end + 1 for end, (owner,) in automaton.iter(words) if owner < first]
            if ends:
                breaks = [0, *(np.flatnonzero(np.diff(ends) > 1) + 1).tolist(), len(ends)]
                found += [(phrase, key, ends[a] - WINDOW, ends[b - 1]) for a, b in zip(breaks, breaks[1:], strict=False)]
        return pd.DataFrame(found, columns=["phrase", "key", "low", "high"])

    held, size = [], 0
    for _, group in groupby(rows(), key=lambda row: row[0]):
        group = list(group)
        if len(group) > 1:  # else no other text comes close
            held += group
            size += sum(row[2].count(" ") for row in group)
        if size >= SHARD_WORDS:
            yield search(held)
            held, size = [], 0
    if held:
        yield search(held)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, its other words joined by spaces.

    A word goes if it lies in a window of 50 consecutive words that also starts in a document with a
    smaller id. Null, empty and short texts keep all their words. Rows with equal ids, or a null id,
    don't remove anything from each other; a null id counts as larger than all others.
    """
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), rank.alias("rank"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("digest"))
    # One text may stand in many documents; only the first of them is searched.
    firsts = rows.groupBy("digest").agg(F.min("rank").alias("first"))

    phrases = saved(_phrases(rows))
    code = F.xxhash64("digest")
    shared = phrases.groupBy("phrase").agg(F.min(code).alias("a"), F.max(code).alias("b"), F.count("*").alias("n")).where("a != b").select("phrase", "n")
    frequent = F.when(F.col("n") > SHARD_STRETCHES, F.col("phrase"))
    wanted = phrases.join(shared, "phrase").groupBy("digest").agg(
        F.collect_set("phrase").alias("phrases"), F.collect_set(frequent).alias("frequent")).join(firsts, "digest")
    texts = rows.select("digest", "rank", "text").join(wanted, "digest").where("rank = first")
    around = saved(_surroundings(texts).withColumn("key", F.xxhash64("words")))
    # At most one phrase for every SHARD_STRETCHES stretches, so few enough to broadcast.
    crowded = F.broadcast(saved(
        around.where("often").select("phrase", "key").distinct().groupBy("phrase").count().where(F.col("count") > SHARD_STRETCHES).select("phrase")))

    distinct = around.groupBy("phrase", "key", "words").agg(F.min("first").alias("first"))
    places = distinct.join(crowded, "phrase", "left_anti").repartition("phrase").sortWithinPartitions("phrase", "first").mapInPandas(
        _located, "phrase long, key long, low int, high int").union(_located_singly(distinct.join(crowded, "phrase")))
    whole = distinct.select("phrase", "key", F.col("first").alias("owner"))
    # Words are counted before the joins, which then shuffle no text.
    spots = around.withColumn("length", F.size(F.split("words", " "))).drop("words")
    placed = spots.join(places, ["phrase", "key"]).select("digest", F.col("start") + F.col("low"), F.col("start") + F.col("high"))
    later = spots.join(whole, ["phrase", "key"]).where("first > owner").select("digest", "start", F.col("start") + F.col("length"))

    gone = placed.union(later).toDF("digest", "low", "high").groupBy("digest").agg(F.collect_list(F.struct("low", "high")).alias("gone"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for series, copies, spans in _parts(batches):
            found = []
            for text, copy, gone in zip(series, copies, spans, strict=True):
                words = text.encode().split()
                keep = np.full(len(words), not copy or len(words) < WINDOW)
                for span in gone if gone is not None else ():
                    keep[span["low"] : span["high"]] = False
                kept = [word for word, stays in zip(words, keep.tolist(), strict=True) if stays]
                found.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(found, columns=["n_words", "n_removed", "kept"])

    joined = rows.join(firsts.join(gone, "digest", "left"), "digest")
    return joined.select("id", cut("text", F.col("rank") > F.col("first"), "gone").alias("cut")).select(F.col("id").alias(id_col), "cut.*")
