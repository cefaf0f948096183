"""Licence notices in whole texts, found by an exact set-similarity join with notice templates.

Only DataFrame expressions run. Every text is read once: it leaves its word count, the places of fixed phrases
and, per block of text, the set of template words in it. Only these small sets are joined, equal ones once. Their
words are ordered by how many blocks hold them, rarest first. A block can hold enough of a template only if it has
one of the template's first few words (prefix filter), has enough template words at all (length filter) and still
can reach the threshold from where the two orders meet (positional filter). Only such pairs are compared in full.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.sources.saved import saved

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that count wherever a block holds enough of their words, in any order.
TEMPLATES = (
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("reserved", "all rights reserved"),
)

#: Blocks start at every STEP-th word and hold twice as many, so a notice of up to STEP words is whole in one.
STEP = 16

#: ASCII characters that are not part of a word. All beyond ASCII is.
BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def folded_words(text: Column) -> Column:
    """The words of a text in order, with A to Z in lower case; a null text has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), BREAKS + ascii_uppercase, " " * len(BREAKS) + ascii_lowercase)
    return F.array_remove(F.split(folded, " "), "")


def phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Each start of the phrase's words, counted from 0, with the label."""
    parts = phrase.split()
    firsts = F.filter(F.transform(words, lambda word, at: F.when(word == parts[0], at)), lambda at: at.isNotNull())
    whole = F.filter(firsts, lambda at: F.slice(words, at + 1, len(parts)) == F.array(*map(F.lit, parts)))
    found = F.transform(whole, lambda at: F.struct(at.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.array_contains(words, parts[0]), found).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))


def word_sets(words: Column, vocabulary: list[str], fewest: int) -> Column:
    """The distinct sets of at least ``fewest`` words of the vocabulary in a block, each joined by spaces."""
    known = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STEP))
    sets = F.filter(F.transform(starts, lambda at: F.array_intersect(known, F.slice(words, at, 2 * STEP))), lambda held: F.size(held) >= fewest)
    return F.array_distinct(F.transform(sets, lambda held: F.array_join(held, " ")))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """One row per document: words, phrase places, labels and the best share of a template found.

    Columns: id, ``n_words``, ``places`` (array of start and label), ``labels`` (sorted, distinct),
    ``score``. An empty or null text has no words, no labels and score 0. Rows that share an id each
    keep their own words and places and get the template labels of them all. Templates longer than
    ``STEP`` words are refused, as a block could miss them.
    """
    if long := [text for _, text in templates if len(text.split()) > STEP]:
        raise ValueError(f"templates of more than {STEP} words: {long}")
    vocabulary = sorted({word for _, text in templates for word in text.split()})
    enough = lambda words: math.ceil(threshold * len(words) - 1e-9)
    fewest = min((enough(set(text.split())) for _, text in templates), default=1)
    words = F.col("words")
    nowhere = F.array().cast("array<struct<start:bigint,label:string>>")
    texts = saved(docs.select(F.col(id_col).alias("id"), folded_words(F.col(text_col)).alias("words")).select(
        "id", F.size(words).cast("long").alias("n_words"),
        F.concat(nowhere, *[phrase_places(words, phrase, label) for phrase, label in phrases.items()]).alias("places"),
        word_sets(words, vocabulary, fewest).alias("blocks")))
    blocks = texts.select("id", F.explode("blocks").alias("words"))
    sets = saved(blocks.groupBy("words").count().select(F.split("words", " ").alias("block"), "words", "count"))
    seen = sets.select(F.explode("block").alias("word"), "count").groupBy("word").agg(F.sum("count").alias("count"))
    counts = {row["word"]: row["count"] for row in seen.collect()}  # at most one row per template word
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    index = []
    for label, text in templates:
        own = sorted(set(text.split()), key=order.index)
        needed = enough(own)
        index += [F.struct(*map(F.lit, (word, at, label, own, needed))) for at, word in enumerate(own[: len(own) - needed + 1])]
    # Intersecting from the ordered list leaves a block's words rarest first.
    ordered = F.array(*[F.lit(word) for word in order]).cast("array<string>")
    held = sets.select("words", F.array_intersect(ordered, "block").alias("block")).select(
        "words", "block", F.posexplode("block").alias("place", "word"))
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*index).cast(
        "array<struct<word:string,at:int,label:string,template:array<string>,needed:int>>")))
    left = F.least(F.size("template") - F.col("at"), F.size("block") - F.col("place"))
    shared = F.size(F.array_intersect("block", "template"))
    similar = (
        held.join(F.broadcast(prefixes), "word")  # a few rows per template
        .where(F.size("block") >= F.col("needed"))
        .where(left + F.least("at", "place") >= F.col("needed"))
        .where(shared >= F.col("needed"))
        .groupBy("words")
        .agg(F.collect_set("label").alias("notices"), F.max(shared / F.size("template")).alias("share"))
    )
    notices = blocks.join(similar, "words").groupBy(F.col("id").alias("notice_id")).agg(
        F.flatten(F.collect_set("notices")).alias("notices"), F.max("share").alias("share"))

    nothing = F.array().cast("array<string>")
    return texts.drop("blocks").join(notices, F.col("id").eqNullSafe(F.col("notice_id")), "left").select(
        F.col("id").alias(id_col), "n_words", "places",
        F.array_sort(F.array_union(F.col("places.label"), F.coalesce("notices", nothing))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
