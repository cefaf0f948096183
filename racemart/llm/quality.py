"""Quality rules as a short-circuit cascade, by DataFrame expressions.

A document is rejected by the first rule that fails it, and later rules are not evaluated for it. Which
documents pass does not depend on the order, only the cost does. So each rule's cost and selectivity are
measured on a small sample, and rules run by rejections per second, highest first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points that are not white space."""
    return F.length(F.regexp_replace(text, BLANKS, "")).cast("long")


def n_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def n_repeat_words(tokens: Column, size: int = 8) -> Column:
    """Words that lie in a window of ``size`` words which the text holds more than once.

    Only texts with a repeated window sort them. Equal windows then stand side by side; their starts are
    put in order, and each adds the words up to the next start, ``size`` at most.
    """
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - size + 1)).otherwise(F.array().cast("array<int>"))
    keys = F.transform(starts, lambda at: F.xxhash64(F.slice(tokens, at, size)))

    def count(keys: Column) -> Column:
        def covered(ordered: Column) -> Column:
            same = lambda x, at: F.get(ordered, at)["key"].eqNullSafe(x["key"])
            twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

            def total(places: Column) -> Column:
                gaps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(size)), F.lit(size)))
                return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

            return _let(F.sort_array(F.transform(twice, lambda x: x["at"])), total)

        ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(ordered, covered))

    return _let(keys, count).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def default_rules(text: Column, tokens: Column) -> dict[str, Column]:
    """Conditions that reject a text, given its words. Natural prose in any language is far from all of them."""
    size = F.greatest(F.length(text), F.lit(1))
    return {
        "few_words": F.size(tokens) < 20,
        "symbols": n_symbols(text) > 0.1 * size,
        "word_length": ~(word_chars(text) / F.greatest(F.size(tokens), F.lit(1))).between(2, 20),
        "digits": F.length(F.regexp_replace(text, "[^0-9]+", "")) > 0.3 * size,
        "no_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")) < 0.5 * word_chars(text),
        "repeated_lines": n_dup_lines(text) > 0.5 * F.size(F.split(text, "\n", -1)),
        "repeated_words": 100 * n_repeat_words(tokens) > 30 * F.size(tokens),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 500) -> list[str]:
    """Rule names by rejections per second over a sample of ``sample_rows`` rows at most; ties by name."""
    sample = docs.limit(sample_rows).cache()
    sample.count()
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame, text_col: str = "text", rules: Callable[[Column, Column], dict[str, Column]] = default_rules, sample_rows: int = 500) -> DataFrame:
    """All rows and columns, with ``rejected_by``: the first rule that rejects the row, or null.

    ``rules`` makes the conditions from a text and its words. A null text is judged as an empty one. An
    input column named ``rejected_by`` is replaced. The sample only sets the order of rules, so which rows
    are rejected is the same for every sample.
    """
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "rejected_by"]).alias("row")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(own, text.alias("text"), words(text).alias("words"))
    named, cascade = rules(F.col("text"), F.col("words")), F
    for name in order_rules(rows, named, sample_rows):
        cascade = cascade.when(named[name], name)
    return rows.select("row", cascade.alias("verdict")).select("row.*", F.col("verdict").alias("rejected_by"))
