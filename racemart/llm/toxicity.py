"""Toxic documents by a chain of linear classifiers over words and word beginnings.

Each category has a logistic regression. It also gets the probabilities of the categories before it:
when trained, those that models fitted without the document gave (out-of-fold), so that it learns how
far to trust them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6)
KEPT_WORDS = 500_000


def _features(word: str) -> set[str]:
    """A word and its beginnings, which many languages inflect behind; beginnings end in ``*``."""
    return {word} | {word[:n] + "*" for n in PREFIXES if len(word) > n}


@dataclass(frozen=True)
class Chain:
    """Feature names and, per category in order, weights: intercept, features, earlier categories."""

    categories: tuple[str, ...]
    features: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def probabilities(self, active: list[int]) -> list[float]:
        found: list[float] = []
        own = [i + 1 for i in active]
        for weights in self.weights:
            score = weights[0] + weights[own].sum() + float(np.dot(weights[len(self.features) + 1 :], found))
            found.append(float(1 / (1 + np.exp(-np.clip(score, -30, 30)))))
        return found


class _Active(dict):
    """Places of a word's known features; most words have none."""

    def __init__(self, features: tuple[str, ...]):
        super().__init__()
        self.place = {name: i for i, name in enumerate(features)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = tuple(self.place[name] for name in _features(word) if name in self.place)
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted({i for word in set(WORD.findall((text or "").lower())) for i in self[word]})


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Newton steps on the penalised likelihood; the intercept is free. One class only gives its rate."""
    x = np.hstack([np.ones((len(x), 1)), x])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_chain(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = 8_000, max_features: int = 300, min_docs: int = 4, folds: int = 5, ridge: float = 1.0,
) -> Chain:
    """Fit a chain on at most ``max_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has the id and one 0/1 column per category, in chain order; rows with a null are left
    out. Each category contributes its ``max_features`` most telling features that occur in ``min_docs``
    sampled documents or more. Without labelled rows every probability is near 0.
    """
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)]).dropna()
    drawn = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id", F.lit(1)), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(drawn), "id")  # max_rows rows of a few numbers

    @F.pandas_udf("array<string>")
    def names(series: pd.Series) -> pd.Series:
        return series.map(lambda text: sorted({f for word in set(WORD.findall((text or "").lower())) for f in _features(word)}))

    targets = [f"y{i}" for i in range(len(categories))]
    totals = drawn.agg(F.count("*"), *[F.sum(y) for y in targets]).first()
    rows = float(totals[0]) or 1.0
    counts = sample.select(F.explode(names("text")).alias("name"), *targets).groupBy("name").agg(
        F.count("*").alias("n"), *[F.sum(y).alias(y) for y in targets]).where(F.col("n") >= min_docs)
    chosen: set[str] = set()
    for y, positive in zip(targets, totals[1:], strict=True):
        expected = F.col("n") * ((positive or 0) / rows)
        telling = F.abs(F.col(y) - expected) / F.sqrt(expected + 1)
        chosen |= {row[0] for row in counts.orderBy(telling.desc(), "name").limit(max_features).select("name").collect()}
    features = tuple(sorted(chosen))

    @F.pandas_udf("array<int>")
    def active(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookup = _Active(features)
        for series in batches:
            yield series.map(lookup.of)

    matrix = sample.select("id", active("text").alias("active"), *targets).toPandas().sort_values("id")
    x = np.zeros((len(matrix), len(features)))
    for row, places in enumerate(matrix["active"]):
        x[row, list(places)] = 1
    fold, weights = np.arange(len(x)) % folds, []
    for y in targets:
        truth, unseen = matrix[y].to_numpy(float), np.zeros(len(x))
        if not len(x):
            weights.append(np.concatenate([[-30.0], np.zeros(len(features) + len(weights))]))
            continue
        for k in range(folds):
            part = _logistic(x[fold != k], truth[fold != k], ridge)
            unseen[fold == k] = 1 / (1 + np.exp(-np.clip(part[0] + x[fold == k] @ part[1:], -30, 30)))
        weights.append(_logistic(x, truth, ridge))
        x = np.hstack([x, unseen[:, None]])
    return Chain(tuple(categories), features, tuple(weights))


def toxicity(text: Column, chain: Chain) -> Column:
    """Struct with the probability of each category; a text without words gets that of an unmarked text."""
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookup = _Active(chain.features)
        for texts in batches:
            yield texts.map(lambda text: chain.probabilities(lookup.of(text)))

    return run(text)
