"""Whitening of embeddings by their leading principal components, found by contour integration.

Spark sums the covariance of all vectors, centred and exact. A table of its size, dimensions squared, is then
solved: an eigenvalue interval is cut into slices by counting eigenvalues on either side of a cut (the inertia of
the shifted covariance). In each slice, solves with complex shifts around it add up to a filter that keeps the
wanted directions, and a small eigenproblem inside that subspace separates them. The counts prove that no
component was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racemart.llm.vectors import matrix

#: Shifts on the upper half of a contour; the lower half mirrors them.
NODES = 8
#: Eigenvalues in one slice, at most, unless they lie too close to be parted.
SLICE = 8
EXACT = 2.0**53


def count_above(symmetric: np.ndarray, cut: float) -> int:
    """How many eigenvalues exceed ``cut``: the positive pivots of the shifted matrix, eliminated symmetrically.

    Each step takes the largest diagonal entry as its pivot or, where that is too small to be safe, the two by
    two block around the largest entry.
    """
    rest, above = symmetric - cut * np.eye(len(symmetric)), 0
    while len(rest):
        size = np.abs(rest)
        i, j = np.unravel_index(size.argmax(), size.shape)
        k = int(size.diagonal().argmax())
        pivot = [k] if size[k, k] >= 0.64 * size[i, j] else [i, j]
        block = rest[np.ix_(pivot, pivot)]
        above += int((np.linalg.eigvalsh(block) > 0).sum())
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - (side @ np.linalg.solve(block, side.T) if block.any() else 0)
    return above


def _filtered(symmetric: np.ndarray, low: float, high: float, start: np.ndarray) -> np.ndarray:
    """``start`` without most of what belongs to eigenvalues outside the interval."""
    middle, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(start)
    for node, weight in zip(*np.polynomial.legendre.leggauss(NODES), strict=True):
        turn = np.exp(0.5j * np.pi * (1 - node))
        solved = np.linalg.solve((middle + radius * turn) * np.eye(len(symmetric)) - symmetric, start)
        total += weight / 2 * (radius * turn * solved).real
    return total


def _inside(symmetric: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs in the interval, by falling eigenvalue."""
    scale = np.abs(symmetric).sum(axis=0).max()
    vectors, settled = np.random.default_rng(0).standard_normal((len(symmetric), min(len(symmetric), 2 * count + 8))), False
    for _ in range(100):
        basis = np.linalg.qr(_filtered(symmetric, low, high, vectors))[0]
        values, turned = np.linalg.eigh(basis.T @ symmetric @ basis)
        vectors = basis @ turned
        held = (values > low) & (values <= high)
        error = np.abs(symmetric @ vectors[:, held] - vectors[:, held] * values[held]).max(initial=0)
        good = held.sum() == count and error <= 1e-14 * len(symmetric) * scale
        if good and settled:  # one more pass than needed brings the vectors to full precision
            return values[held][::-1], vectors[:, held][:, ::-1]
        settled = good
    raise ArithmeticError(f"found {held.sum()} of {count} components between {low} and {high}")


def leading(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    scale = np.abs(symmetric).sum(axis=0).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((len(symmetric), 0))
    floor, top = 1e-12 * scale, 1.01 * scale
    count = min(count, count_above(symmetric, floor))
    low, high = floor, top
    while count_above(symmetric, low) != count and high - low > 1e-12 * scale:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(symmetric, middle) >= count else (low, middle)
    slices, found = [(low, top, count_above(symmetric, low))], []
    while slices:
        low, high, held = slices.pop()
        middle = (low + high) / 2
        if held > SLICE and high - low > 1e-9 * scale:
            upper = count_above(symmetric, middle) - count_above(symmetric, high)
            slices += [(low, middle, held - upper), (middle, high, upper)]
        elif held:
            found.append(_inside(symmetric, low, high, held))
    values, vectors = (np.concatenate(parts, axis=-1) for parts in zip(*found, strict=True)) if found else (np.empty(0), np.empty((len(symmetric), 0)))
    return values[:count], vectors[:, :count]


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with sums ``sums`` by dimension. ``explained`` is each component's share of the variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def _totals(vectors: DataFrame, parts: Callable[[pd.Series], np.ndarray], kind: str) -> np.ndarray:
    """Sums over all rows of the numbers that ``parts`` gives for a batch: as many as dimensions squared, at most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in batches:
            total = total + parts(frame.iloc[:, 0])
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    summed = vectors.mapInPandas(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return summed.toPandas().sort_values("place")["value"].to_numpy()


def _centred(vectors: pd.Series, centre: np.ndarray) -> np.ndarray:
    return matrix(vectors, len(centre)) - centre


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Mean and leading components of all vectors, which hold whole numbers (see ``vectors.whole``).

    Components that explain nothing but rounding error are left out, so a constant table has none. Shorter
    vectors are padded with zeros. Null vectors and null components must be gone, see ``vectors.usable``.
    """
    rows = vectors.select(F.col(vector_col).cast("array<long>"))
    n, width = rows.agg(F.count("*"), F.max(F.size(rows.columns[0]))).first()
    width = width or 0
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    sums = _totals(rows, lambda part: matrix(part, width).sum(axis=0), "long").astype(object)
    centre = np.array([round(s / n) for s in sums], np.int64)  # near the mean, so that products stay small

    def products(part: pd.Series) -> np.ndarray:
        off = _centred(part, centre)
        exact = len(off) * float(np.abs(off).max(initial=0)) ** 2 < EXACT
        return (off.astype(float).T @ off.astype(float)).astype(np.int64) if exact else off.T @ off

    squares = _totals(rows, products, "long").astype(object).reshape(width, width)
    off = sums - n * centre.astype(object)
    covariance = ((n * squares - np.outer(off, off)) / n**2).astype(float)
    values, vectors_ = leading(covariance, components)
    return Whitening(n, sums, vectors_, values, values / np.trace(covariance) if len(values) else values)


def whiten(vector: Column, fitted: Whitening) -> Column:
    """Struct of ``whitened``, one number per component, and ``deviation``.

    Whitened vectors have mean zero, variance one in each component and no correlation. ``deviation`` is the
    squared distance from the mean times n squared, an exact whole number, or null where it exceeds 64 bits.
    """
    n, sums = fitted.n, fitted.sums
    centre = np.array([round(s / n) for s in sums], np.int64) if n else np.zeros(0, np.int64)
    off = (sums - n * centre.astype(object)).astype(np.int64)
    scaled = fitted.components / np.sqrt(fitted.values)

    @F.pandas_udf("whitened array<double>, deviation long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            rows = _centred(series, centre)
            far = n * float(np.abs(rows).max(initial=0)) + n
            if len(centre) * far**2 < 2.0**62:
                deviation = pd.Series(((n * rows - off) ** 2).sum(axis=1), dtype="Int64")
            else:
                exact = ((n * rows.astype(object) - off.astype(object)) ** 2).sum(axis=1)
                deviation = pd.Series([int(d) if d < 2**63 else None for d in exact], dtype="Int64")
            yield pd.DataFrame({"whitened": list((rows - off / n) @ scaled), "deviation": deviation})

    return run(vector.cast("array<long>"))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity, zero without rows."""
    def products(part: pd.Series) -> np.ndarray:
        rows = np.column_stack([np.ones(len(part)), np.stack(part)]) if len(part) else np.zeros((0, 1))
        return rows.T @ rows

    total = _totals(whitened.select(column), products, "double")
    if total.size <= 1:
        return 0.0
    total = total.reshape(round(total.size**0.5), -1) / total[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)).max())
