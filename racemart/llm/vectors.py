"""Vectors of whole numbers, whose sums and products are exact however Spark deals the rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector whose components are all finite numbers; false for a null vector."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine), F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pd.Series, width: int, kind: type = np.int64) -> np.ndarray:
    """One row per vector; shorter vectors are padded with zeros."""
    out = np.zeros((len(vectors), width), kind)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out
