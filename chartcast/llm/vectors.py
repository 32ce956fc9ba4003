"""Embedding columns: which vectors are usable, and how they become matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every entry is a finite number."""
    finite = lambda entry: F.coalesce(F.abs(entry) < F.lit(float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled(vector: Column, factor: int, offset: int = 0) -> Column:
    """The vector as whole numbers: ``floor(factor * entry) + offset``."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * factor) + F.lit(offset))


def dimensions(df: DataFrame, vector: str) -> int:
    """Length of the longest vector; shorter ones count as if zeros followed."""
    return df.agg(F.max(F.size(vector))).first()[0] or 1


def matrix(vectors: pd.Series, width: int, fill: int = 0) -> np.ndarray:
    """One row of whole numbers per vector."""
    rows = np.full((len(vectors), width), fill, dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows
