"""Whitening of embeddings, from exact cross-products that are counted bit by bit.

Entries become whole numbers. Within a batch of rows each dimension is shifted to start at
zero and cut into bit planes, and a plane's bits of 64 rows fill one word. The cross-product
of two dimensions is then a weighted sum of bit counts, ``2 ** (p + q)`` times the ones that
plane p of one and plane q of the other share. All sums are exact at any number of rows, and
so is the covariance, which is centred with whole numbers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.llm.tables import read
from chartcast.llm.vectors import dimensions, is_finite, matrix, scaled

SCALE = 64
OFFSET = 1_000_000
# A component with less than this share of the variance is rounding noise and can't be scaled.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Exact sums over ``n`` vectors, and the directions and eigenvalues found from them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def shared_ones(planes: np.ndarray) -> np.ndarray:
    """For every two rows of words, how many bits both have set."""
    ones = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for k, plane in enumerate(planes):
        ones[k, k:] = ones[k:, k] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    return ones


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact cross-products (Python integers) of the columns of a matrix of whole numbers."""
    n, width = values.shape
    base = values.min(axis=0)
    # A last column of ones brings in the columns' sums.
    shifted = np.column_stack([values - base, np.ones(n, dtype=np.int64)])
    bits = int(shifted.max()).bit_length()
    planes = np.stack([shifted.T >> bit & 1 for bit in range(bits)]).astype(np.uint8)
    words = np.packbits(np.pad(planes, [(0, 0), (0, 0), (0, -n % 64)]), axis=-1).view(np.uint64)
    ones = shared_ones(words.reshape(bits * (width + 1), -1)).reshape(bits, width + 1, bits, width + 1)
    total = np.zeros((width + 1, width + 1), dtype=object)
    for weight in range(2 * bits - 1):
        pairs = [ones[p, :, weight - p] for p in range(bits) if 0 <= weight - p < bits]
        total += sum(pairs).astype(object) << weight
    base, sums = base.astype(object), total[-1, :-1]
    return total[:-1, :-1] + np.outer(base, sums) + np.outer(sums, base) + n * np.outer(base, base)


def summed(df: DataFrame, vector: Column, width: int, products, value_type: str) -> np.ndarray:
    """Add up ``products`` (a symmetric matrix per batch of rows) over all rows, one small matrix per task."""
    upper = np.triu_indices(width)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(products(frame["v"]) for frame in frames if len(frame))
        if isinstance(total, np.ndarray):
            values = total[upper]
            yield pd.DataFrame({"i": upper[0], "j": upper[1], "value": map(Decimal, values) if total.dtype == object else values})

    rows = df.select(vector.alias("v")).mapInPandas(partial, f"i int, j int, value {value_type}")
    out = np.zeros((width, width), dtype=object)
    for row in rows.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[row.i, row.j] = out[row.j, row.i] = int(row.value) if value_type.startswith("decimal") else row.value
    return out


def fit_whitening(df: DataFrame, entries: str, width: int, fill: int = OFFSET) -> Whitening | None:
    """Fit to all vectors of whole numbers in ``entries``; None if there are none."""

    def products(vectors: pd.Series) -> np.ndarray:
        return cross_products(np.column_stack([matrix(vectors, width, fill), np.ones(len(vectors), dtype=np.int64)]))

    exact = summed(df, F.col(entries), width + 1, products, "decimal(38,0)")
    n, sums = exact[-1, -1], exact[-1, :-1]
    if not n:
        return None
    covariance = ((n * exact[:-1, :-1] - np.outer(sums, sums)) / n**2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    falling = [k for k in np.argsort(-variances, kind="stable") if variances[k] > LEAST_SHARE * total]
    return Whitening(n, sums, directions[:, falling], variances[falling], total)


def whitened(entries: Column, fitted: Whitening, components: int, fill: int = OFFSET) -> Column:
    """Struct of the exact squared ``deviation`` of n times the vector from the sums, and its ``whitened`` components."""
    n, sums, width = fitted.n, fitted.sums.astype(np.int64), len(fitted.sums)
    project = fitted.directions[:, :components] / np.sqrt(fitted.variances[:components])

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def apply(vectors: pd.Series) -> pd.DataFrame:
        centred = n * matrix(vectors, width, fill) - sums
        values = (centred / n) @ project
        if width * float(np.abs(centred).max(initial=0)) ** 2 >= 2.0**63:
            centred = centred.astype(object)
        squares = (centred * centred).sum(axis=1).tolist()
        return pd.DataFrame({"deviation": map(Decimal, squares), "whitened": list(values)})

    return apply(entries)


def identity_error(df: DataFrame, values: Column, n: int, components: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity; their mean is zero."""

    def products(vectors: pd.Series) -> np.ndarray:
        rows = np.stack(vectors)
        return rows.T @ rows

    covariance = summed(df, values, components, products, "double").astype(np.float64) / n
    return float(np.abs(covariance - np.eye(components)).max(initial=0.0))


def whiten(df: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector of ``df`` (``vec_id``, ``embedding``) and component, by falling variance.

    Vectors that are null or hold a null or infinite entry or NaN are left out; repeated rows
    count each time, and null ids stay. Shorter vectors count as if zeros followed. Directions
    without variance have no component, so equal vectors, like an empty table, give no rows.
    """
    usable = df.filter(is_finite(F.col("embedding")))
    width = dimensions(usable, "embedding")
    numbers = usable.select("vec_id", scaled(F.col("embedding"), SCALE, OFFSET).alias("entries"))
    fitted = fit_whitening(numbers, "entries", width)
    found = min(components, len(fitted.variances)) if fitted else 0
    if not found:
        return df.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    rows = numbers.select("vec_id", whitened(F.col("entries"), fitted, components).alias("_w"))
    error = identity_error(rows, F.col("_w.whitened"), fitted.n, found)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:found]])
    parts = rows.select("vec_id", "_w.deviation", F.posexplode("_w.whitened").alias("_k", "whitened"))
    return parts.select(
        "vec_id", (F.col("_k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding.

    ``deviation`` is null where it exceeds 64 bits, which takes over ten million vectors;
    ``whiten`` gives it in full.
    """
    return whiten(read(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
