"""Whitening quantised embeddings.

Whitened vectors have uncorrelated coordinates of variance one. They are the centred
vectors' projections on the eigenvectors of their covariance, divided by the standard
deviation along each.

Tasks sum the covariance of all vectors; only that matrix, as large as the square of the
number of dimensions, reaches the driver. Its eigenvectors are first found in single
precision and then corrected by matrix products in double precision (Ogita and Aishima).
That correction divides by the gaps between eigenvalues, so those too close to tell apart
are solved together as a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
LARGEST = 2**48  # entries beyond this could overflow sums over one batch
FLAT = 1e-10  # components with less than this share of the largest variance are noise of rounding
ROUNDS = 30


@dataclass(frozen=True)
class Whitening:
    """What vectors are whitened by: fitted on ``n`` vectors with the given sums per dimension.

    ``axes`` has one unit eigenvector a column, by falling variance, and ``variances``
    their eigenvalues; ``total`` is the variance of all dimensions together.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``: whole parts are subtracted first, so nothing is lost to rounding."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and holds finite numbers only."""
    return vectors.where(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    The columns of equal eigenvalues are some orthogonal basis of their space.
    """
    unit = float(np.abs(matrix).max(initial=0)) or 1.0
    a = matrix / unit
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    size, best = np.sqrt((a * a).sum()), np.inf
    for _ in range(ROUNDS):
        skew, turned = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        off = turned - np.diag(values)
        doubt = 2 * (np.sqrt((off * off).sum()) + size * np.sqrt((skew * skew).sum()))
        if doubt > best / 2 and doubt < 1e-10 * size:
            break
        best = min(best, doubt)
        gaps, middle = values[None, :] - values[:, None], (values[None, :] + values[:, None]) / 2
        near = np.abs(gaps) <= doubt
        turn = np.where(near, 0, (turned + middle * skew) / np.where(near, 1, gaps))
        x = x + x @ (skew / 2 + turn)
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > doubt) + 1):
            if len(cluster) > 1:
                # Less their mean, the close values differ by as much as their size.
                part, mean = x[:, cluster], values[cluster].mean()
                inner = part.T @ (a @ part - mean * part)
                inner = (inner + inner.T) / 2
                x[:, cluster] = part @ np.linalg.eigh(inner / (np.abs(inner).max() or 1))[1]
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    order = np.argsort(-values, kind="stable")
    return values[order] * unit, x[:, order]


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    x, rows = column.flatten().to_numpy(zero_copy_only=False), len(column)
    if len(set(np.diff(column.offsets.to_numpy()))) > 1:
        raise ValueError("vectors differ in length")
    if x.size and max(-int(x.min()), int(x.max())) > LARGEST:
        raise ValueError("vectors hold numbers beyond 2^48")
    return x.reshape(rows, -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = 0, 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                n, totals = n + len(x), totals + x.sum(axis=0).astype(object)
        if n:
            sums = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array([n] * len(sums)), sums], ["i", "n", "total"])

    parts = vectors.mapInArrow(add, "i bigint, n bigint, total decimal(38,0)")
    found = parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    if len({r.n for r in found}) > 1:
        raise ValueError("vectors differ in length")
    return (found[0].n if found else 0), [int(r.total) for r in found]


def _products(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum, over all vectors ``x``, of the products of any two of the ``size`` entries of ``values(x)``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = values(_matrix(batch.column("vector")))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.reshape(-1))], ["at", "total"])

    parts = vectors.mapInArrow(multiply, "at bigint, total double")
    found = parts.groupBy("at").agg(F.sum("total").alias("total")).toArrow().sort_by("at")
    return found.column("total").to_numpy().reshape(size, size)


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening of all usable vectors, which hold whole numbers; none if there are none.

    Directions in which the vectors do not differ are left out, so there may be fewer
    than ``components``. All vectors must have the same length.
    """
    rows = usable(vectors, vector).select(F.col(vector).cast("array<bigint>").alias("vector"))
    n, sums = _sums(rows)
    if not n or not sums:
        return None
    centre = Whitening(n, sums, np.empty((0, 0)), np.empty(0), 0.0)
    covariance = _products(rows, centre.centred, len(sums)) / n
    variances, axes = eigenvectors(covariance)
    kept = min(components, int((variances > FLAT * variances[0]).sum()))
    return Whitening(n, sums, axes[:, :kept], variances[:kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, key: str, vector: str, by: Whitening) -> DataFrame:
    """``key``, ``whitened`` (one number for each component) and ``deviation`` of each usable vector.

    ``deviation`` is the exact squared distance from the centre, times ``n`` squared.
    """
    scale = by.axes / np.sqrt(by.variances)
    rest = np.array([s % by.n for s in by.sums], object)
    whole = np.array([s // by.n for s in by.sums], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                apart = by.n * (x - whole).astype(object) - rest
                deviation = pa.array(map(Decimal, (apart * apart).sum(axis=1)), pa.decimal128(38, 0))
                white = by.centred(x) @ scale
                offsets = pa.array(np.arange(0, white.size + 1, white.shape[1]) if white.size else [0] * (len(x) + 1), pa.int32())
                white = pa.ListArray.from_arrays(offsets, pa.array(white.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column("key"), deviation, white], ["key", "deviation", "whitened"])

    rows = usable(vectors, vector).select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector"))
    key_type = rows.schema["key"].dataType.simpleString()
    white = rows.mapInArrow(project, f"key {key_type}, deviation decimal(38,0), whitened array<double>")
    return white.withColumnRenamed("key", key)


def identity_error(vectors: DataFrame, vector: str, by: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: the largest difference of an entry."""
    scale, size = by.axes / np.sqrt(by.variances), len(by.variances)
    rows = usable(vectors, vector).select(F.col(vector).cast("array<bigint>").alias("vector"))
    covariance = _products(rows, lambda x: by.centred(x) @ scale, size) / by.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0))
