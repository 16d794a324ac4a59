"""Whiten embeddings: project them on their leading principal components, each scaled to variance 1.

The covariance is summed over all rows in Spark, centred first.  Its leading eigenvectors are
found on the driver, where only the matrix is held: Householder reflections make it tridiagonal,
bisection on Sturm counts finds the eigenvalues, and inverse iteration their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, IntegerType, LongType, ShortType

#: Eigenvalues closer than this share of the greatest one get their vectors made orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and Householder vectors of a symmetric matrix."""
    a, reflections = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(x)
        v = x / norm if norm else x
        reflections.append(v)
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The greatest ``count`` eigenvalues, falling, of a tridiagonal matrix with entries of about 1 at most."""
    around = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    ranks = np.arange(1, count + 1)
    for _ in range(80):
        middle = (low + high) / 2
        pivot, above = np.ones(count), np.zeros(count, int)
        for k in range(len(diagonal)):
            pivot = diagonal[k] - middle - (side[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < 1e-30, -1e-30, pivot)
            above += pivot > 0
        low, high = np.where(above >= ranks, middle, low), np.where(above >= ranks, high, middle)
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = b by elimination with row exchanges; pivots are at least ``least``."""
    n, b = len(diagonal), b.copy()
    main, first, second = (diagonal - shift), np.append(side, 0.0), np.zeros(n)
    for k in range(n - 1):
        below = side[k]
        if abs(below) > abs(main[k]):
            main[k], first[k], second[k], b[k], row = below, main[k + 1], first[k + 1], b[k + 1], (main[k], first[k], b[k])
            factor = row[0] / main[k]
            main[k + 1], first[k + 1], b[k + 1] = row[1] - factor * first[k], -factor * second[k], row[2] - factor * b[k]
        else:
            main[k] = main[k] if abs(main[k]) > least else least
            factor = below / main[k]
            main[k + 1] -= factor * first[k]
            b[k + 1] -= factor * b[k]
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        pivot = main[k] if abs(main[k]) > least else least
        x[k] = (b[k] - first[k] * x[k + 1] - second[k] * x[k + 2]) / pivot
    return x[:n]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    The largest entry of each vector is positive.
    """
    count = min(count, len(matrix))
    if not count:
        return np.empty(0), np.empty((0, len(matrix)))
    scale = np.abs(matrix).max() or 1.0
    diagonal, side, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, side, count)
    vectors, rng, first = np.empty((count, len(matrix))), np.random.default_rng(3), 0
    least = np.finfo(float).eps  # no entry of the scaled matrix is above 1
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * abs(values[0]):
            first = k
        x = rng.standard_normal(len(matrix))
        for _ in range(5):
            # Equal eigenvalues are moved apart a little, so that each solve is a different one.
            x = _solve_shifted(diagonal, side, value - (k - first) * least, x / np.linalg.norm(x), least)
            for _ in range(2):
                x -= vectors[first:k].T @ (vectors[first:k] @ x)
        vectors[k] = x / np.linalg.norm(x)
    for start, v in reversed(list(enumerate(reflections, 1))):
        vectors[:, start:] -= 2 * np.outer(vectors[:, start:] @ v, v)
    greatest = np.abs(vectors).argmax(1)
    return values * scale, vectors * np.sign(vectors[np.arange(count), greatest])[:, None]


@dataclass
class Whitening:
    """What the rows of a table have in common: their number, sums, and components with a variance above zero."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; whole numbers are rounded once only."""
        return (self.rows * vectors - self.sums) / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.variances)


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows whose vector can be used.

    Null and empty vectors are left out, as are those with null, infinite or NaN entries and those
    that don't have the length that most others have (ties: the greater one).  Whole numbers stay
    whole, all others become double.
    """
    whole = isinstance(df.schema[vector_col].dataType.elementType, (ByteType, ShortType, IntegerType, LongType))
    rows = df.select(df[id_col].alias("id"), df[vector_col].cast(ArrayType(LongType()) if whole else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def _matrices(column: pa.Array, rows: int = 4096) -> Iterator[np.ndarray]:
    for at in range(0, len(column), rows):
        part = column.slice(at, rows)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _summed(vectors: DataFrame, total: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, int | float]:
    """Sum of an array over all rows, by flat position: each task adds up its own rows, Spark the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                sums = sums + total(matrix)
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "part"])

    parts = vectors.select("vector").mapInArrow(run, f"place bigint, part {kind}")
    return {r.place: r.total for r in parts.groupBy("place").agg(F.sum("part").alias("total")).collect()}


def fit(vectors: DataFrame, count: int = 8) -> Whitening:
    """Mean and leading components of :func:`usable_vectors`; fewer than ``count`` if the rest has no variance."""
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    sums = _summed(vectors, lambda m: np.append(m.sum(0), len(m)), kind)
    dimensions = max(0, len(sums) - 1)
    rows = int(sums.get(dimensions, 0))
    model = Whitening(rows, np.array([sums[k] for k in range(dimensions)]), np.empty(0), np.empty((0, dimensions)), 0.0)
    if rows:
        products = _summed(vectors, lambda m: (lambda c: c.T @ c)(model.centred(m)), "double")
        covariance = np.array([products[k] for k in range(dimensions**2)]).reshape(dimensions, dimensions) / rows
        model.variances, model.components = leading_components((covariance + covariance.T) / 2, count)
        model.total_variance = float(np.trace(covariance))
        real = model.variances > 1e-12 * model.total_variance
        model.variances, model.components = model.variances[real], model.components[real]
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Greatest absolute entry of the whitened rows' covariance less the identity."""
    size = len(model.variances)
    if not size:
        return 0.0
    products = _summed(vectors, lambda m: (lambda w: np.append(w.T @ w, w.sum(0)))(model.whitened(m)), "double")
    flat = np.array([products[k] for k in range(size * size + size)]) / model.rows
    mean = flat[size * size :]
    return float(np.abs(flat[: size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 8) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's place on the component in standard deviations, ``explained`` the
    component's share of the total variance.  ``deviation`` is the squared distance from the mean
    times n squared, exact for vectors of whole numbers (null if it leaves the range of long).
    Repeated rows all count and all return; ids may be null.  Vectors that :func:`usable_vectors`
    leaves out give no rows, nor do components without variance, as in tables of equal vectors.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    model = fit(vectors, count)
    error = identity_error(vectors, model)
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    numbers = np.arange(1, len(model.variances) + 1, dtype=np.int32)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, at = shared.value, len(numbers)
        for batch in batches:
            first = 0
            for matrix in _matrices(batch.column(1)) if at else ():
                n, wide = len(matrix), model.rows * matrix - model.sums
                if kind == "bigint" and n and float(np.abs(wide).max()) ** 2 * wide.shape[1] >= 2.0**63:
                    exact = [sum(int(v) ** 2 for v in row) for row in wide]
                    deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
                else:
                    deviation = pa.array((wide * wide).sum(1))
                ids = batch.column(0).slice(first, n)
                repeat = pa.array(np.repeat(np.arange(n), at))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(repeat), pa.array(np.tile(numbers, n)), pa.array(np.full(n * at, model.rows)), deviation.take(repeat),
                        pa.array(model.whitened(matrix).ravel()), pa.array(np.tile(model.variances / model.total_variance, n)), pa.array(np.full(n * at, error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )
                first += n

    id_type = vectors.schema["id"].dataType.simpleString()
    out = vectors.mapInArrow(run, f"id {id_type}, component int, n bigint, deviation {kind}, whitened double, explained double, identity_error double")
    return out.withColumnRenamed("id", id_col)
