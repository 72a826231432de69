"""Whitened vectors: centred, turned to the directions of most variance, and scaled to variance 1 in each.

Spark sums the covariance over all distinct vectors. It is as large as the vectors are long, so
its leading eigenvectors are found in one place: Householder reflections make the matrix tridiagonal, counts of
sign changes (Sturm) bracket each eigenvalue, and inverse iteration gives its vector. The components go to
all tasks, which project the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm.frames import mapped, stored, table
from tableguard.llm.vectors import matrix, usable

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
CLUSTER = 1e-3
ROWS = 4096
PARTS = 16


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that make a symmetric matrix tridiagonal."""
    a, mirrors = symmetric.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_values(diagonal: np.ndarray, beside: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues, falling, each halved down to between two neighbouring numbers."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(many, (diagonal - reach).min()), np.full(many, (diagonal + reach).max())
    tiny = np.finfo(float).tiny ** 0.5
    squares, wanted = np.append(0, beside**2), np.arange(1, many + 1)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above, pivot = np.zeros(many, int), np.ones(many)
        for d, square in zip(diagonal, squares, strict=True):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        low, high = np.where(above >= wanted, middle, low), np.where(above >= wanted, high, middle)


def solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination; neighbouring rows change places if the lower one has the larger pivot."""
    n = len(diagonal)
    d, up, far, x, low = diagonal.tolist(), [*beside.tolist(), 0.0], [0.0] * n, right.tolist(), beside.tolist()
    for k in range(n - 1):
        if abs(low[k]) > abs(d[k]):
            d[k], up[k], far[k], d[k + 1], up[k + 1], low[k] = low[k], d[k + 1], up[k + 1], up[k], 0.0, d[k]
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = low[k] / (d[k] or tiny)
        d[k + 1] -= factor * up[k]
        up[k + 1] -= factor * far[k]
        x[k + 1] -= factor * x[k]
    for k in reversed(range(n)):
        x[k] -= (up[k] * x[k + 1] if k + 1 < n else 0.0) + (far[k] * x[k + 2] if k + 2 < n else 0.0)
        x[k] /= d[k] if abs(d[k]) > tiny else tiny
    return np.array(x)


def leading_components(covariance: np.ndarray, many: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none that are zero but for rounding.

    Vectors of close eigenvalues come out of inverse iteration nearly alike, so each is made
    orthogonal to the earlier ones of its cluster in every round.
    """
    diagonal, beside, mirrors = tridiagonal(covariance)
    values = leading_values(diagonal, beside, min(many, len(diagonal)))
    size = float(np.abs(diagonal).max(initial=0.0) + 2 * np.abs(beside).max(initial=0.0))
    values = values[values > size * len(diagonal) * 8 * np.finfo(float).eps]
    found = np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        near = found[:, :k][:, values[:k] - value <= CLUSTER * size]
        x = np.random.default_rng(k).normal(size=len(diagonal))
        for _ in range(4):
            x = solved(diagonal - value, beside, x / np.abs(x).max(), size * np.finfo(float).eps)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        found[:, k] = x
    for k in reversed(range(len(mirrors))):
        found[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1 :])
    return values, found


def total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over the matrices of all ``x``; flat.

    Each task adds up its own rows and gives one array; PARTS tasks add up those.
    """

    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for more in arrays:
            held = more.ravel() if held is None else held + more.ravel()
        if held is not None:
            yield pa.record_batch({"sums": pa.ListArray.from_arrays([0, len(held)], held)})

    def by_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(part(matrix(b["x"].slice(at, ROWS))) for b in batches for at in range(0, b.num_rows, ROWS))

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(row for b in batches if b.num_rows for row in matrix(b["sums"]))

    schema = f"sums array<{kind}>"
    sums = rows.select("x").mapInArrow(by_rows, schema).repartition(PARTS).mapInArrow(by_task, schema)
    return matrix(sums.toArrow()["sums"].combine_chunks()).sum(0)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, in Python's integers where 64 bits may not hold the squares' total."""
    reach = max(np.abs(x.astype(float)).max() * n, np.abs(sums.astype(float)).max()) * 2
    spread = np.abs(x.astype(float) - sums / n).max() * n
    wide = reach >= 2.0**62 or spread**2 * x.shape[1] >= 2.0**62
    return x.astype(object) * n - sums.astype(object) if wide else x * n - sums


def whitened(vectors: DataFrame, many: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): up to ``many`` rows for each usable vector.

    Entries count in steps of 1/64. The components are fitted to all distinct vectors (n of them) and numbered from 1
    by falling variance; ``explained`` is a component's share of all variance. ``deviation`` is the squared
    distance from the mean, times n squared, exact; NULL beyond 64 bits. ``identity_error`` is how far the covariance of the whitened vectors
    is from the identity at most. Vectors that are NULL, hold NULL or infinite entries or have an unusual length
    are left out, and so are components without variance; repeated rows stay repeated, other columns are ignored.
    """
    longs = F.transform("x", lambda v: F.floor(v * STEPS).cast("long") + SHIFT)
    rows = usable(vectors).select("vec_id", longs.alias("x"))
    fit = stored(rows.select("x").distinct())
    n = fit.count()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = total(fit, lambda x: x.sum(0), "long")
    centred = lambda x: deviations(x, n, sums).astype(float) / n
    square = lambda x: x.T @ x
    covariance = total(fit, lambda x: square(centred(x)), "double").reshape(len(sums), -1) / n
    values, components = leading_components((covariance + covariance.T) / 2, many)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = components / np.sqrt(values)
    error = float(np.abs(total(fit, lambda x: square(centred(x) @ scaled), "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batch: pa.RecordBatch) -> pa.RecordBatch:
        apart = deviations(matrix(batch["x"]), n, sums)
        squares = [s if s < 2**63 else None for s in (apart * apart).sum(1).tolist()]
        many_rows, each = len(apart), len(values)
        row = pa.array(np.repeat(np.arange(many_rows), each))
        return pa.record_batch({
            "vec_id": batch["vec_id"].take(row), "component": np.tile(np.arange(1, each + 1, dtype=np.int32), many_rows),
            "n": np.full(len(row), n), "deviation": pa.array(squares, pa.int64()).take(row),
            "whitened": (apart.astype(float) / n @ scaled).ravel(), "explained": np.tile(explained, many_rows),
            "identity_error": np.full(len(row), error)})

    return mapped(rows, project, schema)


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in their 16 leading whitened components."""
    return whitened(table(spark, root, "embeddings"))
