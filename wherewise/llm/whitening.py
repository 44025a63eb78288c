"""Whitening of embeddings: their leading principal components, scaled to variance one.

Entries are first put on a grid of 64 steps a unit and shifted, so that sums and
deviations are exact whole numbers. The covariance is that of the distinct
vectors, so copies carry no extra weight. Tasks add up its parts, and what
reaches the driver is one square matrix of the vectors' dimension. A Cholesky
factor with pivoting is taken of it, and one-sided Jacobi rotations of the
factor's columns make them orthogonal: their squared lengths are then the
eigenvalues, their directions the components.

Vectors that are null or hold null or infinite entries or NaN are dropped, as
are those of another length than most (of equally common lengths the larger
counts) and those with entries too large for a long. Copies and rows without an
id get rows like any others. There are as many components as asked for or as
the vectors span, so equal vectors, a single vector and an empty table give an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

COMPONENTS = 16
STEPS, SHIFT = 64, 1_000_000
# Parts of a matrix are added up in this many branches, and the branches after that.
BRANCHES = 64


def grid_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of the given length as rows of whole numbers, and which rows of the column they are."""
    column = column.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    steps = np.floor(STEPS * entries)
    good = (np.abs(steps) < 2.0 ** 62).all(axis=1)  # false for NaN, which nulls have become
    return steps[good].astype(np.int64) + SHIFT, rows[good]


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly: as Python numbers where a long could overflow."""
    largest = max(int(np.abs(x).max(initial=0)) * n, max(map(abs, sums)))
    if largest < 1 << 62:
        return x * n - np.array(sums, np.int64)
    return x.astype(object) * n - np.array(sums, object)


def square_sums(deviation: np.ndarray) -> list[Decimal | None]:
    """The exact sum of squares of each row; null beyond 38 digits."""
    if int(np.abs(deviation).max(initial=0)) ** 2 * deviation.shape[1] >= 1 << 63:
        deviation = deviation.astype(object)
    return [Decimal(int(s)) if s < 10 ** 38 else None for s in (deviation * deviation).sum(axis=1)]


def added_up(table: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors' batches of part(vectors), a matrix with at most ``size`` + 1 rows."""
    schema = "line int, branch int, total binary"
    names = ["line", "branch", "total"]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            x = np.frombuffer(b"".join(b.column(0).to_pylist()), np.int64).reshape(-1, size)
            total = part(x) if total is None else total + part(x)
        if total is not None:
            branch = TaskContext.get().partitionId() % BRANCHES
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([branch] * len(total), pa.int32()),
                                   pa.array([line.tobytes() for line in total])], names)

    def add(t: pa.Table) -> pa.Table:
        lines = np.frombuffer(b"".join(t["total"].to_pylist()), np.float64).reshape(t.num_rows, -1)
        return pa.table([t["line"][:1], t["branch"][:1], pa.array([lines.sum(axis=0).tobytes()])], names)

    branches = table.select("x").mapInArrow(parts, schema).groupBy("line", "branch").applyInArrow(add, schema)
    lines = branches.groupBy("line").applyInArrow(add, schema).toArrow().sort_by("line")
    return np.array([np.frombuffer(v, np.float64) for v in lines["total"].to_pylist()])


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L with a = L L^T, a column for each dimension that the matrix spans; largest remaining pivot first."""
    rest, columns = a.astype(np.float64), []
    least = len(a) * np.finfo(np.float64).eps * max(float(a.diagonal().max(initial=0)), 0.0)
    for _ in range(len(a)):
        k = int(np.argmax(rest.diagonal()))
        if rest[k, k] <= least:
            break
        columns.append(rest[:, k] / np.sqrt(rest[k, k]))
        rest = rest - np.outer(columns[-1], columns[-1])
        rest[k, :] = rest[:, k] = 0.0
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal, longest first.

    Every sweep meets each pair of columns once, in rounds of disjoint pairs
    that are rotated together.
    """
    u = factor.copy()
    n = u.shape[1] + u.shape[1] % 2
    if u.shape[1] < n:
        u = np.hstack([u, np.zeros((len(u), 1))])
    order, turned = np.arange(n), n > 1
    while turned:
        turned = False
        for _ in range(n - 1):
            p, q = order[:n // 2], order[n // 2:][::-1]
            a, b = u[:, p], u[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            some = np.abs(ab) > 1e-15 * len(u) * np.sqrt(aa * bb)
            if some.any():
                turned = True
                slope = (bb[some] - aa[some]) / (2 * ab[some])
                t = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                c = 1 / np.hypot(1.0, t)
                a, b = a[:, some], b[:, some]
                u[:, p[some]], u[:, q[some]] = c * a - c * t * b, c * t * a + c * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    u = u[:, :factor.shape[1]] if factor.shape[1] == n else u[:, np.abs(u).sum(axis=0) > 0]
    return u[:, np.argsort(-(u * u).sum(axis=0), kind="stable")]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance by falling size, and its unit eigenvectors as columns, largest entry positive."""
    u = orthogonal_columns(pivoted_cholesky(scatter))
    values = (u * u).sum(axis=0)
    u = u / np.sqrt(values)
    return values, u * np.sign(u[np.abs(u).argmax(axis=0), np.arange(u.shape[1])]) if u.size else u


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per remaining vector and component.

    ``key``, ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (sum over
    dimensions of (n * x - sum of x)^2), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the
    whitened distinct vectors is from the identity, measured on all of them).
    """
    schema = (f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    rows = vectors.select(F.col(f"`{key}`"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    size = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if size is None:
        return nothing
    size = size["size"]

    def packed(batches):
        for b in batches:
            yield pa.record_batch([pa.array([line.tobytes() for line in grid_vectors(b.column(0), size)[0]], pa.binary())], ["x"])

    fit = saved(rows.select("vector").mapInArrow(packed, "x binary").distinct())
    # Sixteen bits at a time, sums stay exact in doubles.
    digits = added_up(fit, size, lambda x: np.array(
        [np.full(size, len(x)), (x >> 48).sum(axis=0), *[(x >> k & 0xFFFF).sum(axis=0) for k in (32, 16, 0)]], np.float64))
    if not len(digits):
        return nothing
    n, sums = int(digits[0, 0]), [sum(int(v) << k for v, k in zip(line, (48, 32, 16, 0))) for line in digits[1:].T]

    def centred(x):
        return (deviations(x, n, sums) / n).astype(np.float64)

    covariance = added_up(fit, size, lambda x: (y := centred(x)).T @ y) / n
    values, axes = principal_components(covariance)
    values, axes = values[:components], axes[:, :components]
    if not len(values):
        return nothing
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)

    def moments(x):
        z = centred(x) @ scaled
        return np.vstack([z.T @ z, z.sum(axis=0)])

    found = added_up(fit, size, moments) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())

    def project(batches):
        for b in batches:
            x, at = grid_vectors(b.column(1), size)
            each = np.repeat(np.arange(len(x)), len(values))
            squares = pa.array(square_sums(deviations(x, n, sums)), pa.decimal128(38, 0))
            yield pa.record_batch([
                b.column(0).take(pa.array(at[each])), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), squares.take(pa.array(each)), pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
