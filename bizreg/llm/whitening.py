"""Whitening of embeddings: uncorrelated leading components of unit variance.

Entries are taken in fixed point, in steps of 1/1024, so that their sums are
whole numbers and come out the same in whatever order tasks finish.  Spark adds
up the covariance, a small square matrix.  Its largest eigenvalues and their
vectors are found by contour integration (FEAST): solving the covariance shifted
by complex points on a circle around an interval of eigenvalues, and weighting
the solutions, projects a few random vectors onto the eigenvectors inside.  How
many there must be is known from the signs of the pivots of a factorised shifted
covariance, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: Steps of the fixed point form in one unit.
STEPS = 1024
#: Vectors with a greater entry have no fixed point form.
GREATEST = float(1 << 30)
#: Points on the upper half of the contour.
CONTOUR_POINTS = 8
#: Projections after which an interval is halved.
ROUNDS = 12
#: Eigenvalues below this share of their sum are rounding, not variance.
LEAST_SHARE = 1e-12

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    By Sylvester's law of inertia they are as many as the positive pivots of
    the shifted matrix.
    """
    rest = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    positive = 0
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else tiny
        positive += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return positive


def _interval(matrix: np.ndarray, count: int, least: float) -> tuple[float, float]:
    """An interval with the ``count`` largest eigenvalues and few others.  Nearly
    equal eigenvalues are not parted."""
    low, high = least, float(np.abs(matrix).sum(axis=1).max()) * 1.01
    top, inside = high, eigenvalues_above(matrix, least)
    while inside > count + 4 and high - low > top / 1000:
        middle = (low + high) / 2
        found = eigenvalues_above(matrix, middle)
        if found >= count:
            low, inside = middle, found
        else:
            high = middle
    return low, top


def _projected(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """``vectors`` without their share outside the eigenvalues of an interval."""
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    out = np.zeros_like(vectors)
    for point, weight in zip(points, weights, strict=True):
        turn = np.exp(1j * np.pi / 2 * (1 - point))
        shifted = (centre + radius * turn) * np.eye(len(matrix)) - matrix
        out += weight / 2 * (radius * turn * np.linalg.solve(shifted, vectors.astype(complex))).real
    return out


def _vectors_between(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """The eigenvectors to all eigenvalues above ``low`` and up to ``high``.

    An interval that doesn't settle soon, because others lie close to its edge,
    is solved in two parts.
    """
    inside = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    if not inside:
        return np.zeros((len(matrix), 0))
    vectors = np.random.default_rng(11).standard_normal((len(matrix), min(len(matrix), inside + 8)))
    for _ in range(ROUNDS):
        basis = np.linalg.qr(_projected(matrix, vectors, low, high))[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        found = np.flatnonzero((values > low) & (values <= high))
        missed = matrix @ vectors[:, found] - vectors[:, found] * values[found]
        if len(found) == inside and np.abs(missed).max() <= 1e-12 * np.abs(matrix).sum(axis=1).max():
            return vectors[:, found]
    if high - low < 1e-12 * high:
        raise ArithmeticError(f"found {len(found)} of {inside} eigenvalues between {low} and {high}")
    middle = low + 0.47 * (high - low)
    return np.hstack([_vectors_between(matrix, low, middle), _vectors_between(matrix, middle, high)])


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors
    in columns, each with its largest entry positive.

    Eigenvalues that are zero but for rounding are left out.
    """
    least = LEAST_SHARE * float(np.trace(matrix))
    count = min(count, eigenvalues_above(matrix, least)) if least > 0 else 0
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    basis = np.linalg.qr(_vectors_between(matrix, *_interval(matrix, count, least)))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ turned)[:, ::-1][:, :count]
    return values[::-1][:count], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])


def _fixed_point(column: pa.Array, width: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(entries * STEPS).astype(np.int64)


def _sums(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(width, dtype=object)
        for batch in batches:
            totals += _fixed_point(batch.column(1), width).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(map(Decimal, totals), pa.decimal128(38, 0))], ["place", "total"])

    return run


def _products(mean: np.ndarray, directions: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, products of all pairs of (projected) entries, summed over its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = _fixed_point(batch.column(1), len(mean)) - mean
            if directions is not None:
                centred = centred @ directions
            total = total + centred.T @ centred
        if np.ndim(total):
            upper = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(upper[0] * len(total) + upper[1], pa.int64()), pa.array(total[upper])], ["cell", "total"])

    return run


def _covariance(rows: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    cells = rows.mapInArrow(_products(mean, directions), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    width = len(mean) if directions is None else directions.shape[1]
    upper = np.zeros(width * width)
    upper[cells["cell"].to_numpy()] = cells["total"].to_numpy() / n
    upper = upper.reshape(width, width)
    return upper + np.triu(upper, 1).T


def _deviations(entries: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * entry - sum)^2 of every vector; None where no long can hold it."""
    apart = np.abs(entries * float(n) - np.array(sums, dtype=float))
    if (apart**2).sum(axis=1).max(initial=0) < 2**61 and n * np.abs(entries).max(initial=0) < 2**61:
        return ((entries * n - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in entries.tolist()]
    return [d if d < 1 << 63 else None for d in exact]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project (vec_id, embedding) on the leading components of all vectors.

    Returns one row per vector and component, numbered from 1 by falling
    variance: ``whitened`` is the vector's place on that component in standard
    deviations, ``explained`` the component's share of all variance.
    ``n`` is the number of vectors; ``deviation`` is the exact sum of
    ``(n * x - S)^2`` over the vector's fixed point entries x and the sums S of
    all vectors, null where no long can hold it.  ``identity_error`` says how
    far the covariance of the result is from the identity at most.

    Vectors that are null or empty, hold a null or non-finite entry or one
    beyond 2^30, or differ in length from most others are left out and give no
    rows.  Without variance there are no components and no rows.  Null and
    repeated ids and repeated vectors count as any other; other columns are
    ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= GREATEST), F.lit(False))))
    common = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    width, n = common
    rows = rows.where(F.size("vector") == width)
    totals = rows.mapInArrow(_sums(width), "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    sums = [int(r["total"]) for r in totals.orderBy("place").collect()]
    mean = np.array([s / n for s in sums])
    covariance = _covariance(rows, n, mean)
    variances, directions = leading_components(covariance, components)
    count = len(variances)
    if not count:
        return spark.createDataFrame([], WHITENED)
    explained = variances / np.trace(covariance)
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(_covariance(rows, n, mean, scaled) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _fixed_point(batch.column(1), width)
            size = len(entries) * count
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(entries)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(entries))),
                pa.array(np.full(size, n)),
                pa.array([d for d in _deviations(entries, n, sums) for _ in range(count)], pa.int64()),
                pa.array(((entries - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(entries))),
                pa.array(np.full(size, error))], [c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)
