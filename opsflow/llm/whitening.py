"""Whitening of embeddings: directions of largest variance, each scaled to variance one.

Spark sums the covariance over all vectors; only that matrix, of dimension times dimension numbers, reaches the
driver. Its eigenvectors are first found in single precision. Then they are corrected in extended precision by
matrix multiplications only, each round squaring the error. Eigenvalues too close together to tell their
vectors apart in this way get a small eigenproblem of their own, with their common part taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components count as infinite, since their squares would be.
LARGEST = 1e100


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors were fitted: their sums and mean, and the components, one column each, by falling eigenvalue.

    The mean is ``mean + mean_rest``, as one number can't hold it precisely enough. ``trace`` is the variance in
    all directions together.
    """

    n: int
    sums: np.ndarray
    mean: np.ndarray
    mean_rest: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors, one row each."""
        return ((vectors - self.mean) - self.mean_rest) @ (self.components / np.sqrt(self.eigenvalues))


def _matrix(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a batch as rows of a matrix, and their places in it."""
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = pc.list_flatten(column.take(pa.array(places))).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(places), size)
    usable = (np.abs(matrix) <= LARGEST).all(axis=1)
    return matrix[usable], places[usable]


def _sum_products(batches: Iterator[pa.RecordBatch], centre: np.ndarray, products: bool) -> Iterator[pa.RecordBatch]:
    """Sums over one task: row -1 holds the count and the centred vectors' sum, row i their products with component i."""
    size = len(centre)
    total, crossed, n = np.zeros(size), np.zeros((size if products else 0, size)), 0
    for batch in batches:
        matrix, _ = _matrix(batch.column(0), size)
        matrix = matrix - centre
        n += len(matrix)
        total += matrix.sum(axis=0)
        if products:
            crossed += matrix.T @ matrix
    if n:
        rows = [np.append(total, n), *crossed]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(crossed)), pa.int32()), pa.array(rows, pa.list_(pa.float64()))],
                                         ["row", "total"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One total for each row number."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, total in zip(batch.column("row").to_pylist(), batch.column("total"), strict=True):
            totals[row] = totals.get(row, 0) + total.values.to_numpy()
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
                                         ["row", "total"])


def centred_sums(vectors: DataFrame, centre: np.ndarray, products: bool = True) -> tuple[int, np.ndarray, np.ndarray]:
    """How many usable vectors there are, the sum of their distances from ``centre``, and of these distances' products.

    The tasks' sums are added up by row of the matrix on the executors.
    """
    schema = "row int, total array<double>"
    summed = vectors.mapInArrow(lambda batches: _sum_products(batches, centre, products), schema)
    found = {r.row: np.array(r.total) for r in summed.repartition("row").mapInArrow(_add_up, schema).collect()}
    size = len(centre)
    if not found:
        return 0, np.zeros(size), np.zeros((size, size))
    matrix = np.array([found[i] for i in range(size)]) if products else np.zeros((size, size))
    return int(found[-1][-1]), found[-1][:-1], matrix


def _separate_close(vectors: np.ndarray, products: np.ndarray, values: np.ndarray, tolerance: float) -> np.ndarray:
    """Turn the vectors of each run of close eigenvalues by the solution of their own small eigenproblem."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > tolerance) + 1)
    for run in (r for r in runs if len(r) > 1):
        own = products[np.ix_(run, run)] - np.mean(values[run]) * np.eye(len(run))
        size = np.abs(own).max()
        if size > 0:
            _, turned = np.linalg.eigh(((own + own.T) / (2 * size)).astype(np.float64))
            vectors[:, run] = vectors[:, run] @ turned
    return vectors


def precise_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(matrix).max()
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = (matrix / size).astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(rounds):
        skew = one - vectors.T @ vectors
        products = vectors.T @ (scaled @ vectors)
        products = (products + products.T) / 2  # uneven rounding, divided by a small gap, would bend right angles
        values = np.diag(products) / (1 - np.diag(skew))
        tolerance = 2 * (np.linalg.norm(products - np.diag(values)) + np.linalg.norm(scaled) * np.linalg.norm(skew))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= tolerance
        change = np.where(close, skew / 2, (products + skew * values) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        if (close & (one == 0)).any():
            vectors = _separate_close(vectors, vectors.T @ (scaled @ vectors), values, tolerance)
        elif np.abs(change).max() < 1e-17:
            break
    vectors = vectors / np.sqrt((vectors**2).sum(axis=0))
    values = np.diag(vectors.T @ (scaled @ vectors))
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), vectors[:, order].astype(np.float64)


def _doubles(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.select(F.col(f"`{column}`").cast("array<double>").alias("vector"))


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """Fit ``components`` directions of largest variance on all usable vectors; None if there are none.

    Usable are vectors without null, infinite or missing numbers, and of the length that most have (of equally
    common lengths the greater). Directions without variance are left out. Repeated rows count each time.
    """
    doubles = _doubles(vectors, column)
    length = doubles.groupBy(F.size("vector").alias("length")).count().where("length > 0").orderBy(
        F.desc("count"), F.desc("length")).first()
    if length is None:
        return None
    n, sums, _ = centred_sums(doubles, np.zeros(length[0]), products=False)
    if not n:
        return None
    mean = sums / n
    _, rest, products = centred_sums(doubles, mean)
    rest = rest / n
    covariance = products / n - np.outer(rest, rest)
    values, directions = precise_eigenvectors((covariance + covariance.T) / 2)
    trace = float(np.trace(covariance))
    kept = min(components, int((values > len(values) * np.finfo(np.float64).eps * max(values[0], 0)).sum()))
    return Whitening(n, sums, mean, rest, values[:kept], directions[:, :kept], trace)


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "vector") -> DataFrame:
    """The usable rows of ``vectors`` with a column ``whitened`` (array of double, one number for each component).

    Rows that ``fit_whitening`` could not use are left out; a column ``whitened`` is replaced, all others stay.
    """
    names = [c for c in vectors.columns if c != "whitened"]
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{column}`").cast("array<double>").alias("vector"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, places = _matrix(batch.column("vector"), len(fitted.mean))
            found = fitted.apply(matrix)
            bounds = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(places)),
                                              pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))], ["row", "whitened"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(apply, f"row {kind}, whitened array<double>").select("row.*", "whitened")


def identity_error(whitened: DataFrame, fitted: Whitening, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix."""
    size = len(fitted.eigenvalues)
    n, rest, products = centred_sums(_doubles(whitened, column), np.zeros(size))
    if not n or not size:
        return 0.0
    return float(np.abs(products / n - np.outer(rest, rest) / n**2 - np.eye(size)).max())
