"""Whitening of embeddings: uncorrelated components of variance one.

The principal axes come from the vectors' scatter matrix without a general
eigenvalue routine: a pivoted Cholesky factorisation, which also shows the rank,
then one-sided Jacobi rotations of the triangular factor's columns. Once the columns
are orthogonal, their squared lengths are the eigenvalues and their directions
the eigenvectors.

Spark computes sums and centred products per batch of vectors; only matrices of the
vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from eventlake.llm.common import other_columns

# Entries become whole numbers, which add up exactly in any order.
SCALE, SHIFT = 1024, 100_000
_LARGEST = 2.0**31
_ROWS = 4096

ADDED = [
    StructField("component", IntegerType()),
    StructField("n", LongType()),
    StructField("deviation", DecimalType(38, 0)),
    StructField("whitened", DoubleType()),
    StructField("explained", DoubleType()),
    StructField("identity_error", DoubleType()),
]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of ``n`` vectors: their ``sums``, the unit ``axes`` (one per column) and eigenvalues, largest first."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, x: np.ndarray, components: int) -> np.ndarray:
        """The first ``components`` whitened values of vectors of whole numbers."""
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.axes[:, :components] / np.sqrt(self.variances[:components])

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The exact sum over all dimensions of ``(n * x - sum) ** 2`` for each vector."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        if len(self.sums) * largest**2 < 2**63:
            return pa.array(((self.n * x - np.array(self.sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        away = self.n * x.astype(object) - np.array(self.sums, object)
        return pa.array([Decimal(v) for v in (away * away).sum(axis=1)], pa.decimal128(38, 0))


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix; it has as many columns as the rank.

    Each step takes the row with the largest remaining diagonal entry. The rows of
    ``L`` keep the order of ``matrix``, so only a row permutation makes it triangular.
    """
    left, columns = np.diag(matrix).copy(), []
    least = tolerance * max(left.max(initial=0.0), 0.0)
    while len(columns) < len(matrix) and left.max() > least:
        pivot = int(np.argmax(left))
        known = np.array(columns).reshape(-1, len(matrix))
        column = (matrix[:, pivot] - known.T @ known[:, pivot]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0
        left = np.where(left == -np.inf, left, left - column**2)
        left[pivot] = -np.inf
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi_axes(factor: np.ndarray, tolerance: float = 1e-14, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors (as columns) and eigenvalues of ``factor @ factor.T``, largest first.

    Pairs of columns are rotated until all are orthogonal. A sweep meets every
    pair once, in rounds of disjoint pairs that are rotated together.
    """
    columns = factor.T.copy()
    size = len(columns) + len(columns) % 2
    order = np.arange(size)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(size - 1):
            one, two = order[: size // 2], order[size // 2 :][::-1]
            real = (one < len(columns)) & (two < len(columns))
            one, two = one[real], two[real]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            off = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, off.max(initial=0.0))
            turn = off > tolerance
            ratio = (bb - aa)[turn] / (2 * ab[turn])
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cosine = 1 / np.hypot(1.0, tangent)
            a, b, cosine, sine = a[turn], b[turn], cosine[:, None], (cosine * tangent)[:, None]
            columns[one[turn]], columns[two[turn]] = cosine * a - sine * b, sine * a + cosine * b
            order[1:] = np.roll(order[1:], 1)
        if worst <= tolerance:
            break
    values = (columns * columns).sum(1)
    order = np.argsort(-values, kind="stable")
    axes = (columns[order] / np.sqrt(values[order])[:, None]).T
    largest = np.argmax(np.abs(axes), axis=0)
    return axes * np.sign(axes[largest, np.arange(len(order))]), values[order]


def _usable(vector: Column) -> Column:
    """True for a vector without null, non-finite or extremely large entries."""
    plain = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST, F.lit(False)))
    return F.coalesce(plain & (F.array_size(vector) > 0), F.lit(False))


def _batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as rows of whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            entries = part.column("_vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, np.floor(SCALE * entries).astype(np.int64).reshape(-1, size) + SHIFT


def _sums(rows: DataFrame, size: int) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each dimension."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _batches(batches, size):
            values = [len(x), *x.sum(axis=0).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(values, pa.int64())], ["at", "part"])

    parts = rows.select("_vector").mapInArrow(scan, "at int, part long").groupBy("at").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total"))
    found = [int(r["total"]) for r in parts.orderBy("at").collect()] or [0] * (size + 1)
    return found[0], found[1:]


def _products(rows: DataFrame, size: int, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the products of each two of the ``width`` values that ``centred`` makes of them."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _batches(batches, size):
            values = centred(x)
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["at", "part"])

    parts = rows.select("_vector").mapInArrow(scan, "at int, part double").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in parts.orderBy("at").collect()]).reshape(width, width)


def fit(rows: DataFrame, size: int) -> Whitening:
    """The whitening of the column ``_vector`` of ``rows``, all of ``size`` usable entries."""
    n, sums = _sums(rows, size)
    mean = np.array([s / max(n, 1) for s in sums])
    scatter = _products(rows, size, size, lambda x: x - mean) / n if n else np.zeros((size, size))
    axes, variances = jacobi_axes(pivoted_cholesky(scatter))
    return Whitening(n, sums, axes, variances, float(np.trace(scatter)))


def whitened(rows: DataFrame, vector: str, components: int = 8, size: int | None = None) -> DataFrame:
    """``rows`` with up to ``components`` whitened values of ``vector``, one output row for each.

    Added are ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
    ``deviation`` (a decimal: the exact sum over all dimensions of ``(n * x - sum) ** 2``),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened values is from the
    identity matrix). Input columns of these names and ``vector`` itself are left out.

    An entry ``c`` counts as the whole number ``floor(1024 * c) + 100000``. Vectors that
    are null or empty, or hold a null, non-finite or extremely large entry (2**31 and
    more), are left out, as are those of another length than ``size`` (default: the
    most common one, the smaller of equally common ones). Repeated rows count each
    time. There are no more components than the vectors have independent
    directions: equal vectors, a single one or an empty table give no rows.
    """
    usable = rows.where(_usable(F.col(vector))).withColumn("_vector", F.col(vector).cast("array<double>"))
    if size is None:
        sizes = usable.groupBy(F.size("_vector").alias("size")).count()
        size = next((r["size"] for r in sizes.orderBy(F.desc("count"), "size").limit(1).collect()), 1)
    usable = usable.where(F.size("_vector") == size)

    fitted = fit(usable, size)
    width = min(components, len(fitted.variances))
    covariance = _products(usable, size, width, lambda x: fitted.apply(x, width)) / max(fitted.n, 1)
    error = float(np.abs(covariance - np.eye(width)).max(initial=0.0))
    explained = fitted.variances[:width] / (fitted.total or 1.0)

    columns = [c for c in other_columns(rows, *(f.name for f in ADDED)) if c != vector]
    schema = StructType([rows.schema[c] for c in columns] + ADDED)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _batches(batches, size):
            each = pa.array(np.repeat(np.arange(len(x)), width))
            added = [
                np.tile(np.arange(1, width + 1, dtype=np.int32), len(x)), np.full(len(each), fitted.n), fitted.deviations(x).take(each),
                fitted.apply(x, width).ravel(), np.tile(explained, len(x)), np.full(len(each), error),
            ]
            yield pa.RecordBatch.from_arrays([*(c.take(each) for c in part.columns[:-1]), *map(pa.array, added)], schema.names)

    return usable.select(*columns, "_vector").mapInArrow(scan, schema)
