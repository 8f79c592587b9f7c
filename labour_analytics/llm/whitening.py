"""Whiten embeddings on their leading components, found by contour integration.

Vectors are put on a grid of whole numbers first, so that sums are exact and equal
on every cluster.  Tasks add up the covariance; only that one matrix, whose size
doesn't grow with the rows, comes to the driver.  There the wanted eigenvalues are
enclosed by an interval.  Solving shifted systems at points of a circle around it
projects random vectors onto its eigenspace, a Rayleigh-Ritz step reads the
components off the projection, and this repeats until they fit to double
precision.  Counts of negative pivots (inertia) say how many eigenvalues the
interval holds, so none is missed.

Defined cases: vectors that are null, empty, of another length than most, or hold
entries that are null, not finite or beyond ``LARGEST`` are left out; equal vectors
count once in the covariance; rows given twice come out twice; rows with a null
key are kept; directions without variance have no component, so equal vectors
have none at all; a deviation that no long can hold is null; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from labour_analytics.llm.frames import fields, saved

#: Grid steps of one unit, and the number that zero becomes.
STEPS = 64
ZERO = 1_000_000
LARGEST = 2.0**50
#: Eigenvalues below this share of the variance are taken as none.
LEAST_SHARE = 1e-11
#: The greatest eigenvalue of an interval over its least, about.
SPAN = 8.0
#: Points of the half circle at which shifted systems are solved.
POINTS = 8
MOST_STEPS = 60


@dataclass(frozen=True)
class Whitening:
    """What whitens a grid vector: the fit list's size and sums, and its components in columns."""

    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, exactly."""
        wide = x if self.n * (np.abs(x).max(initial=0) + 1) < 2**60 else x.astype(object)
        return wide * self.n - np.array(self.sums, wide.dtype)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.offsets(x) / self.n).astype(float)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of the squared offsets of each vector, exactly."""
        apart = self.offsets(x)
        if x.shape[1] * (np.abs(apart).max(initial=0) + 1.0) ** 2 > 2**62:
            apart = apart.astype(object)
        return [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonals of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonals: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues are greater than ``shift``, from the signs of the pivots."""
    main, side = diagonals
    found, pivot = 0, 1.0
    for value, beside in zip(main.tolist(), [0.0, *side.tolist()]):
        pivot = (value - shift) - beside * beside / pivot
        pivot = pivot or -1e-300
        found += pivot > 0
    return found


def eigenvectors_within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit vectors, in columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, scale = len(matrix), np.linalg.norm(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * np.pi * (1 - nodes) / 2)
    width = min(size, count + count // 2 + 8)
    basis = np.random.default_rng(1).standard_normal((size, width))
    for _ in range(MOST_STEPS):
        basis = np.linalg.qr(basis)[0]
        projected = np.zeros_like(basis)
        for at, weight in zip(turn, weights):
            solved = np.linalg.solve((middle + radius * at) * np.eye(size) - matrix, basis)
            projected += weight / 2 * (radius * at * solved).real
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values <= high))
        apart = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if len(inside) == count and apart.max(initial=0) <= 1e-14 * size * scale:
            return basis[:, inside]
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high}, but {len(inside)} converged")


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues of a covariance, fewer if the others are none, and their unit vectors."""
    diagonals, total = tridiagonal(matrix), float(np.trace(matrix))
    low, high = LEAST_SHARE * total, total * (1 + 1e-9)
    wanted = min(most, count_above(diagonals, low)) if total > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    above = high
    while (found := count_above(diagonals, low)) > wanted and above - low > 1e-9 * total:
        middle = (low + above) / 2
        if count_above(diagonals, middle) >= wanted:
            low = middle
        else:
            above = middle
    top, bottom = high, low
    while top - bottom > 0.01 * top:
        middle = (top + bottom) / 2
        top, bottom = (top, middle) if count_above(diagonals, middle) else (middle, bottom)
    # Small eigenvalues need small circles to stand apart, so each covers a factor of ``SPAN`` or so.
    cuts = [top]
    while cuts[-1] > SPAN * low:
        tried = cuts[-1] / SPAN * np.geomspace(0.7, 1.4, 30)
        counts = [count_above(diagonals, t) for t in tried]
        # Cut in the middle of the widest gap there, so that equal eigenvalues stay together.
        cuts.append(float(np.median(tried[np.array(counts) == max(counts, key=counts.count)])))
    cuts.append(low)
    parts = []
    for above, below in zip(cuts, cuts[1:]):
        if count := count_above(diagonals, below) - count_above(diagonals, above):
            parts.append(eigenvectors_within(matrix, below, above, count))
    # One more Rayleigh-Ritz step over all intervals makes their vectors orthogonal to each other.
    basis = np.linalg.qr(np.concatenate(parts, axis=1))[0]
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mix)[:, ::-1][:, :wanted]


def _grid(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vectors are used, and these vectors on the grid."""
    sizes = column.value_lengths().fill_null(-1).to_numpy()
    rows = np.flatnonzero(sizes == length)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    # A null entry has become NaN, for which no comparison holds.
    used = (np.abs(entries) < LARGEST).all(axis=1)
    return rows[used], np.floor(STEPS * entries[used]).astype(np.int64) + ZERO


def _per_task(vectors: DataFrame, length: int, found: StructType, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sums of an array over all vectors; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(0, batch.num_rows, 10_000):
                part = add(np.frombuffer(b"".join(batch.column(0).slice(i, 10_000).to_pylist()), "<i8").reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            columns = [pa.array(np.arange(total.size)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(found))

    kind = "decimal(38,0)" if found["value"].dataType.typeName() == "long" else "double"
    sums = vectors.mapInArrow(run, found).groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return [r["value"] for r in sums.orderBy("place").collect()]


def fit(vectors: DataFrame, vector: str = "embedding", most: int = 16) -> tuple[Whitening, float]:
    """Fit on every distinct grid vector once; also the largest error of the whitened covariance."""
    sizes = vectors.groupBy(F.size(vector).alias("length")).count().where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    length = sizes["length"] if sizes else 1

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _grid(batch.column(0), length)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x.astype("<i8")], pa.binary())], ["x"])

    listed = saved(vectors.select(vector).mapInArrow(distinct, fields(binary="x")).distinct(), "distinct-vectors")
    n = listed.count()
    if not n:
        nothing = np.zeros(0)
        return Whitening(0, [0] * length, np.zeros((length, 0)), nothing, nothing), 0.0
    sums = [int(v) for v in _per_task(listed, length, fields(long="place value"), lambda x: x.sum(axis=0))]
    plain = Whitening(n, sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    squares = fields(long="place", double="value")

    def products(x: np.ndarray) -> np.ndarray:
        centred = plain.centred(x)
        return centred.T @ centred

    covariance = np.reshape(_per_task(listed, length, squares, products), (length, length)) / n
    values, components = leading((covariance + covariance.T) / 2, most)
    model = Whitening(n, sums, components, values, values / np.trace(covariance))
    if not len(values):
        return model, 0.0

    def whitened_products(x: np.ndarray) -> np.ndarray:
        whitened = np.column_stack([model.project(x), np.ones(len(x))])
        return whitened.T @ whitened

    moments = np.reshape(_per_task(listed, length, squares, whitened_products), (len(values) + 1, -1)) / n
    error = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(values))
    return model, float(np.abs(error).max())


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The key, ``deviation`` and ``whitened`` vector of every row that has a usable vector."""
    length = len(model.sums)
    schema = StructType().add(vectors.schema[key]).add("deviation", "long").add("whitened", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _grid(batch.column(1), length)
            if len(rows):
                whitened = pa.array(list(model.project(x)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(model.deviations(x), pa.int64()), whitened], [key, "deviation", "whitened"])

    return vectors.select(vectors[key], vectors[vector]).mapInArrow(run, schema)
