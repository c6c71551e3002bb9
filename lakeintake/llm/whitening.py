"""Whitening: turns vectors into uncorrelated components of variance one.

Entries are whole numbers (see ``fixed_point``), so their sums are exact in any order and reruns give the same
components. What reaches the driver depends on the number of dimensions alone: their sums and the products of
entries, centred before multiplying. There the scatter becomes a Cholesky factor with the largest pivots first,
whose columns are rotated in pairs (one-sided Jacobi) until all are orthogonal. Their squared lengths are then the
eigenvalues, and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_ENTRY = float(1 << 40)
EPSILON = np.finfo(float).eps


class Whitening(NamedTuple):
    """What ``fit`` learns: one row of ``components`` and one of ``variances`` for each, largest first."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def fixed_point(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """Adds ``entries`` (array<bigint>): each entry times ``scale``, rounded down; a column of that name is replaced.

    Rows go if the vector is null or empty, or has an entry that is null, not finite or over 2**40 when scaled.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    usable = F.forall("entries", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST_ENTRY))
    rows = table.withColumn("entries", scaled).where(F.coalesce(usable, F.lit(False)) & (F.size("entries") > 0))
    return rows.withColumn("entries", F.transform("entries", lambda x: F.floor(x)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(vectors), -1)


def _covariance(rows: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor: number of rows) of vectors near ``centre``.

    Every task adds up its own products; Spark sums them by pair of dimensions. A constant dimension of ones
    yields the count and what the mean is off the centre.
    """
    size = len(centre) + 1
    left, right = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            near = np.ones((len(batch), size))
            near[:, :-1] = _matrix(batch.column(0)) - centre
            total += near.T @ near
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(total[left, right])], ["i", "j", "x"])

    summed = rows.select(vector).mapInArrow(products, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    found = summed.toPandas()
    total = np.zeros((size, size))
    total[found["i"], found["j"]] = total[found["j"], found["i"]] = found["x"]
    total /= total[-1, -1]
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


def pivoted_factor(matrix: np.ndarray) -> np.ndarray:
    """Cholesky factor: its rows, taken in the order of the pivots, are triangular.

    The matrix is the factor times its transpose. Dimensions that depend on earlier pivots give no column.
    """
    rest, factor = matrix.diagonal().copy(), np.zeros_like(matrix)
    limit = len(matrix) * EPSILON * rest.max(initial=0)
    open_rows = np.ones(len(matrix), bool)
    for k in range(len(matrix)):
        pivot = int(np.argmax(np.where(open_rows, rest, -np.inf)))
        if rest[pivot] <= limit:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[open_rows, k] = column[open_rows]
        open_rows[pivot] = False
        rest -= factor[:, k] ** 2
    return factor


def orthogonal_columns(matrix: np.ndarray) -> np.ndarray:
    """The columns, rotated in pairs until all stand at right angles.

    A sweep meets every pair once, as in a tournament: half of the columns play the other half at the same time.
    """
    columns = np.pad(matrix, ((0, 0), (0, matrix.shape[1] % 2))).T.copy()
    order, half = np.arange(len(columns)), len(columns) // 2
    turned = half > 0
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            one, other = order[:half], order[half:][::-1]
            a, b = columns[one], columns[other]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            slanted = np.abs(ab) > len(order) * EPSILON * np.sqrt(aa * bb)
            if slanted.any():
                turned = True
                ratio = (bb - aa) / np.where(slanted, 2 * ab, 1)
                tangent = np.where(slanted, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)[:, None]
                cosine = 1 / np.hypot(1, tangent)
                columns[one], columns[other] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order[1:] = np.roll(order[1:], 1)
    return columns.T[:, : matrix.shape[1]]


def fit(rows: DataFrame, entries: str, components: int) -> tuple[DataFrame, Whitening]:
    """The rows that can be whitened, and the components of their ``entries`` (array<bigint>).

    All vectors need one length; the most frequent counts (of equals, the longest) and others go. There are fewer
    components than asked for if the vectors vary in fewer directions, and none without rows.
    """
    places = rows.select(F.size(entries).alias("size"), F.posexplode(entries).alias("place", "entry"))
    sums = places.groupBy("size", "place").agg(F.count("*").alias("count"), F.sum("entry").alias("sum")).toPandas()
    if sums.empty:
        return rows, Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    count, size = max(zip(sums["count"], sums["size"]))
    sums = [int(x) for x in sums[sums["size"] == size].sort_values("place")["sum"]]
    rows = rows.where(F.size(entries) == int(size))
    covariance = _covariance(rows, entries, np.array([round(x / count) for x in sums], float))
    columns = orthogonal_columns(pivoted_factor(covariance))
    variances = (columns**2).sum(axis=0)
    chosen = np.argsort(-variances, kind="stable")[:components]
    directions = (columns[:, chosen] / np.sqrt(variances[chosen])).T
    return rows, Whitening(int(count), sums, directions, variances[chosen], float(covariance.trace()))


def whitened(entries: Column, model: Whitening) -> Column:
    """The vectors' components, each with mean zero and variance one (array<double>)."""
    whole = np.array([x // max(model.count, 1) for x in model.sums], float)
    part = np.array([x % max(model.count, 1) / max(model.count, 1) for x in model.sums])
    weights = (model.components / np.sqrt(model.variances)[:, None]).T

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = (_matrix(vectors) - whole - part) @ weights if weights.size else np.zeros((len(vectors), 0))
        offsets = np.arange(len(vectors) + 1) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel()))

    return project(entries)


def identity_error(rows: DataFrame, vector: str, size: int) -> float:
    """How far the covariance of whitened vectors is from the identity matrix, at its worst entry."""
    if not size:
        return 0.0
    return float(np.abs(_covariance(rows, vector, np.zeros(size)) - np.eye(size)).max())


def squared_distance(entries: Column, model: Whitening) -> Column:
    """Exact squared distance from the mean, times the squared number of rows (decimal(38,0))."""
    apart = F.zip_with(entries, F.lit(model.sums).cast("array<bigint>"), lambda x, total: x * model.count - total)
    whole = F.transform(apart, lambda x: x.cast("decimal(19,0)"))
    return F.aggregate(whole, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
