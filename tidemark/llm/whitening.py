"""Whitening of embeddings: uncorrelated coordinates of variance one along the directions of greatest variance.

Coordinates are whole numbers (fixed point), so their sums are exact, however
the rows are spread over a cluster. Vectors are centred before they are
multiplied, which keeps small variances around a large mean. The scatter matrix
has a fixed size; its pivoted Cholesky factor is rotated by one-sided Jacobi
steps until its columns are orthogonal. Their squared lengths are then the
eigenvalues, and the columns scaled to length one are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, map_arrow

COMPONENTS = 8
_EXACT_LONG = float(1 << 62)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))


@dataclass
class Whitening:
    """What whitening has learned from ``rows`` vectors with the exact coordinate ``sums``."""

    rows: int
    sums: list[int]
    components: np.ndarray  # unit vectors, one a row, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance

    def apply(self, vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """(``id_col``, deviation, whitened): the exact squared length of ``rows * vector - sums``, and new coordinates."""
        rows, sums, scaled = self.rows, self.sums, self.components / np.sqrt(self.variances)[:, None]

        def work(batch: pa.RecordBatch) -> Iterator[dict]:
            points = _matrix(batch.column(1))
            whitened = centred(points, rows, sums) @ scaled.T
            yield {"id": batch.column(0), "deviation": exact_deviation(points, rows, sums), "whitened": _lists(whitened)}

        kind = vectors.schema[id_col].dataType.simpleString()
        plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
        schema = f"id {kind}, deviation decimal(38,0), whitened array<double>"
        return map_arrow(plain, work, schema).withColumnRenamed("id", id_col)


def centred(points: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    """``points`` less their mean ``sums / rows``, whose whole part is taken off as a whole number."""
    whole = np.array([s // rows for s in sums], np.int64)
    return (points - whole).astype(np.float64) - np.array([s % rows / rows for s in sums])


def exact_deviation(points: np.ndarray, rows: int, sums: list[int]) -> pa.Array:
    """Sum over the coordinates of ``(rows * point - sum)**2`` for every point, as a whole number."""
    largest = float(rows) * (np.abs(centred(points, rows, sums)).max(initial=0.0) + 1)
    if max(largest**2 * len(sums), float(rows) * np.abs(points.astype(float)).max(initial=0.0)) < _EXACT_LONG:
        return pa.array(((rows * points - np.array(sums)) ** 2).sum(axis=1))
    found = [sum((rows * x - s) ** 2 for x, s in zip(point, sums)) for point in points.tolist()]
    return pa.array([Decimal(f) if f < 10**38 else None for f in found], pa.decimal128(38, 0))


def _sums(vectors: DataFrame, size: int) -> list[int]:
    """Exact sum of every coordinate."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            points = _matrix(batch.column(0))
            total += (points >> 32).sum(axis=0).astype(object) * (1 << 32) + (points & 0xFFFFFFFF).sum(axis=0)
        values = pa.array([Decimal(t) for t in total.tolist()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), values], ["cell", "value"])

    parts = vectors.mapInArrow(add, "cell int, value decimal(38,0)")
    return [int(row["value"]) for row in parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()]


def _scatter(vectors: DataFrame, rows: int, sums: list[int]) -> np.ndarray:
    """Sum of the products of every two centred coordinates; each task sends one matrix."""
    size = len(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            points = centred(_matrix(batch.column(0)), rows, sums)
            total += points.T @ points
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    parts = vectors.mapInArrow(add, "cell int, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    scatter = np.zeros(size * size)
    scatter[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return scatter.reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor ``f`` with ``f @ f.T`` equal to a positive semi-definite ``matrix``, with one column for each rank.

    Every step takes the largest diagonal entry left, so the rows of the factor, put in
    the order of the steps, form a lower triangle.
    """
    left = np.diag(matrix).astype(float)
    least = left.max(initial=0.0) * len(left) * np.finfo(float).eps
    columns: list[np.ndarray] = []
    done = np.zeros(len(left), bool)
    while not done.all():
        pivot = int(np.argmax(np.where(done, -np.inf, left)))
        if left[pivot] <= least:
            break
        column = matrix[:, pivot].astype(float)
        for known in columns:
            column -= known * known[pivot]
        column[done] = 0.0
        column /= np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        done[pivot] = True
        left -= column**2
        columns.append(column)
    return np.array(columns).T.reshape(len(left), len(columns))


def rotate_to_orthogonal(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs (one-sided Jacobi) until all are orthogonal.

    A step rotates disjoint pairs together; every two columns meet once in a sweep.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    half, turned = len(order) // 2, len(order) > 1
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            left, right = order[:half], order[half:][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 4 * len(factor) * np.finfo(float).eps * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                ratio = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                a, b = a[:, turn], b[:, turn]
                columns[:, left[turn]] = cosine * (a - tangent * b)
                columns[:, right[turn]] = cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening | None:
    """Whitening along the ``components`` directions of greatest variance; None without rows.

    All vectors are read and must have one length. There are fewer directions if the
    vectors vary in fewer. The scatter matrix, one number for every two coordinates, is
    brought to the driver.
    """
    plain = vectors.select(F.col(vector_col).cast("array<bigint>").alias("vector"))
    sizes = plain.groupBy(F.size("vector").alias("size")).count().collect()
    if not sizes:
        return None
    (size, rows), *others = sizes
    if others:
        raise ValueError(f"vectors have {len(sizes)} different lengths")
    sums = _sums(plain, size)
    scatter = _scatter(plain, rows, sums)
    columns = rotate_to_orthogonal(pivoted_cholesky(scatter))
    values = (columns**2).sum(axis=0)
    first = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > 0]
    values = values[first]
    return Whitening(rows, sums, (columns[:, first] / np.sqrt(values)).T, values / rows, values / max(np.trace(scatter), 1e-300))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest distance of an entry of the covariance of column ``whitened`` from the identity matrix."""
    pairs = [(a, b) for a in range(components) for b in range(a + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]).alias(f"c{a}_{b}") for a, b in pairs]).first()
    return max((abs(value - (a == b)) for value, (a, b) in zip(found, pairs)), default=0.0)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: (``id_col``, component, n, deviation, whitened, explained, identity_error).

    ``vector_col`` holds whole numbers; vectors that are null, empty or hold a null are
    left out, and so are those of another length than most (of equally frequent lengths,
    the longest stays). Components are numbered from 1 by falling variance, of
    which each explains the share ``explained``. ``n`` is the number of vectors used,
    ``deviation`` the exact squared length of ``n * vector - sums`` and ``identity_error``
    how far the covariance of all whitened rows is from the identity. Repeated rows count
    as often as they occur. Vectors that are all equal have no components, hence no rows.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    with Scratch(vectors.sparkSession, "whitening") as scratch:
        plain = scratch.write(plain.where("size(vector) > 0 and not exists(vector, x -> x is null)"))
        common = plain.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        if common:
            plain = plain.where(F.size("vector") == common["size"])
        model = fit_whitening(plain, "vector", components)
        if model is None or not len(model.variances):
            return vectors.sparkSession.createDataFrame([], schema)
        whitened = scratch.write(model.apply(plain, "id", "vector"), keep=True)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    error = identity_error(whitened, len(model.variances))
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("k")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
