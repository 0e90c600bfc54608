"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least t lie within a distance of
sqrt(2 - 2 t). Distances can only shrink when vectors are projected on a few
orthogonal directions, so the leading principal ones are enough to rule pairs
out. Vectors are put in the order of grid cells of that width and cut into
blocks. Intervals of that order are joined recursively: two intervals whose
bounding boxes are too far apart are dropped with everything in them. Only the
remaining block pairs are compared, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import Scratch, map_arrow, read_corpus

PRINCIPAL = 6
BLOCK = 4096
BLOCKS_PER_PART = 4
FAN_OUT = 8
# Rows of a block compared with the other block at a time; bounds the matrix of cosines to 32 MB.
STRIPE = 1024
# Guards the bounding boxes against rounding; the comparison itself needs none.
ROUNDING = 1e-9


def _units(batch: pa.RecordBatch) -> Iterator[dict]:
    """Each vector scaled to length 1 as bytes; null where it has no direction."""
    found = []
    for values in batch.column(1).to_pylist():
        unit = None
        if values and None not in values:
            vector = np.array(values, np.float64)
            top = np.abs(vector).max()
            if np.isfinite(top) and top > 0:
                vector /= top
                unit = (vector / math.sqrt(vector @ vector)).tobytes()
        found.append(unit)
    yield {"id": batch.column(0), "unit": found, "size": [0 if u is None else len(u) // 8 for u in found]}


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _principal_directions(classes: DataFrame, size: int) -> np.ndarray:
    """The leading principal directions of all vectors, from sums that every task adds up for itself."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            rows = np.column_stack((rows, np.ones(len(rows))))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = classes.select("unit").mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros((size + 1) ** 2)
    for place, value in sums:
        total[place] = value
    total = total.reshape(size + 1, size + 1)
    mean = total[-1, :-1] / total[-1, -1]
    _, directions = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return directions[:, ::-1][:, :PRINCIPAL]


def _stripe_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component labels of the rows and columns of a matrix of links, all of which have one."""
    rows, columns = np.arange(linked.shape[0]), np.full(linked.shape[1], linked.shape[0])
    while True:
        columns_now = np.minimum(columns, np.where(linked, rows[:, None], columns.max(initial=0)).min(axis=0))
        rows_now = np.minimum(rows, np.where(linked, columns_now[None, :], linked.shape[0]).min(axis=1))
        if (rows_now == rows).all() and (columns_now == columns).all():
            return rows, columns
        rows, columns = rows_now, columns_now


def _compare(size: int, threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Weighted link counts of a block pair's vectors, and links that join the same vectors as all links do."""
        left = table.filter(pa.compute.equal(table["side"], 0)).sort_by("id")
        right = table.filter(pa.compute.equal(table["side"], 1)).sort_by("id")
        itself = right.num_rows == 0
        right = left if itself else right
        a, b = _matrix(left["unit"], size), _matrix(right["unit"], size)
        ids_a, ids_b = left["id"].to_numpy(), right["id"].to_numpy()
        copies_a, copies_b = left["copies"].to_numpy(), right["copies"].to_numpy()
        nodes, roots, links = [], [], []
        for low in range(0, len(a), STRIPE):
            linked = a[low : low + STRIPE] @ b.T >= threshold
            if itself:
                linked[np.arange(len(linked)), low + np.arange(len(linked))] = False
            rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(rows):
                continue
            linked = linked[np.ix_(rows, columns)]
            row_labels, column_labels = _stripe_labels(linked)
            nodes += [ids_a[low + rows], ids_b[columns]]
            roots += [ids_a[low + rows[row_labels]], ids_a[low + rows[column_labels]]]
            links += [linked @ copies_b[columns], np.zeros(len(columns), np.int64) if itself else copies_a[low + rows] @ linked]
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (nodes, roots, links)]
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("a", "b", "links"), joined)})

    return compare


def _near_boxes(reach: float) -> F.Column:
    """Whether the bounding boxes with prefixes x_ and y_ are within ``reach`` of each other."""
    gaps = [F.greatest(F.col(f"x_low{k}") - F.col(f"y_high{k}"), F.col(f"y_low{k}") - F.col(f"x_high{k}"), F.lit(0.0)) for k in range(PRINCIPAL)]
    return sum((g * g for g in gaps), F.lit(0.0)) <= (reach + ROUNDING) ** 2


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _block_pairs(blocks: DataFrame, parts: int, reach: float, scratch: Scratch) -> DataFrame:
    """Pairs (x, y) of blocks that may hold near vectors, by descending through ever shorter intervals."""
    corners = [F.min(f"low{k}").alias(f"low{k}") for k in range(PRINCIPAL)] + [F.max(f"high{k}").alias(f"high{k}") for k in range(PRINCIPAL)]
    levels = [blocks.withColumn("node", F.col("block")).withColumn("parent", F.floor(F.col("block") / BLOCKS_PER_PART))]
    width = parts
    while True:
        above = levels[-1].groupBy(F.col("parent").alias("node")).agg(*corners)
        levels.append(above.withColumn("parent", F.floor(F.col("node") / FAN_OUT)))
        if width <= 1:
            break
        width = -(-width // FAN_OUT)
    pairs = levels.pop().select(F.col("node").alias("x"), F.col("node").alias("y"))
    for level in reversed(levels):
        pairs = pairs.join(_side(level, "x"), F.col("x") == F.col("x_parent")).join(_side(level, "y"), F.col("y") == F.col("y_parent"))
        pairs = pairs.where((F.col("x_node") <= F.col("y_node")) & _near_boxes(reach))
        pairs = scratch.write(pairs.select(F.col("x_node").alias("x"), F.col("y_node").alias("y")))
    return pairs


def _links_of_size(classes: DataFrame, size: int, threshold: float, scratch: Scratch) -> DataFrame:
    """Links (a, b, links) between the distinct unit vectors of one length."""
    directions = _principal_directions(classes, size)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    parts = classes.count() // (BLOCK * BLOCKS_PER_PART) + 1

    def place(batch: pa.RecordBatch) -> Iterator[dict]:
        spots = np.zeros((len(batch), PRINCIPAL))
        spots[:, : directions.shape[1]] = _matrix(batch.column(1), size) @ directions
        cells = np.floor(spots / max(reach, 1e-3)).astype(np.int32)
        yield {"id": batch.column(0), "unit": batch.column(1), "copies": batch.column(2), "cell": list(cells), "spot": list(spots)}

    placed = map_arrow(classes.select("id", "unit", "copies"), place, "id long, unit binary, copies long, cell array<int>, spot array<double>")
    ordered = placed.repartitionByRange(parts, "cell", "spot", "id").sortWithinPartitions("cell", "spot", "id")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A range that comes out larger than planned fills its blocks again from the first, which widens their boxes.
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            blocks = part * BLOCKS_PER_PART + (seen + np.arange(len(batch))) // BLOCK % BLOCKS_PER_PART
            seen += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], [*batch.schema.names, "block"])

    numbered = ordered.drop("cell").mapInArrow(number, "id long, unit binary, copies long, spot array<double>, block long")
    numbered = scratch.write(numbered)
    corners = [F.min(F.col("spot")[k]).alias(f"low{k}") for k in range(PRINCIPAL)] + [F.max(F.col("spot")[k]).alias(f"high{k}") for k in range(PRINCIPAL)]
    pairs = _block_pairs(numbered.groupBy("block").agg(*corners), parts, reach, scratch)
    sides = pairs.select("x", "y", F.col("x").alias("block"), F.lit(0).alias("side"))
    sides = sides.unionByName(pairs.where("x <> y").select("x", "y", F.col("y").alias("block"), F.lit(1).alias("side")))
    dealt = numbered.drop("spot").join(sides, "block").select("x", "y", "side", "id", "unit", "copies")
    return scratch.write(dealt.groupBy("x", "y").applyInArrow(_compare(size, threshold), "a long, b long, links long"))


def cosine_components(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: (``id_col``, n_links, component_id, kept).

    Vectors link when their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the vector of that id.
    Vectors that are null, empty or zero, or that hold a null or non-finite
    component, link with nothing, as do vectors of different lengths. Equal
    vectors are compared once and counted in full. Ids must be unique.
    """
    raw = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    with Scratch(vectors.sparkSession, "cosine-join") as scratch:
        units = scratch.write(map_arrow(raw, _units, "id long, unit binary, size int"), keep=True)
        classes = units.where("size > 0").groupBy("size", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        classes = scratch.write(classes, keep=True)
        links = classes.select(F.col("id").alias("a"), F.col("id").alias("b"), (F.col("copies") - 1).alias("links"))
        for size in [r["size"] for r in classes.select("size").distinct().collect()]:
            links = links.unionByName(_links_of_size(classes.where(F.col("size") == size), size, threshold, scratch))
        counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
        components = connected_components(links.select("a", "b"), scratch)
        found = classes.join(counts.join(components, "node").withColumnRenamed("node", "id"), "id").drop("id", "copies")
        found = scratch.write(found, keep=True)
    result = units.join(found, ["size", "unit"], "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine 0.9 or more."""
    return cosine_components(read_corpus(spark, data_dir, "embeddings"))
