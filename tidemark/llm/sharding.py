"""Sharding by vector bin packing: bytes, tokens and rows of all shards are balanced together.

Equal texts form one group, which goes to one shard. Each group is placed where
the dot product of its sizes with the shard's remaining capacity is highest,
largest groups first. The few groups large enough to matter for a whole shard
are placed first, in one go; all others are dealt into cells that are filled
side by side, each against its share of the capacity that is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, read_corpus

SIZES = ["bytes", "tokens", "rows"]
GROUP = ["size", "text_crc32", "text_hash", "part"]
# A group with more than this share of any total is large. There are at most 3 / LARGE of them.
LARGE = 1 / 4_000
# Smaller groups placed in one cell.
CELL_GROUPS = 50_000
# Rows numbered together within a shard.
NUMBERED_ROWS = 50_000


def place_groups(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Shard of each group (row of ``sizes``), filling up ``capacity`` (shards by sizes), which is changed.

    Both are in units in which the sizes are comparable. Groups are taken in the
    order given. Equal scores go to the lowest shard.
    """
    chosen = np.empty(len(sizes), np.int32)
    for k, size in enumerate(sizes):
        chosen[k] = shard = int(np.argmax(capacity @ size))
        capacity[shard] -= size
    return chosen


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (``id_col``, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus one; a null text has none and counts
    as empty. Shards get nearly equal bytes, tokens (white space between words,
    plus one) and rows. ``slot`` numbers the rows of a shard from 0 without
    gaps. A group of equal texts that is larger than a fair shard is split into
    parts of half a shard. Repeated ids are kept as rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spaces = F.octet_length(text) - F.octet_length(F.translate(text, " \t\n\r", ""))
    with Scratch(docs.sparkSession, "sharding") as scratch:
        rows = docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            (spaces + 1).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
        rows = scratch.write(rows.withColumn("row", F.monotonically_increasing_id()))
        totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
        totals = np.array([float(t or 0) or 1.0 for t in totals])

        copies = rows.groupBy("size", "text_crc32", "text_hash").agg(F.count("*").alias("copies"), F.first("tokens").alias("each"))
        shares = F.greatest(*[F.col(c) * F.col("copies") / float(t) for c, t in zip(("size", "each"), totals)], F.col("copies") / float(totals[2]))
        copies = copies.withColumn("parts", F.when(shares > 1 / shards, F.ceil(shares * shards * 2)).otherwise(1).cast("int"))
        oversize = scratch.write(copies.where("parts > 1").select("text_hash", "parts"))
        # At most three groups per shard can be larger than a fair shard.
        rows = rows.join(F.broadcast(oversize), "text_hash", "left")
        rows = scratch.write(rows.withColumn("part", F.pmod(F.xxhash64("id", "row"), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts"))

        groups = rows.groupBy(*GROUP).agg(
            (F.sum("size") / float(totals[0])).alias("bytes"),
            (F.sum("tokens") / float(totals[1])).alias("tokens"),
            (F.count("*") / float(totals[2])).alias("rows"),
        )
        groups = scratch.write(groups.withColumn("largest", F.greatest(*SIZES)))
        large = groups.where(F.col("largest") > LARGE).orderBy(F.desc("largest"), *GROUP).toPandas()
        capacity = np.full((shards, len(SIZES)), 1 / shards)
        large["shard"] = place_groups(large[SIZES].to_numpy(float), capacity)

        small = groups.where(F.col("largest") <= LARGE)
        cells = small.count() // CELL_GROUPS + 1
        small = small.withColumn("cell", F.pmod(F.xxhash64(*GROUP), F.lit(cells)))
        left = capacity / np.maximum(capacity.sum(axis=0), 1e-12)

        def fill(cell: pd.DataFrame) -> pd.DataFrame:
            cell = cell.sort_values(["largest", *GROUP], ascending=False)
            sizes = cell[SIZES].to_numpy(float)
            scale = sizes.sum(axis=0)
            return cell[GROUP].assign(shard=place_groups(sizes / scale, left.copy()))

        schema = "size long, text_crc32 long, text_hash long, part int, shard int"
        placed = small.groupBy("cell").applyInPandas(fill, schema)
        placed = placed.unionByName(docs.sparkSession.createDataFrame(large[[*GROUP, "shard"]].values.tolist(), schema))
        rows = rows.join(scratch.write(placed), GROUP).select("id", "row", "size", "text_crc32", "shard")

        blocks = int(totals[2]) // NUMBERED_ROWS + 1
        rows = scratch.write(rows.withColumn("block", F.pmod(F.xxhash64("id", "row"), F.lit(blocks))), keep=True)
        before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy("shard", "block").count()
        counts = scratch.write(counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), keep=True)
    within = Window.partitionBy("shard", "block").orderBy("id", "row")
    return rows.join(counts, ["shard", "block"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.row_number().over(within) - 1 + F.col("before")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with equal texts together."""
    return balanced_shards(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
