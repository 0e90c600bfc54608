"""Raw text logs: one row per line with its file and 1-based line number, in batch or as files arrive.

Spark's text reader splits large files into byte ranges read by different
tasks and does not number lines. Numbering is done without gathering a file
in one place: each split's lines keep their read order within the task
(``monotonically_increasing_id``), lines are counted per (file, split start)
in a small aggregate, and a running sum of those counts over the splits of a
file gives each split's first line number.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _located(raw: DataFrame, root: str) -> DataFrame:
    """``log_file, block, line``: each line with its file, relative to ``root``, and the start of its split."""
    before = r"^.*?" + re.escape(root.split("://")[-1]) + "/"
    file = F.regexp_replace(F.input_file_name(), before, "")
    return raw.select(file.alias("log_file"), F.input_file_block_start().alias("block"), F.col("value").alias("line"))


def number_lines(located: DataFrame) -> DataFrame:
    """``located`` with ``line_no`` in place of ``block``, for whole files whose lines are still in read order.

    Other columns stay. The rows are used twice, so they have to come in the
    same order each time: straight from the files, or persisted.
    """
    placed = located.withColumn("_pos", F.monotonically_increasing_id())
    per_split = placed.groupBy("log_file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_split.select("log_file", "block", (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    numbered = placed.join(starts, ["log_file", "block"]).withColumn("line_no", F.col("_start") + F.col("_pos"))
    return numbered.select("log_file", "line_no", *[c for c in located.columns if c not in ("log_file", "block")])


def read_log_lines(spark: SparkSession, root: str, pattern: str = "*/*.log") -> DataFrame:
    """``log_file, line_no, line`` for every line of the files matching ``root/pattern``.

    ``log_file`` is the path relative to ``root`` (for example
    ``edge-01/access-20250303.log``).
    """
    root = root.rstrip("/")
    return number_lines(_located(spark.read.text(f"{root}/{pattern}"), root))


def stream_log_files(spark: SparkSession, root: str, pattern: str = "*/*.log", files_per_batch: int | None = None) -> DataFrame:
    """``log_file, block, line`` for the lines of files as they arrive under ``root``, each file once.

    A file belongs to one micro-batch as a whole, so ``number_lines`` can number
    the lines of a batch. Files have to be complete when they appear (moved in,
    not written in place).
    """
    root = root.rstrip("/")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else spark.readStream
    return _located(reader.text(f"{root}/{pattern}"), root)
