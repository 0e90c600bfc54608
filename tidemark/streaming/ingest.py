"""Streaming ingest: parse arriving behaviour records and log lines, land them once, quarantine the rest.

Each micro-batch is written to its own folder, so a replayed batch replaces
itself. Before that, rows whose key was landed by another batch are left out by
an anti join, which reads only the landed keys in the batch's own key range. So
a record is landed once however late or out of order a copy arrives, and no
state has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import parse_access, parse_behavior
from tidemark.sources.text import number_lines
from tidemark.storage import has_data_files
from tidemark.streaming.sinks import run_until_done, write_batch

BEHAVIOR_LANDED = ["feed_part", "log_offset", "user_id", "item_id", "category_id", "behavior", "ts"]
BEHAVIOR_QUARANTINE = ["feed_part", "log_offset", "line", "reason"]
ACCESS_LANDED = ["log_file", "line_no", "ip", "user_id", "ts", "method", "url"]
ACCESS_QUARANTINE = ["log_file", "line_no", "line", "reason"]


def _new_rows(rows: DataFrame, root: str, batch_id: int, key: list[str]) -> DataFrame:
    """``rows`` once per ``key``, without keys that other batches have written under ``root``."""
    spark = rows.sparkSession
    rows = rows.dropDuplicates(key)
    if not has_data_files(spark, root):
        return rows
    bounds = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in key for f in (F.min, F.max)]).first()
    schema = T.StructType([*(rows.schema[k] for k in key), T.StructField("batch_id", T.LongType())])
    written = spark.read.schema(schema).parquet(root).where(F.col("batch_id") != batch_id)
    for k in key:
        written = written.where(F.col(k).between(bounds[f"min_{k}"], bounds[f"max_{k}"]))
    return rows.join(written.select(*key), key, "left_anti").select(*rows.columns)


def _landing_handler(landed: str, quarantine: str, landed_cols: list[str], quarantine_cols: list[str], key: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = number_lines(batch) if "block" in batch.columns else batch
            accepted = rows.where(F.col("reason").isNull()).select(*landed_cols)
            rejected = rows.where(F.col("reason").isNotNull()).select(*quarantine_cols)
            write_batch(_new_rows(accepted, landed, batch_id, key), landed, batch_id)
            write_batch(_new_rows(rejected, quarantine, batch_id, key), quarantine, batch_id)
        finally:
            batch.unpersist()

    return handle


def behavior_records_stream(feed: DataFrame) -> DataFrame:
    """Parsed feed records; rows without a record key are skipped."""
    keyed = feed.where(F.col("feed_part").isNotNull() & F.col("log_offset").isNotNull())
    return keyed.select("feed_part", "log_offset", "line", *parse_behavior("line"))


def run_ingest_behavior(feed: DataFrame, landed: str, quarantine: str, checkpoint: str):
    """Land accepted behaviour records and quarantine rejected ones, for all input available now."""
    handler = _landing_handler(landed, quarantine, BEHAVIOR_LANDED, BEHAVIOR_QUARANTINE, ["feed_part", "log_offset"])
    return run_until_done(behavior_records_stream(feed), handler, checkpoint)


def access_lines_stream(lines: DataFrame) -> DataFrame:
    """Parsed log lines, from raw log files or a table of lines; the table's rows without a line key are skipped."""
    place = "line_no" if "line_no" in lines.columns else "block"
    keyed = lines.where(F.col("log_file").isNotNull() & F.col(place).isNotNull())
    return keyed.select("log_file", place, "line", *parse_access("line"))


def run_ingest_access_log(lines: DataFrame, landed: str, quarantine: str, checkpoint: str):
    """Land typed requests and quarantine rejected lines, for all input available now.

    ``lines`` is a stream of raw log files (``sources.text.stream_log_files``),
    whose lines are numbered here, or of a table of numbered lines.
    """
    handler = _landing_handler(landed, quarantine, ACCESS_LANDED, ACCESS_QUARANTINE, ["log_file", "line_no"])
    return run_until_done(access_lines_stream(lines), handler, checkpoint)
