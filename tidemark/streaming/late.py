"""Page views that reach the live ranking too late, kept in a table of their own.

A window closes for good when a record with a later event time than its end
arrives. Whether a view is late therefore depends on the order of arrival
alone, and not on how the stream was cut into micro-batches, as a watermark
does. Every batch writes, beside its late views, the greatest event time so far
and how far each partition of the feed has been read; the next batch starts
from there. Both are replaced if the batch is run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import MICROS, floor_div, micros_of, seconds
from tidemark.operators.sequence import max_before
from tidemark.operators.windows import pane_index
from tidemark.plans.behavior import accepted_behavior
from tidemark.streaming.sinks import batch_folder, run_until_done, write_batch

LATE_VIEWS_SCHEMA = T.StructType([
    T.StructField("feed_part", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("windows_missed", T.IntegerType()),
])

_PROGRESS_SCHEMA = T.StructType([
    T.StructField("feed_part", T.IntegerType()),
    T.StructField("read_to", T.LongType()),
    T.StructField("newest", T.TimestampType()),
])


def windows_missed(ts: str, newest: Column, size: str = "1 hour", slide: str = "5 minutes") -> Column:
    """How many of the sliding windows that hold ``ts`` end at or before ``newest``; 0 if that is null."""
    slide_s = seconds(slide)
    closed = floor_div(micros_of(newest), slide_s * MICROS) - pane_index(ts, slide_s)
    missed = F.greatest(F.least(closed, F.lit(seconds(size) // slide_s)), F.lit(0))
    return F.when(newest.isNull(), 0).otherwise(missed).cast("int")


def _progress_before(spark: SparkSession, progress: str, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` has written to ``progress``; nothing before the first."""
    if not batch_id:
        return spark.createDataFrame([], _PROGRESS_SCHEMA)
    return spark.read.schema(_PROGRESS_SCHEMA).parquet(batch_folder(progress, batch_id - 1))


def run_late_page_views(feed: DataFrame, sink: str, progress: str, checkpoint: str):
    """Write every page view that missed a window of the hourly ranking to ``sink``, until the available input is done.

    ``feed`` arrives in the order (arrived, feed_part, log_offset). One row per
    view: its record, item and time, and ``windows_missed``, the number of its
    twelve windows that had closed; with 12 the ranking lost the view. Records
    sent again count once, as first sent. ``progress`` is a folder for the state
    between batches, one row per partition of the feed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _progress_before(spark, progress, batch_id).persist()
        columns = ["feed_part", "log_offset", "arrived", "behavior", "item_id", "ts"]
        records = accepted_behavior(batch, columns=columns).join(F.broadcast(before.select("feed_part", "read_to")), "feed_part", "left")
        records = records.where("read_to is null or log_offset > read_to").select(*columns).persist()
        try:
            newest = F.lit(before.agg(F.max("newest")).first()[0]).cast("timestamp")
            arrival_second = floor_div(micros_of("arrived"), MICROS)
            seen = max_before(records, [], ["arrived", "feed_part", "log_offset"], "ts", arrival_second, "seen")
            missed = windows_missed("ts", F.greatest("seen", newest)).alias("windows_missed")
            views = seen.where("behavior = 'pv'").select("feed_part", "log_offset", "arrived", "item_id", "ts", missed)
            write_batch(views.where("windows_missed > 0"), sink, batch_id)
            read = records.select("feed_part", F.col("log_offset").alias("read_to"), F.col("ts").alias("newest"))
            after = before.unionByName(read).groupBy("feed_part").agg(F.max("read_to").alias("read_to"), F.max("newest").alias("newest"))
            write_batch(after.coalesce(1), progress, batch_id)
        finally:
            records.unpersist()
            before.unpersist()

    return run_until_done(feed, handle, checkpoint)
