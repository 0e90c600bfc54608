"""Fixed schemas of the raw tables and their batch and stream readers.

Schemas are declared, never inferred: a stream needs one up front, and a fixed
schema keeps a scan from sampling files at 100 TB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_FEED_SCHEMA = T.StructType([
    T.StructField("feed_part", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOGIN_EVENTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ORDER_EVENTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

PLACED_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount_cents", T.LongType()),
])

SCHEMAS = {
    "behavior_feed": BEHAVIOR_FEED_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
    "login_events": LOGIN_EVENTS_SCHEMA,
    "order_events": ORDER_EVENTS_SCHEMA,
    "placed_orders": PLACED_ORDERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive under ``path`` as table ``name``.

    ``path`` may be a folder or a glob. Files are taken oldest first;
    ``files_per_batch`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def from_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Literal rows as raw table ``name``, in its schema's column order (small inputs and examples)."""
    return spark.createDataFrame(rows, SCHEMAS[name])
