"""Kafka topics as keyless text messages.

The Kafka connector ships separately from Spark; these functions build the
reader and writer and fail with Spark's own error when the connector is not on
the classpath. Record projections (``to_messages``, ``from_messages``) are plain
column expressions and work without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Connector options for one topic; ``extra`` keys are passed through (``kafka.*`` settings)."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    options.update(extra)
    return options


def to_messages(df: DataFrame, value: str, topic: str | None = None) -> DataFrame:
    """Keyless text messages: ``value`` as a string, with ``topic`` when given."""
    cols = [F.col(value).cast("string").alias("value")]
    if topic is not None:
        cols.insert(0, F.lit(topic).alias("topic"))
    return df.select(*cols)


def from_messages(records: DataFrame) -> DataFrame:
    """The text of consumed records, with their partition, offset and append time."""
    return records.select(
        F.col("partition").alias("feed_part"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrived"),
        F.col("value").cast("string").alias("line"),
    )


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A topic as a stream of feed rows (``feed_part, log_offset, arrived, line``).

    Progress is kept in the query checkpoint, not in a consumer group, so a
    restarted job resumes exactly after the last committed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    return from_messages(reader.load())


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Send each row's ``value`` as one keyless message to ``topic`` (a distributed batch write)."""
    messages.select("value").write.format("kafka").options(**kafka_options(servers, topic)).save()
