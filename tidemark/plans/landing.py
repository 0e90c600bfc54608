"""Landing jobs: write parsed records to tables, quarantine bad lines, merge by key.

Tables are plain Parquet folders. A merge appends only rows whose key is not
in the table yet; the anti join reads only the landed keys within the input's
own key range. Reruns over the same or overlapping input add nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.access import LINE_KEY, REQUEST_COLUMNS, parsed_lines
from tidemark.plans.behavior import (
    BEHAVIOR_COLUMNS,
    BEHAVIOR_TOPIC,
    RECORD_KEY,
    land_behavior_by_day_rows,
    parsed_feed,
    publish_records,
)
from tidemark.sources.kafka import publish
from tidemark.storage import has_data_files, remove_run_folder


class BadLineError(ValueError):
    """Raised in ``fail`` mode for the first line that cannot be parsed."""


@dataclass
class LandingResult:
    landed: int
    quarantined: int


def merge_by_key(rows: DataFrame, table: str, key: Sequence[str], partition_by: str | None = None) -> int:
    """Append the ``rows`` whose ``key`` is not yet in ``table``; return how many were appended.

    ``rows`` must hold one row per key. The new rows are written once to a
    fresh staging folder first, so the table read by the anti join is not the
    one being written, and the count comes from the staged files.
    """
    spark = rows.sparkSession
    schema = rows.schema
    new = rows
    if has_data_files(spark, table):
        # Only the landed keys in the input's own range can be repeated; the range prunes partitions and row groups.
        bounds = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in key for f in (F.min, F.max)]).first()
        existing = spark.read.schema(schema).parquet(table).select(*key)
        for k in key:
            existing = existing.where(F.col(k).between(bounds[f"min_{k}"], bounds[f"max_{k}"]))
        new = rows.join(existing, list(key), "left_anti").select(*rows.columns)
    staged = f"{table.rstrip('/')}_staging-{uuid.uuid4().hex}"
    new.write.parquet(staged)
    added = spark.read.schema(schema).parquet(staged)
    count = added.count()
    out = added.write.mode("append")
    if partition_by:
        out = out.partitionBy(partition_by)
    out.parquet(table)
    remove_run_folder(spark, staged)
    return count


def read_landed(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """A landed table with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(table).select(*like.columns)


def _check_fail_mode(rejected: DataFrame, key: Sequence[str], on_error: str) -> None:
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    if on_error == "fail":
        first = rejected.orderBy(*key).select(*key, "reason").first()
        if first is not None:
            where = ", ".join(f"{k}={first[k]}" for k in key)
            raise BadLineError(f"cannot parse line at {where}: {first['reason']}")


def land_behavior(feed: DataFrame, landed: str, quarantine: str, on_error: str = "drop") -> LandingResult:
    """Merge accepted behaviour records into ``landed`` and rejected ones into ``quarantine``.

    ``on_error='fail'`` stops before writing anything when any line is bad.
    """
    parsed = parsed_feed(feed)
    accepted = parsed.where(F.col("reason").isNull()).select(*BEHAVIOR_COLUMNS).dropDuplicates(RECORD_KEY)
    rejected = parsed.where(F.col("reason").isNotNull()).select("feed_part", "log_offset", "line", "reason").dropDuplicates(RECORD_KEY)
    _check_fail_mode(rejected, RECORD_KEY, on_error)
    return LandingResult(
        merge_by_key(accepted, landed, RECORD_KEY, "feed_part"),
        merge_by_key(rejected, quarantine, RECORD_KEY, "feed_part"),
    )


def land_requests(lines: DataFrame, landed: str, quarantine: str, on_error: str = "drop") -> LandingResult:
    """Merge typed requests into ``landed`` and rejected lines into ``quarantine``, keyed by file and line."""
    parsed = parsed_lines(lines)
    accepted = parsed.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS).dropDuplicates(LINE_KEY)
    rejected = parsed.where(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason").dropDuplicates(LINE_KEY)
    _check_fail_mode(rejected, LINE_KEY, on_error)
    return LandingResult(
        merge_by_key(accepted, landed, LINE_KEY, "log_file"),
        merge_by_key(rejected, quarantine, LINE_KEY, "log_file"),
    )


def publish_feed(feed: DataFrame, servers: str, topic: str = BEHAVIOR_TOPIC) -> None:
    """Send every record's line to ``topic`` as a keyless message, once per record."""
    publish(publish_records(feed, topic), servers, topic)


def write_by_day(feed: DataFrame, folder: str) -> None:
    """Write accepted records partitioned by ``event_date``, replacing only the dates in the input."""
    rows = land_behavior_by_day_rows(feed)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(folder)
    )


def read_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day-partitioned table as written, ``event_date`` included."""
    return spark.read.parquet(folder)


def land_behavior_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the behaviour ingest job into a fresh table under the scratch folder; return the landed rows.

    Accepted records are merged by ``(feed_part, log_offset)`` into the landed
    table and rejected ones into the quarantine beside it.
    """
    from tidemark.plans.behavior import accepted_behavior
    from tidemark.session import new_run_dir
    from tidemark.sources.tables import read_table

    root = new_run_dir(spark, "behavior-landing")
    feed = read_table(spark, data_dir, "behavior_feed")
    land_behavior(feed, f"{root}/landed", f"{root}/quarantine")
    return read_landed(spark, f"{root}/landed", accepted_behavior(feed))


def land_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the access-log ingest job into a fresh table under the scratch folder; return the typed requests."""
    from tidemark.plans.access import accepted_requests
    from tidemark.session import new_run_dir
    from tidemark.sources.tables import read_table

    root = new_run_dir(spark, "access-landing")
    lines = read_table(spark, data_dir, "access_lines")
    land_requests(lines, f"{root}/landed", f"{root}/quarantine")
    return read_landed(spark, f"{root}/landed", accepted_requests(lines))


def land_behavior_by_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted records into a fresh day-partitioned folder under the scratch folder; return it read back."""
    from tidemark.session import new_run_dir
    from tidemark.sources.tables import read_table

    folder = new_run_dir(spark, "behavior-by-day")
    feed = read_table(spark, data_dir, "behavior_feed")
    write_by_day(feed, folder)
    return read_landed(spark, folder, land_behavior_by_day_rows(feed))
