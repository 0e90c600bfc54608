"""Jobs over the user-behaviour feed: ingest, validation, landing and page-view rankings.

A feed record is identified by ``(feed_part, log_offset)``; a redelivered
record is an exact copy of the first delivery. Since copies are equal, every
filter can run before de-duplication, which keeps the de-duplication shuffle
down to the rows a job actually needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_behavior
from tidemark.functions.report import HOT_ITEMS_LAYOUT, render_reports
from tidemark.functions.time import MICROS, floor_div, floor_time, micros_of, seconds, utc_date
from tidemark.operators.sequence import max_before
from tidemark.operators.windows import pane_index, sliding_counts, sum_spans_to_windows, top_n, tumbling_counts
from tidemark.session import write_intermediate
from tidemark.sources.tables import read_table

RECORD_KEY = ["feed_part", "log_offset"]
BEHAVIOR_COLUMNS = ["feed_part", "log_offset", "user_id", "item_id", "category_id", "behavior", "ts"]

# The four behaviour texts the shop sends: page view, cart add, favourite, purchase.
KNOWN_BEHAVIORS = ("pv", "cart", "fav", "buy")

# Topic the behaviour feed is published to.
BEHAVIOR_TOPIC = "hotitems"

# Offsets per bucket when scanning a topic partition in offset order.
OFFSET_BUCKET = 1_000_000


# ---------------------------------------------------------------- parsing

def parsed_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its parse: key, arrival, line, typed fields and ``reason``."""
    return feed.select("feed_part", "log_offset", "arrived", "line", *parse_behavior("line"))


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per ``(feed_part, log_offset)``; repeated rows are copies, so any one is kept."""
    return df.dropDuplicates(RECORD_KEY)


def accepted_behavior(feed: DataFrame, where: Column | None = None, columns: Sequence[str] = BEHAVIOR_COLUMNS) -> DataFrame:
    """Accepted records, one per ``(feed_part, log_offset)``, optionally filtered by ``where``.

    ``where`` is applied before de-duplication (valid because copies are
    equal), so the scan filters and projects before any shuffle.
    """
    rows = parsed_feed(feed).where(F.col("reason").isNull())
    if where is not None:
        rows = rows.where(where)
    keep = list(dict.fromkeys([*RECORD_KEY, *columns]))
    return dedupe_records(rows.select(*keep)).select(*columns)


def page_views(feed: DataFrame, columns: Sequence[str] = BEHAVIOR_COLUMNS) -> DataFrame:
    """Accepted records whose behaviour is exactly ``pv``."""
    return accepted_behavior(feed, F.col("behavior") == "pv", columns)


def rejected_behavior(feed: DataFrame) -> DataFrame:
    """Records whose line cannot be parsed, with the first failing check."""
    rows = parsed_feed(feed).where(F.col("reason").isNotNull())
    return dedupe_records(rows.select("feed_part", "log_offset", "line", "reason"))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_feed")


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour records, one per accepted feed record."""
    return accepted_behavior(_feed(spark, data_dir))


def behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest quarantine: unparseable records and why."""
    return rejected_behavior(_feed(spark, data_dir))


def publish_records(feed: DataFrame, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    """Messages that publish the feed: one keyless ``(topic, value)`` per record with a line."""
    records = dedupe_records(feed.where(F.col("line").isNotNull()).select(*RECORD_KEY, "line"))
    return records.select(F.lit(topic).alias("topic"), F.col("line").alias("value"))


def publish_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of a replay of the behaviour feed into its topic (``BEHAVIOR_TOPIC``)."""
    return publish_records(_feed(spark, data_dir))


# ---------------------------------------------------------------- validation

def late_records(accepted: DataFrame) -> DataFrame:
    """Accepted records with an event time earlier than an earlier offset's in the same partition.

    Adds ``max_before`` (the greatest earlier ts) to each such record.
    """
    bucket = floor_div(F.col("log_offset"), OFFSET_BUCKET)
    scanned = max_before(accepted, ["feed_part"], ["log_offset"], "ts", bucket)
    return scanned.where(F.col("ts") < F.col("max_before"))


def late_behavior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after records with later event times in their partition, and by how much."""
    accepted = accepted_behavior(_feed(spark, data_dir), columns=["feed_part", "log_offset", "ts"])
    late = late_records(write_intermediate(accepted, "accepted-times"))
    lateness = F.unix_seconds("max_before") - F.unix_seconds("ts")
    return late.select("feed_part", "log_offset", "ts", lateness.alias("lateness_s"))


def validate_behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: record and offset counts, redeliveries, accepted and rejected lines, lateness."""
    return validate_feed(_feed(spark, data_dir))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Partition health of a feed DataFrame (see ``validate_behavior_feed``)."""
    # Parse first, so that the shuffle carries a flag and a time instead of the line.
    parsed = parsed_feed(feed).select(*RECORD_KEY, "arrived", "ts", F.col("reason").isNull().alias("ok"))
    per_record = parsed.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("ok").alias("ok"),
        F.first("ts").alias("ts"),
        F.min("arrived").alias("arrived"),
    )
    # One pass: the running maximum of accepted times runs over every record
    # (rejected ones carry no time), and all counts aggregate from its output.
    bucket = floor_div(F.col("log_offset"), OFFSET_BUCKET)
    per_record = write_intermediate(per_record.withColumn("ts", F.when(F.col("ok"), F.col("ts"))), "feed-records")
    scanned = max_before(per_record, ["feed_part"], ["log_offset"], "ts", bucket)
    late = F.col("ok") & (F.col("ts") < F.col("max_before"))
    per_part = scanned.groupBy("feed_part").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
        F.sum(F.col("ok").cast("long")).alias("accepted"),
        F.sum((~F.col("ok")).cast("long")).alias("rejected"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
        F.count(F.when(late, F.lit(1))).alias("late_records"),
    )
    return per_part.select(
        "feed_part",
        "records",
        "repeated_rows",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "accepted",
        "rejected",
        "first_arrived",
        "last_arrived",
        "late_records",
    )


def land_behavior_by_day_rows(feed: DataFrame) -> DataFrame:
    """Accepted records with their UTC ``event_date``, the layout of the day-partitioned table."""
    return accepted_behavior(feed).withColumn("event_date", utc_date("ts"))


def land_behavior_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with the UTC event date they are landed under."""
    return land_behavior_by_day_rows(_feed(spark, data_dir))


# ---------------------------------------------------------------- rankings

def _rank_order(cnt: str, key: str) -> list[Column]:
    return [F.col(cnt).desc(), F.col(key).asc()]


def sliding_item_counts_of(feed: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    views = page_views(feed, ["item_id", "ts"])
    return sliding_counts(views, "item_id", "ts", size, slide)


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in every one-hour window sliding by five minutes."""
    return sliding_item_counts_of(_feed(spark, data_dir))


def hot_items_of(feed: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items by page views per sliding window: ``window_end, rank, item_id, cnt``."""
    counts = sliding_item_counts_of(feed, size, slide)
    return top_n(counts, "window_end", _rank_order("cnt", "item_id"), n).select("window_end", "rank", "item_id", "cnt")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three items with most page views in the preceding hour."""
    return hot_items_of(_feed(spark, data_dir))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text report of each window's top-three items."""
    return render_reports(hot_items(spark, data_dir), "item_id", HOT_ITEMS_LAYOUT)


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three categories with most page views in the preceding hour."""
    views = page_views(_feed(spark, data_dir), ["category_id", "ts"])
    counts = sliding_counts(views, "category_id", "ts", "1 hour", "5 minutes")
    return top_n(counts, "window_end", _rank_order("cnt", "category_id"), 3).select(
        "window_end", "rank", "category_id", "cnt"
    )


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three most viewed items of each category in the preceding hour."""
    views = page_views(_feed(spark, data_dir), ["category_id", "item_id", "ts"])
    counts = sliding_counts(views, ["category_id", "item_id"], "ts", "1 hour", "5 minutes")
    return top_n(counts, ["window_end", "category_id"], _rank_order("cnt", "item_id"), 3).select(
        "window_end", "category_id", "rank", "item_id", "cnt"
    )


def hot_items_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three items with most records of each known behaviour in the preceding hour."""
    rows = accepted_behavior(_feed(spark, data_dir), F.col("behavior").isin(*KNOWN_BEHAVIORS), ["behavior", "item_id", "ts"])
    counts = sliding_counts(rows, ["behavior", "item_id"], "ts", "1 hour", "5 minutes")
    return top_n(counts, ["window_end", "behavior"], _rank_order("cnt", "item_id"), 3).select(
        "window_end", "behavior", "rank", "item_id", "cnt"
    )


def item_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item that reached the hourly top three: how often, how high and when."""
    return rank_history(hot_items(spark, data_dir), "item_id")


def rank_history(ranked: DataFrame, key: str) -> DataFrame:
    """Per key of a ranking table: windows ranked, best rank, first and last window, peak count."""
    return ranked.groupBy(key).agg(
        F.count_distinct("window_end").alias("windows"),
        F.min("rank").alias("best_rank"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.max("cnt").alias("peak_cnt"),
    )


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views per hour."""
    views = page_views(_feed(spark, data_dir), ["ts"])
    return tumbling_counts(views, [], "ts", "1 hour", "page_views", "hour_start")


def hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, page views and distinct viewing users."""
    views = page_views(_feed(spark, data_dir), ["user_id", "ts"])
    return views.groupBy(floor_time("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("visitors")
    )


def approx_hourly_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per hour, exact page views and a HyperLogLog++ estimate of distinct viewing users.

    The sketch keeps memory per hour fixed however many users there are; at a
    relative standard deviation of 1 % the 5 % error bound is five deviations away.
    """
    views = page_views(_feed(spark, data_dir), ["user_id", "ts"])
    return views.groupBy(floor_time("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_est"),
    )


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every UTC day, the ten most viewed items."""
    views = page_views(_feed(spark, data_dir), ["item_id", "ts"])
    counts = views.groupBy(utc_date("ts").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, "day", _rank_order("cnt", "item_id"), 10).select("day", "rank", "item_id", "cnt")


def top_items_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed items over the whole input."""
    views = page_views(_feed(spark, data_dir), ["item_id"])
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, [], _rank_order("cnt", "item_id"), 10).select("rank", "item_id", "cnt")


def behavior_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and item: views, cart adds, favourites and purchases."""
    rows = accepted_behavior(_feed(spark, data_dir), F.col("behavior").isin(*KNOWN_BEHAVIORS), ["behavior", "item_id", "ts"])
    counts = [F.count(F.when(F.col("behavior") == b, F.lit(1))).alias(b) for b in KNOWN_BEHAVIORS]
    return rows.groupBy(utc_date("ts").alias("day"), "item_id").agg(*counts)


def behavior_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, accepted records per behaviour text exactly as sent."""
    rows = accepted_behavior(_feed(spark, data_dir), columns=["behavior", "ts"])
    return tumbling_counts(rows, ["behavior"], "ts", "1 hour", "cnt", "hour_start")


# ---------------------------------------------------------------- ranking as a stream sees it

def open_window_views(feed: DataFrame, size: str = "1 hour", slide: str = "5 minutes", bucket_s: int = 1) -> DataFrame:
    """Page views with the first window end that was still open when each arrived.

    A record arriving after records with event time ``M`` only counts in windows
    ending after ``M`` (per-record watermark of the greatest time seen). ``M``
    is a prefix maximum in arrival order, computed per one-second arrival
    bucket plus a carry over the bucket maxima.
    """
    accepted = accepted_behavior(feed, columns=["feed_part", "log_offset", "arrived", "behavior", "item_id", "ts"])
    accepted = write_intermediate(accepted, "accepted-arrivals")
    bucket = floor_div(micros_of("arrived"), bucket_s * MICROS)
    scanned = max_before(accepted, [], ["arrived", "feed_part", "log_offset"], "ts", bucket, out="seen_max")
    return scanned.where(F.col("behavior") == "pv").select("item_id", "ts", "seen_max")


def hot_items_as_arrived(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The hourly top-three as a stream with a per-record watermark yields it: late records skip closed windows."""
    size_s, slide_s = seconds("1 hour"), seconds("5 minutes")
    per = size_s // slide_s
    views = open_window_views(_feed(spark, data_dir))
    pane = pane_index("ts", slide_s)
    # Windows ending at pane + 1 .. pane + per hold the record; keep ends after seen_max.
    seen = F.col("seen_max")
    first_open = F.when(seen.isNull(), F.lit(None).cast("long")).otherwise(
        floor_div(micros_of(seen), slide_s * MICROS) + 1
    )
    rows = views.select("item_id", pane.alias("_pane"), first_open.alias("_open"))
    lo = F.when(F.col("_open").isNull(), F.col("_pane") + 1).otherwise(F.greatest(F.col("_pane") + 1, F.col("_open")))
    hi = F.col("_pane") + per
    # Views of an item that reach the same windows are counted before they fan out.
    spans = rows.where(lo <= hi).groupBy("item_id", lo.alias("_first"), hi.alias("_last")).agg(F.count(F.lit(1)).alias("_n"))
    counts = sum_spans_to_windows(spans, ["item_id"], "_n", per, slide_s, "cnt")
    return top_n(counts, "window_end", _rank_order("cnt", "item_id"), n).select("window_end", "rank", "item_id", "cnt")
