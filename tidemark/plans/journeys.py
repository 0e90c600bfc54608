"""Jobs that follow visitors through the shop: visits, next items, purchase journeys, ranking corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, micros_of
from tidemark.operators.sequence import next_row
from tidemark.operators.windows import sliding_counts, top_n
from tidemark.plans.behavior import KNOWN_BEHAVIORS, accepted_behavior, hot_items, hot_items_as_arrived, page_views
from tidemark.sources.tables import read_table

VISIT_GAP_S = 1800


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits: records no more than half an hour apart, with their counts."""
    records = accepted_behavior(read_table(spark, data_dir, "behavior_feed"), columns=["user_id", "item_id", "behavior", "ts"])
    # A session window ends before its gap is over; one microsecond more keeps a gap of exactly half an hour inside.
    visit = F.session_window("ts", f"{VISIT_GAP_S} seconds 1 microsecond")
    visits = records.groupBy("user_id", visit).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("records"),
        F.size(F.collect_set("item_id")).cast("long").alias("items"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"),
    )
    return visits.drop("session_window")


def next_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each item, the ``n`` other items viewed most often right after it, within half an hour."""
    views = page_views(read_table(spark, data_dir, "behavior_feed"), ["user_id", "item_id", "ts", "feed_part", "log_offset"])
    views = views.select("user_id", "item_id", "ts", F.struct("feed_part", "log_offset").alias("seq"))
    steps = next_row(views, "user_id", ["item_id"], VISIT_GAP_S + 1)
    near = micros_of("next.ts") - micros_of("ts") <= VISIT_GAP_S * MICROS
    steps = steps.where(near & (F.col("next.item_id") != F.col("item_id")))
    counts = steps.groupBy("item_id", F.col("next.item_id").alias("next_item_id")).agg(F.count("*").alias("cnt"))
    return top_n(counts, "item_id", [F.desc("cnt"), F.asc("next_item_id")], n).select("item_id", "rank", "next_item_id", "cnt")


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, the buyer's earlier records of the item since their purchase before."""
    records = accepted_behavior(read_table(spark, data_dir, "behavior_feed"), F.col("behavior").isin(*KNOWN_BEHAVIORS))
    buys = F.col("behavior") == "buy"
    before = Window.partitionBy("user_id", "item_id").orderBy("ts", "feed_part", "log_offset").rowsBetween(Window.unboundedPreceding, -1)
    numbered = records.withColumn("journey", F.coalesce(F.count_if(buys).over(before), F.lit(0)))
    journeys = numbered.groupBy("user_id", "item_id", "journey").agg(
        F.max(F.when(buys, F.struct("ts", "feed_part", "log_offset"))).alias("bought"),
        *[F.count_if(F.col("behavior") == b).alias(f"{name}") for b, name in (("pv", "views"), ("cart", "carts"), ("fav", "favs"))],
        F.min(F.when(~buys, F.col("ts"))).alias("first_ts"),
    )
    return journeys.where("bought is not null").select(
        "bought.feed_part", "bought.log_offset", "user_id", "item_id", F.col("bought.ts").alias("bought_ts"), "views", "carts", "favs",
        "first_ts", (F.unix_seconds("bought.ts") - F.unix_seconds("first_ts")).alias("seconds_to_buy"),
    )


def sliding_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the page views and distinct viewing users of the preceding hour."""
    views = page_views(read_table(spark, data_dir, "behavior_feed"), ["user_id", "ts"])
    per_user = sliding_counts(views, "user_id", "ts", "1 hour", "5 minutes")
    return per_user.groupBy("window_end").agg(F.sum("cnt").alias("page_views"), F.count("*").alias("visitors"))


def hot_items_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the live hourly ranking that differ once late records are counted, with both sides' values."""
    sides = [
        df.select("window_end", "rank", F.col("item_id").alias(f"{side}_item_id"), F.col("cnt").alias(f"{side}_cnt"))
        for side, df in (("published", hot_items_as_arrived(spark, data_dir)), ("corrected", hot_items(spark, data_dir)))
    ]
    both = sides[0].join(sides[1], ["window_end", "rank"], "full")
    same = F.col("published_item_id").eqNullSafe(F.col("corrected_item_id")) & F.col("published_cnt").eqNullSafe(F.col("corrected_cnt"))
    return both.where(~same)


def apply_corrections(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """The ``published`` ranking with the corrected values in place; unaffected rows stay as they are."""
    untouched = published.join(corrections, ["window_end", "rank"], "left_anti")
    corrected = corrections.where("corrected_item_id is not null").select(
        "window_end", "rank", F.col("corrected_item_id").alias("item_id"), F.col("corrected_cnt").alias("cnt")
    )
    return untouched.select("window_end", "rank", "item_id", "cnt").unionByName(corrected)
