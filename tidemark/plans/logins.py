"""Jobs over login attempts: burst alerts, consecutive failures, guessed passwords and audits.

Event types are matched exactly and case-sensitively: only ``fail`` is a
failure and only ``success`` a success. Keys are split into time buckets by the
sequence operators, so one heavily attacked account does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, floor_time, micros_of, seconds
from tidemark.operators.sequence import first_later, flush_groups, next_row, runs
from tidemark.operators.windows import sliding_counts, top_n
from tidemark.sources.tables import read_table

FAIL, SUCCESS = "fail", "success"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def bursts_of(events: DataFrame, key: str = "user_id", other: str = "ip", gap: str | int = 2) -> DataFrame:
    """Failed-login bursts per ``key``: one alert per flush group of two or more failures.

    Each failure is flushed ``gap`` after the earliest failure of its key in
    the preceding ``gap`` (inclusive); failures flushed together form a group,
    shown by its first failure by ``(ts, seq)``.
    """
    fails = events.where(F.col(key).isNotNull() & F.col("ts").isNotNull() & (F.col("event_type") == FAIL))
    fails = fails.select(key, other, "ts", "seq")
    flushed = flush_groups(fails, key, gap)
    groups = flushed.groupBy(key, "flush_us").agg(
        F.count(F.lit(1)).alias("fails"),
        F.min_by(F.struct("seq", "ts", other), F.struct("ts", "seq")).alias("first"),
    )
    return groups.where(F.col("fails") >= 2).select("first.seq", key, "first.ts", f"first.{other}", "fails")


def login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose failed logins cluster within two seconds, one alert per burst."""
    return bursts_of(_events(spark, data_dir), "user_id", "ip", 2)


def login_bursts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses whose failed logins cluster within two seconds."""
    return bursts_of(_events(spark, data_dir), "ip", "user_id", 2)


def pairs_of(events: DataFrame, key: str = "user_id", other: str = "ip", within: str | int = 2) -> DataFrame:
    """A failure whose very next event of the same ``key`` is a failure less than ``within`` later."""
    rows = events.where(F.col(key).isNotNull() & F.col("ts").isNotNull()).select(key, other, "event_type", "ts", "seq")
    with_next = next_row(rows, key, ["event_type", other], within)
    within_us = seconds(within) * MICROS
    hit = (
        (F.col("event_type") == FAIL)
        & (F.col("next.event_type") == FAIL)
        & (micros_of(F.col("next.ts")) - micros_of("ts") < F.lit(within_us))
    )
    return with_next.where(hit)


def login_pairs_of(events: DataFrame, within: str | int = 2) -> DataFrame:
    pairs = pairs_of(events, "user_id", "ip", within)
    return pairs.select(
        F.col("seq").alias("first_seq"),
        F.col("next.seq").alias("second_seq"),
        "user_id",
        F.col("ip").alias("first_ip"),
        F.col("next.ip").alias("second_ip"),
        F.col("ts").alias("first_ts"),
        F.col("next.ts").alias("second_ts"),
        F.col("next.event_type").alias("event_type"),
    )


def login_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed login immediately followed by another failure of the same user under two seconds later."""
    return login_pairs_of(_events(spark, data_dir))


def login_pairs_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive failed logins from one client address under two seconds apart, any accounts."""
    pairs = pairs_of(_events(spark, data_dir), "ip", "user_id", 2)
    return pairs.select(
        F.col("seq").alias("first_seq"),
        F.col("next.seq").alias("second_seq"),
        "ip",
        F.col("user_id").alias("first_user_id"),
        F.col("next.user_id").alias("second_user_id"),
        F.col("ts").alias("first_ts"),
        F.col("next.ts").alias("second_ts"),
    )


def fail_then_success(spark: SparkSession, data_dir: str, within: str | int = 60) -> DataFrame:
    """Failed logins followed by the user's next success within one minute."""
    events = _events(spark, data_dir)
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ip", "event_type", "ts", "seq")
    matched = first_later(rows, "user_id", F.col("event_type") == SUCCESS, ["ip"], within, out="ok")
    within_us = seconds(within) * MICROS
    hit = (F.col("event_type") == FAIL) & (micros_of(F.col("ok.ts")) - micros_of("ts") < F.lit(within_us))
    return matched.where(hit).select(
        F.col("seq").alias("fail_seq"),
        "user_id",
        F.col("ts").alias("fail_ts"),
        F.col("ip").alias("fail_ip"),
        F.col("ok.seq").alias("success_seq"),
        F.col("ok.ts").alias("success_ts"),
        F.col("ok.ip").alias("success_ip"),
    )


def top_failing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three accounts with most failed logins in the preceding hour."""
    events = _events(spark, data_dir)
    fails = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & (F.col("event_type") == FAIL))
    counts = sliding_counts(fails.select("user_id", "ts"), "user_id", "ts", "1 hour", "5 minutes", cnt="fails")
    return top_n(counts, "window_end", [F.col("fails").desc(), F.col("user_id").asc()], 3).select(
        "window_end", "rank", "user_id", "fails"
    )


def login_fail_runs(spark: SparkSession, data_dir: str, gap: str | int = 2, min_fails: int = 3) -> DataFrame:
    """Runs of three or more consecutive failures of one user, each under two seconds after the previous."""
    events = _events(spark, data_dir)
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "event_type", "ts", "seq")
    labelled = runs(rows, "user_id", F.col("event_type") == FAIL, gap)
    per_run = labelled.where(F.col("run_start").isNotNull()).groupBy("user_id", "run_start").agg(
        F.count(F.lit(1)).alias("fails"),
        F.max_by(F.struct("seq", "ts"), F.struct("ts", "seq")).alias("last"),
    )
    return per_run.where(F.col("fails") >= min_fails).select(
        F.col("run_start.seq").alias("first_seq"),
        "user_id",
        F.col("last.seq").alias("last_seq"),
        F.col("run_start.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        "fails",
    )


def shared_attack_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses behind rapid failed-login pairs against two or more accounts."""
    pairs = login_pairs_of(_events(spark, data_dir)).where(F.col("second_ip").isNotNull())
    per_ip = pairs.groupBy(F.col("second_ip").alias("ip")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("pairs"),
        F.min("second_ts").alias("first_ts"),
        F.max("second_ts").alias("last_ts"),
    )
    return per_ip.where(F.col("users") >= 2)


def hourly_login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, login attempts split into failures, successes and other event types."""
    events = _events(spark, data_dir).where(F.col("ts").isNotNull())
    per_hour = events.groupBy(floor_time("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("event_type") == FAIL, F.lit(1))).alias("fails"),
        F.count(F.when(F.col("event_type") == SUCCESS, F.lit(1))).alias("successes"),
    )
    return per_hour.withColumn("other", F.col("attempts") - F.col("fails") - F.col("successes"))


def login_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type text as sent: rows and missing user, address and time."""
    events = _events(spark, data_dir)
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("null_user"),
        F.count(F.when(F.col("ip").isNull(), F.lit(1))).alias("null_ip"),
        F.count(F.when(F.col("ts").isNull(), F.lit(1))).alias("null_ts"),
    ).withColumn("known", F.coalesce(F.col("event_type").isin(FAIL, SUCCESS), F.lit(False)))
