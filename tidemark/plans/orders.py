"""Jobs over order lifecycle events: pay-or-timeout status, its side output, audits and latencies.

Event types are matched exactly: only ``create`` starts an order and only
``pay`` pays it. Each creation is matched to the first later payment of the
same order by ``(ts, seq)``, skipping other events; a payment at or after the
15-minute deadline is a timeout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, floor_time, micros_of, seconds, utc_date
from tidemark.operators.sequence import first_later
from tidemark.session import write_intermediate
from tidemark.sources.tables import read_table

CREATE, PAY, MODIFY, CANCEL = "create", "pay", "modify", "cancel"
STATUS_COLUMNS = ["create_seq", "order_id", "create_ts", "status", "pay_seq", "pay_ts", "deadline"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def order_status_of(events: DataFrame, within: str | int = "15 minutes") -> DataFrame:
    """One row per creation: ``success`` when the first later payment comes under ``within``, else ``timeout``."""
    within_s = seconds(within)
    rows = events.where(F.col("ts").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "event_type", "ts", "seq")
    matched = first_later(rows, "order_id", F.col("event_type") == PAY, [], within_s, out="pay")
    creates = matched.where(F.col("event_type") == CREATE)
    paid = F.col("pay").isNotNull() & (micros_of(F.col("pay.ts")) - micros_of("ts") < F.lit(within_s * MICROS))
    return creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("ts").alias("create_ts"),
        F.when(paid, F.lit("success")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("pay.seq")).alias("pay_seq"),
        F.when(paid, F.col("pay.ts")).alias("pay_ts"),
        (F.col("ts") + F.make_dt_interval(secs=F.lit(within_s))).alias("deadline"),
    )


def split_by_status(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The main output (paid in time) and the side output (timeouts) of a status table."""
    return status.where(F.col("status") == "success"), status.where(F.col("status") == "timeout")


def write_order_status(events: DataFrame, paid: str, timeouts: str) -> None:
    """Write the creations paid in time to the table ``paid`` and the timeouts to a second one."""
    status = write_intermediate(order_status_of(events), "order-status")
    for rows, table in zip(split_by_status(status), (paid, timeouts)):
        rows.write.mode("overwrite").parquet(table)


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order creation, paid within fifteen minutes or timed out."""
    return order_status_of(_events(spark, data_dir))


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output: creations not paid within fifteen minutes."""
    _, timeouts = split_by_status(order_status(spark, data_dir))
    return timeouts.select("create_seq", "order_id", "create_ts", "deadline")


def _first_creates(events: DataFrame) -> DataFrame:
    """Per order, its first creation as ``struct(ts, seq)``: one row per order."""
    return (
        events.where(F.col("event_type") == CREATE)
        .groupBy("order_id")
        .agg(F.min(F.struct("ts", "seq")).alias("first_create"))
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that no earlier creation of the same order precedes."""
    events = _events(spark, data_dir).where(F.col("ts").isNotNull())
    pays = events.where(F.col("event_type") == PAY).select("seq", "order_id", "ts")
    joined = pays.join(_first_creates(events), "order_id", "left")
    orphan = F.col("first_create").isNull() | (F.col("first_create") > F.struct("ts", "seq"))
    return joined.where(orphan).select(
        "seq", "order_id", "ts", F.col("first_create").isNotNull().alias("has_create")
    )


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paid more than once after their first creation."""
    events = _events(spark, data_dir).where(F.col("ts").isNotNull())
    pays = events.where(F.col("event_type") == PAY).select("seq", "order_id", "ts")
    after = pays.join(_first_creates(events), "order_id").where(F.struct("ts", "seq") > F.col("first_create"))
    per_order = after.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pays"), F.min("ts").alias("first_pay_ts"), F.max("ts").alias("last_pay_ts")
    )
    return per_order.where(F.col("pays") >= 2)


def order_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of creation: creations, paid in time, timed out and the success rate."""
    status = order_status(spark, data_dir)
    per_hour = status.groupBy(floor_time("create_ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(F.col("status") == "success", F.lit(1))).alias("successes"),
        F.count(F.when(F.col("status") == "timeout", F.lit(1))).alias("timeouts"),
    )
    return per_hour.withColumn("success_rate", (F.col("successes") / F.col("creates")).cast("double"))


def _paid_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    status = order_status(spark, data_dir).where(F.col("status") == "success")
    latency = ((micros_of("pay_ts") - micros_of("create_ts")) / F.lit(MICROS)).cast("double")
    return status.select(utc_date("create_ts").alias("day"), latency.alias("latency"))


def pay_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of creation: count, minimum, mean, exact median and maximum payment latency in seconds.

    The median comes from a per-day histogram of latencies (one row per
    distinct value, map-side combined) and a running count over it, so no day's
    latencies are ever gathered in one buffer.
    """
    lat = _paid_latencies(spark, data_dir)
    hist = lat.groupBy("day", "latency").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("day").orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    wd = Window.partitionBy("day")
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(wd))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1

    def holds(pos):
        return (F.col("cum") >= pos) & (F.col("cum") - F.col("c") < pos)

    per_day = hist.groupBy("day").agg(
        F.sum("c").alias("paid"),
        F.min("latency").alias("min_s"),
        (F.sum(F.col("latency") * F.col("c")) / F.sum("c")).alias("mean_s"),
        F.max(F.when(holds(lo_pos), F.col("latency"))).alias("_lo"),
        F.max(F.when(holds(hi_pos), F.col("latency"))).alias("_hi"),
        F.max("latency").alias("max_s"),
    )
    return per_day.select(
        "day", "paid", "min_s", "mean_s", ((F.col("_lo") + F.col("_hi")) / 2).alias("median_s"), "max_s"
    )


def approx_pay_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per day of creation: exact count and approximate 50th, 90th and 99th percentile latency.

    ``percentile_approx`` keeps a fixed-size sketch per day; rank error is at
    most ``1 / accuracy`` of the day's count.
    """
    lat = _paid_latencies(spark, data_dir)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    per_day = lat.groupBy("day").agg(F.count(F.lit(1)).alias("paid"), q.alias("_q"))
    return per_day.select(
        "day", "paid", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def order_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type text as sent: rows, missing times and distinct orders."""
    events = _events(spark, data_dir)
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts").isNull(), F.lit(1))).alias("null_ts"),
        F.count_distinct("order_id").alias("orders"),
    ).withColumn("known", F.coalesce(F.col("event_type").isin(CREATE, PAY, MODIFY, CANCEL), F.lit(False)))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per order: creation, first payment, modifications, cancellations and outcome."""
    events = _events(spark, data_dir).where(F.col("ts").isNotNull())
    per_order = events.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(F.col("event_type") == CREATE, F.col("ts"))).alias("first_create_ts"),
        F.min(F.when(F.col("event_type") == PAY, F.col("ts"))).alias("first_pay_ts"),
        F.count(F.when(F.col("event_type") == MODIFY, F.lit(1))).alias("modifies"),
        F.count(F.when(F.col("event_type") == CANCEL, F.lit(1))).alias("cancels"),
    )
    outcome = order_status_of(events).groupBy("order_id").agg(
        F.min_by("status", F.struct("create_ts", "create_seq")).alias("outcome")
    )
    return per_order.join(outcome, "order_id", "left")
