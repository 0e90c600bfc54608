"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import access, behavior, orders

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_visitors_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = behavior.approx_hourly_visitors(spark, d)
    exact = behavior.hourly_visitors(spark, d)
    joined = est.join(exact, "hour_start").collect()
    assert len(joined) == exact.count() == est.count()
    for r in joined:
        assert abs(r["visitors_est"] - r["visitors"]) <= 0.05 * r["visitors"]
        assert r[1] == r["page_views"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_client_ips_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = access.approx_daily_client_ips(spark, d)
    exact = access.accepted_requests(access._lines(spark, d), columns=["log_file", "ip"]).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ip").alias("clients")
    )
    rows = est.join(exact, "log_file").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["requests"] == r["n"]
        assert abs(r["clients_est"] - r["clients"]) <= 0.05 * r["clients"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_pay_latency_quantiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = {r["day"]: r for r in orders.approx_pay_latency_quantiles(spark, d).collect()}
    status = orders.order_status(spark, d).where("status = 'success'")
    lat = status.select(
        F.to_date("create_ts").alias("day"), ((F.unix_micros("pay_ts") - F.unix_micros("create_ts")) / 1e6).alias("l")
    ).groupBy("day").agg(F.sort_array(F.collect_list("l")).alias("ls")).collect()
    assert len(lat) == len(est)
    for r in lat:
        values, n, got = r["ls"], len(r["ls"]), est[r["day"]]
        assert got["paid"] == n

        def v(q):
            return values[max(1, math.ceil(min(q, 1.0) * n)) - 1]

        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert v(q - 0.01) <= got[name] <= v(q + 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_urls_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = access.approx_top_urls(spark, d)
    counts = access.sliding_url_counts(spark, d)
    totals = counts.groupBy("window_end").agg(F.sum("cnt").alias("n"))
    ranked = counts.withColumn(
        "r", F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("cnt"), "url"))
    )
    c6 = ranked.where("r = 6").select("window_end", F.col("cnt").alias("c6"))
    checked = (
        est.join(counts, ["window_end", "url"], "left")
        .join(totals, "window_end")
        .withColumn("e", F.col("n") * 0.001)
    )
    bad = checked.where(F.col("cnt").isNull() | (F.col("cnt_est") < F.col("cnt")) | (F.col("cnt_est") > F.col("cnt") + F.col("e")))
    assert bad.count() == 0
    must = (
        counts.join(totals, "window_end").join(c6, "window_end", "left")
        .where(F.col("cnt") > F.coalesce("c6", F.lit(0)) + 2 * 0.001 * F.col("n"))
        .select("window_end", "url")
    )
    assert must.join(est, ["window_end", "url"], "left_anti").count() == 0
    assert est.select("window_end").distinct().count() == totals.count()
    assert est.groupBy("window_end").count().where("count > 5").count() == 0


def test_heavy_hitters_prune_dense_panes_within_bounds(spark):
    """Dense panes (thousands of requests, skewed URLs) make the sketch drop keys; bounds still hold."""
    from pyspark.sql import functions as F

    from tidemark.operators.heavy_hitters import approx_sliding_top_n
    from tidemark.operators.windows import sliding_counts

    # Made-up traffic: 60,000 requests over 40 seconds, URL popularity falling off as 1/rank.
    rows = spark.range(60000).select(
        F.timestamp_seconds(F.lit(1_000_000) + (F.col("id") % 40)).alias("ts"),
        F.concat(F.lit("/u"), (F.lit(3000) / (F.col("id") % 3000 + 1)).cast("int").cast("string")).alias("url"),
    )
    # A burst: heavy in one pane, a single request in the next, where the sketch drops it.
    burst = spark.range(2001).select(
        F.timestamp_seconds(F.when(F.col("id") < 2000, F.lit(1_000_000)).otherwise(F.lit(1_000_005))).alias("ts"),
        F.lit("/burst").alias("url"),
    )
    rows = rows.unionByName(burst)
    est = approx_sliding_top_n(rows, "url", "ts", "10 seconds", "5 seconds", n=5, eps=0.001)
    counts = sliding_counts(rows, "url", "ts", "10 seconds", "5 seconds")
    totals = counts.groupBy("window_end").agg(F.sum("cnt").alias("n"))
    joined = est.join(counts, ["window_end", "url"]).join(totals, "window_end")
    assert joined.count() == est.count() > 0
    assert joined.where((F.col("cnt_est") < F.col("cnt")) | (F.col("cnt_est") > F.col("cnt") + F.col("n") * 0.001)).count() == 0
    ranked = counts.withColumn("r", F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("cnt"), "url")))
    c6 = ranked.where("r = 6").select("window_end", F.col("cnt").alias("c6"))
    must = counts.join(totals, "window_end").join(c6, "window_end", "left").where(
        F.col("cnt") > F.coalesce("c6", F.lit(0)) + 2 * 0.001 * F.col("n")
    )
    assert must.join(est, ["window_end", "url"], "left_anti").count() == 0
    # The sketch did prune: some estimate carries slack from panes where its URL was dropped.
    assert joined.where(F.col("cnt_est") > F.col("cnt")).count() > 0
