"""Tables and messages that jobs write: merges, corrections, two outputs, topics, reports."""

from __future__ import annotations

import os
import re
import tempfile

from tests import fixtures as fx
from tests.oracle import spark_rows
from tidemark.plans import behavior, journeys, landing, orders
from tidemark.sources.console import print_reports
from tidemark.sources.tables import read_table


def test_merge_without_success_marker_adds_nothing_again(spark, data_root):
    feed = read_table(spark, f"{data_root}/odd", "behavior_feed").limit(500)
    root = tempfile.mkdtemp(prefix="landing-")
    first = landing.land_behavior(feed, f"{root}/landed", f"{root}/quarantine")
    os.remove(f"{root}/landed/_SUCCESS")
    assert first.landed and landing.land_behavior(feed, f"{root}/landed", f"{root}/quarantine") == landing.LandingResult(0, 0)


def test_corrected_ranking_is_the_full_ranking(spark, data_root):
    folder = f"{data_root}/sf0.001"
    corrections = journeys.hot_items_corrections(spark, folder)
    corrected = journeys.apply_corrections(behavior.hot_items_as_arrived(spark, folder), corrections)
    assert corrections.count() and spark_rows(corrected) == spark_rows(behavior.hot_items(spark, folder))


def test_order_status_is_written_to_two_tables(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    events = fx.orders(spark, fx.ORDERS)
    orders.write_order_status(events, f"{root}/paid", f"{root}/timeouts")
    both = spark.read.parquet(f"{root}/paid").unionByName(spark.read.parquet(f"{root}/timeouts"))
    assert spark_rows(both) == spark_rows(orders.order_status_of(events))
    assert {r["status"] for r in spark.read.parquet(f"{root}/timeouts").collect()} <= {"timeout"}


def test_feed_is_published_once_per_record(spark, monkeypatch):
    """There is no broker here: this checks the rows and options handed to the connector, not the network."""
    sent = []
    monkeypatch.setattr(landing, "publish", lambda messages, servers, topic: sent.append((messages.collect(), servers, topic)))
    feed = fx.feed(spark, ["1,2,3,pv,1511658000", None, "bad"])
    landing.publish_feed(feed.unionByName(feed), "broker:9092", "clicks")
    [(rows, servers, topic)] = sent
    assert (servers, topic) == ("broker:9092", "clicks")
    assert sorted(r["value"] for r in rows) == ["1,2,3,pv,1511658000", "bad"]


def test_every_report_is_printed(spark, capsys):
    reports = spark.range(45).selectExpr("timestamp_seconds(id) as window_end", "concat('report ', id, '\\n') as report")
    print_reports(reports)
    assert capsys.readouterr().out.splitlines() == [f"report {k}" for k in range(45)]


def test_window_fan_out_is_not_shuffled(spark, data_root):
    plan = behavior.sliding_item_counts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"(Exchange|Generate explode\(sequence\()", plan)
    # From the result down: the fan-out to windows comes before any exchange.
    assert steps[0].startswith("Generate")
