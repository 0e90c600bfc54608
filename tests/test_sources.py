"""Kafka message projections and the publish job's rows (no broker is needed)."""

from __future__ import annotations

from tests import fixtures as fx
from tidemark.plans.behavior import publish_records
from tidemark.sources import kafka


def test_kafka_options():
    opts = kafka.kafka_options("broker:9092", "hotitems", **{"kafka.acks": "all"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "topic": "hotitems", "kafka.acks": "all"}


def test_messages_keep_lines_exactly(spark):
    feed = fx.feed(spark, [" 1,2,3,pv,5 ", None, "", "1,2,3,pv,5"])
    feed = feed.unionByName(feed)  # every record delivered twice
    out = publish_records(feed).collect()
    assert sorted(r["value"] for r in out) == ["", " 1,2,3,pv,5 ", "1,2,3,pv,5"]
    assert {r["topic"] for r in out} == {"hotitems"}


def test_from_messages_projection(spark):
    records = spark.createDataFrame(
        [(3, 17, fx.ts(1511658000), bytearray(b"1,2,3,pv,5"))],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    row = kafka.from_messages(records).first()
    assert (row["feed_part"], row["log_offset"], row["line"]) == (3, 17, "1,2,3,pv,5")
