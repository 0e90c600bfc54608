"""Landing jobs: keyed merge, quarantine, fail mode, day-partitioned rewrite and line numbering."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tidemark.plans import landing
from tidemark.plans.behavior import accepted_behavior, rejected_behavior
from tidemark.sources.tables import read_table
from tidemark.sources.text import read_log_lines


def _folder() -> str:
    return tempfile.mkdtemp(prefix="landing-")


def test_merge_is_idempotent_and_quarantines(spark, data_root):
    feed = read_table(spark, f"{data_root}/odd", "behavior_feed")
    root = _folder()
    first = landing.land_behavior(feed, f"{root}/landed", f"{root}/quarantine")
    again = landing.land_behavior(feed, f"{root}/landed", f"{root}/quarantine")
    assert first.landed == accepted_behavior(feed).count()
    assert first.quarantined == rejected_behavior(feed).count()
    assert (again.landed, again.quarantined) == (0, 0)
    landed = landing.read_landed(spark, f"{root}/landed", accepted_behavior(feed))
    assert landed.count() == first.landed
    assert landed.select("feed_part", "log_offset").distinct().count() == first.landed


def test_merge_overlapping_input_adds_only_new_keys(spark):
    root = _folder()
    lines = fx.BEHAVIOR_LINES
    landing.land_behavior(fx.feed(spark, lines[:4]), f"{root}/landed", f"{root}/q")
    result = landing.land_behavior(fx.feed(spark, lines), f"{root}/landed", f"{root}/q")
    assert result.landed == len(lines) - 4
    assert spark.read.parquet(f"{root}/landed").count() == len(lines)


def test_fail_mode_stops_on_bad_line(spark):
    root = _folder()
    # A made-up feed with one truncated line.
    feed = fx.feed(spark, ["1,10,1,pv,1511658000", "1,10,1"])
    with pytest.raises(landing.BadLineError, match="fields"):
        landing.land_behavior(feed, f"{root}/landed", f"{root}/q", on_error="fail")
    assert not os.path.exists(f"{root}/landed")


def test_day_partitions_replace_only_input_dates(spark):
    root = _folder()
    day1 = ["1,10,1,pv,1511658000", "2,11,1,pv,1511658060"]
    day2 = ["3,12,1,pv,1511744400"]
    landing.write_by_day(fx.feed(spark, day1 + day2), f"{root}/by_day")
    # Rewrite only 2017-11-26 with one record; 2017-11-27 must stay.
    landing.write_by_day(fx.feed(spark, ["9,99,1,pv,1511658000"], part=5), f"{root}/by_day")
    back = landing.read_by_day(spark, f"{root}/by_day")
    got = sorted((str(r["event_date"]), r["item_id"]) for r in back.collect())
    assert got == [("2017-11-26", 99), ("2017-11-27", 12)]


def test_read_log_lines_numbers_every_line(spark):
    root = _folder()
    expected = []
    for server in ("edge-00", "edge-01"):
        os.makedirs(f"{root}/{server}")
        path = f"{root}/{server}/access-20150517.log"
        lines = [f"10.0.0.{i % 7} - - 17/05/2015:10:{i % 60:02d}:00 +0000 GET /p{i}" for i in range(3000)]
        lines[5] = ""
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(f"{server}/access-20150517.log", i + 1, line) for i, line in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_log_lines(spark, root)
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == sorted(expected)


def test_land_requests_from_text(spark):
    root = _folder()
    os.makedirs(f"{root}/logs/edge-00")
    with open(f"{root}/logs/edge-00/access-20150517.log", "w") as fh:
        fh.write("\n".join(fx.ACCESS_LINES + ["", "broken line"]) + "\n")
    lines = read_log_lines(spark, f"{root}/logs")
    result = landing.land_requests(lines, f"{root}/landed", f"{root}/q")
    assert (result.landed, result.quarantined) == (3, 2)
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{root}/q").collect())
    assert reasons == ["empty", "fields"]
    assert spark.read.parquet(f"{root}/landed").where(F.col("url") == "/b?x=1").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_jobs_match_sql(spark, data_root, folder):
    from tests.oracle import assert_same
    from tidemark.plans import access_sql, behavior_sql

    d = f"{data_root}/{folder}"
    assert_same(landing.land_behavior_table(spark, d), d, behavior_sql.INGEST_BEHAVIOR_SQL)
    assert_same(landing.land_requests_table(spark, d), d, access_sql.INGEST_ACCESS_LOG_SQL)
    assert_same(landing.land_behavior_by_day_table(spark, d), d, behavior_sql.LAND_BEHAVIOR_BY_DAY_SQL)
