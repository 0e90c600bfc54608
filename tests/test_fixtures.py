"""Golden cases: the original jobs' inline inputs and the boundary cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tidemark.plans import access, behavior, logins, orders


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_login_burst_example(spark):
    out = logins.bursts_of(fx.logins(spark, fx.LOGIN_BURST))
    assert _rows(out, "seq", "user_id", "fails") == [(0, 1, 3)]


def test_login_pairs_example(spark):
    out = logins.login_pairs_of(fx.logins(spark, fx.LOGIN_PAIRS))
    got = _rows(out, "user_id", "first_ip", "second_ip", "event_type")
    assert got == [(1, "192.168.0.2", "192.168.0.3", "fail"), (1, "192.168.0.3", "192.168.0.3", "fail")]


def test_order_example(spark):
    out = orders.order_status_of(fx.orders(spark, fx.ORDERS))
    assert _rows(out, "order_id", "status") == [(1, "timeout"), (2, "success")]


def _events(spec: str):
    """``'fail@0 success@1'`` as login rows of one user in arrival order."""
    rows = []
    for seq, item in enumerate(spec.split()):
        kind, at = item.split("@")
        rows.append((seq, 7, f"10.0.0.{seq}", kind, 1_000_000 + int(at)))
    return rows


@pytest.mark.parametrize(
    "spec, alerts",
    [
        ("fail@0 fail@2", [0]),
        ("fail@0 fail@3", []),
        ("fail@0 success@1 fail@2", [0]),
        ("fail@0 fail@1 fail@3 fail@4", [0]),
        ("fail@0 fail@1 fail@3 fail@3", [0, 3]),
    ],
)
def test_burst_boundaries(spark, spec, alerts):
    out = logins.bursts_of(fx.logins(spark, _events(spec)))
    got = sorted(int(r["ts"].timestamp()) - 1_000_000 for r in out.collect())
    assert got == alerts


@pytest.mark.parametrize(
    "spec, starts",
    [
        ("fail@0 fail@2", []),
        ("fail@0 fail@0", [0]),
        ("fail@0 fail@1 fail@2", [0, 1]),
        ("fail@0 success@1 fail@1", []),
        ("fail@0 fail@1 success@1", [0]),
    ],
)
def test_pair_boundaries(spark, spec, starts):
    out = logins.login_pairs_of(fx.logins(spark, _events(spec)))
    got = sorted(int(r["first_ts"].timestamp()) - 1_000_000 for r in out.collect())
    assert got == starts


def _orders(spec: str):
    rows = []
    for seq, item in enumerate(spec.split()):
        kind, at = item.split("@")
        rows.append((seq, 9, kind, 1_000_000 + int(at)))
    return rows


@pytest.mark.parametrize(
    "spec, statuses",
    [
        ("create@0 pay@899", ["success"]),
        ("create@0 pay@900", ["timeout"]),
        ("create@0", ["timeout"]),
        ("pay@0", []),
        ("pay@0 create@0", ["timeout"]),
        ("create@0 modify@5 pay@10", ["success"]),
        ("create@0 pay@5 pay@6", ["success"]),
        ("create@0 create@1 pay@2", ["success", "success"]),
        ("create@0 create@600 pay@1000", ["timeout", "success"]),
        ("create@0 PAY@5", ["timeout"]),
    ],
)
def test_order_boundaries(spark, spec, statuses):
    out = orders.order_status_of(fx.orders(spark, _orders(spec)))
    assert [r["status"] for r in out.orderBy("create_seq").collect()] == statuses


def test_first_payment_only_and_deadline(spark):
    out = orders.order_status_of(fx.orders(spark, _orders("create@0 pay@5 pay@6"))).first()
    assert out["pay_seq"] == 1
    assert out["deadline"] - out["create_ts"] == dt.timedelta(minutes=15)


def test_hot_items_example(spark):
    out = behavior.hot_items_of(fx.feed(spark, fx.BEHAVIOR_LINES))
    assert out.count() == 37
    assert out.select("window_end").distinct().count() == 13
    first = _rows(out.where(F.col("window_end") == F.to_timestamp(F.lit("2017-11-26 01:05:00"))), "rank", "item_id", "cnt")
    assert first == [(1, 10, 2), (2, 20, 1), (3, 30, 1)]
    mid = _rows(out.where(F.col("window_end") == F.to_timestamp(F.lit("2017-11-26 01:30:00"))), "rank", "item_id", "cnt")
    assert mid == [(1, 10, 2), (2, 40, 2), (3, 20, 1)]
    last = _rows(out.where(F.col("window_end") == F.to_timestamp(F.lit("2017-11-26 02:05:00"))), "rank", "item_id", "cnt")
    assert last == [(1, 40, 1)]


def test_top_urls_example(spark):
    lines = access.accepted_requests(fx.access(spark, fx.ACCESS_LINES), columns=["url", "ts"])
    from tidemark.operators.windows import sliding_counts

    counts = sliding_counts(lines, "url", "ts", "10 minutes", "5 seconds")
    assert counts.count() == 240
    assert counts.select("window_end").distinct().count() == 121
    a = counts.where("url = '/a'").agg(F.min("window_end"), F.max("window_end"), F.max("cnt")).first()
    assert (a[0].strftime("%H:%M:%S"), a[1].strftime("%H:%M:%S"), a[2]) == ("10:05:05", "10:15:00", 2)


@pytest.mark.parametrize(
    "line, reason",
    [
        ("", "empty"),
        ("10.0.0.1 - - 17/05/2015:10:05:00", "fields"),
        ("10.0.0.1 - - 17/May/2015:10:05:00 +0000 GET /a", "time"),
        ("10.0.0.1 - - 32/05/2015:10:05:00 +0000 GET /a", "time"),
        ("10.0.0.1 - - 17/05/2015:24:05:00 +0000 GET /a", "time"),
        ("10.0.0.1 - - 29/02/2015:10:05:00 +0000 GET /a", "time"),
        ("10.0.0.1  - - 17/05/2015:10:05:00 +0000 GET /a", "time"),
        ("10.0.0.1\t-\t-\t17/05/2015:10:05:00\t+0000\tGET\t/a", "fields"),
        ("10.0.0.1 - - 17/05/2015:10:05:00 +0000 get /a HTTP/1.1 200 5", None),
    ],
)
def test_access_reasons(spark, line, reason):
    out = access.parsed_lines(fx.access(spark, [line])).first()
    assert out["reason"] == reason


@pytest.mark.parametrize(
    "line, reason",
    [
        (None, "null"),
        ("", "empty"),
        ("1,2,3,pv", "fields"),
        ("x1,2,3,pv,1511658000", "user_id"),
        ("99999999999999999999,2,3,pv,1511658000", "user_id"),
        ("1,2.5,3,pv,1511658000", "item_id"),
        ("1,2,3000000000,pv,1511658000", "category_id"),
        ("1,2,3,pv,2017-11-26", "ts"),
        ("1;2;3;pv;1511658000", "fields"),
        (" 1 , 2 ,3,PV ,1511658000,extra", None),
        ("-1,2,3,pv,1511658000", None),
        ("1,2,3,pv,1511658000\n", "ts"),
    ],
)
def test_behavior_reasons(spark, line, reason):
    out = behavior.parsed_feed(fx.feed(spark, [line])).first()
    assert out["reason"] == reason


def test_behavior_fields_kept_exactly(spark):
    out = behavior.parsed_feed(fx.feed(spark, [" 1 , 2 ,3, PV ,1511658000,extra"])).first()
    assert (out["user_id"], out["item_id"], out["category_id"], out["behavior"]) == (1, 2, 3, " PV ")
    assert out["ts"].timestamp() == 1511658000


def test_sliding_agg_counts_distinct_users(spark):
    from tidemark.operators.windows import sliding_agg, sliding_counts

    rows = behavior.page_views(fx.feed(spark, fx.BEHAVIOR_LINES + ["1,10,1,pv,1511658030"]))
    distinct = sliding_agg(rows, "item_id", [F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("cnt")])
    counts = sliding_counts(rows, "item_id")
    assert sorted(tuple(r) for r in distinct.select("window_end", "item_id", "cnt").collect()) == sorted(
        tuple(r) for r in counts.collect()
    )
    first = distinct.where("item_id = 10").orderBy("window_end").first()
    assert (first["users"], first["cnt"]) == (2, 3)


def test_from_rows_uses_table_schema(spark):
    from tidemark.sources.tables import from_rows

    df = from_rows(spark, "order_events", [(1, 5, "create", fx.ts(0))])
    assert df.columns == ["seq", "order_id", "event_type", "ts"]
