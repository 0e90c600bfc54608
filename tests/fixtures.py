"""Small inputs built by the tests, with the schemas of the raw tables.

The login and order rows are the three inline examples of the original jobs
plus boundary cases; behaviour and access lines are invented to fit the line
formats, with malformed lines mixed in. All of it is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(epoch_s: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_s, UTC)


def logins(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows ``(seq, user_id, ip, event_type, epoch_s)``."""
    data = [(seq, user, ip, kind, ts(t) if t is not None else None) for seq, user, ip, kind, t in rows]
    return spark.createDataFrame(data, SCHEMAS["login_events"])


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows ``(seq, order_id, event_type, epoch_s)``."""
    data = [(seq, order, kind, ts(t) if t is not None else None) for seq, order, kind, t in rows]
    return spark.createDataFrame(data, SCHEMAS["order_events"])


def feed(spark: SparkSession, lines: list[str | None], part: int = 0, arrived_s: int = 1511658000) -> DataFrame:
    data = [(part, i, ts(arrived_s + i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, SCHEMAS["behavior_feed"])


def access(spark: SparkSession, lines: list[str], log_file: str = "edge-00/access-20150517.log") -> DataFrame:
    data = [(log_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, SCHEMAS["access_lines"])


# Login burst example of the original job: three failures one second apart, another user's success.
LOGIN_BURST = [
    (0, 1, "192.168.0.1", "fail", 1558430842),
    (1, 1, "192.168.0.2", "fail", 1558430843),
    (2, 1, "192.168.0.3", "fail", 1558430844),
    (3, 2, "192.168.10.10", "success", 1558430845),
]

# Login pair example: a broken run, a tie at one second, overlapping matches.
LOGIN_PAIRS = [
    (0, 4, "192.168.0.4", "fail", 1558430820),
    (1, 4, "192.168.0.5", "success", 1558430821),
    (2, 4, "192.168.0.6", "fail", 1558430821),
    (3, 1, "192.168.0.2", "fail", 1558430843),
    (4, 1, "192.168.0.3", "fail", 1558430844),
    (5, 1, "192.168.0.3", "fail", 1558430845),
    (6, 2, "192.168.10.10", "success", 1558430845),
]

# Order example: one success, one timeout, one row out of time order.
ORDERS = [
    (0, 1, "create", 1558430842),
    (1, 2, "create", 1558430843),
    (2, 1, "pay", 1558436842),
    (3, 2, "pay", 1558430844),
]

# Behaviour lines on 2017-11-26: ties, an ignored purchase and a window with one item.
BEHAVIOR_LINES = [
    "1,10,1,pv,1511658000",
    "2,10,1,pv,1511658060",
    "3,20,2,pv,1511658120",
    "4,30,3,pv,1511658180",
    "5,40,4,pv,1511658240",
    "6,40,4,buy,1511658299",
    "7,40,4,pv,1511658300",
]

# Access lines: three requests and malformed lines of each kind.
ACCESS_LINES = [
    "10.0.0.1 - - 17/05/2015:10:05:00 +0000 GET /a",
    "10.0.0.2 - u7 17/05/2015:10:05:03 +0000 POST /a",
    "10.0.0.3 - - 17/05/2015:10:05:05 +0800 GET /b?x=1",
]
