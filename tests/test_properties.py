"""Property tests: the bucketed sequence operators against brute-force models.

Events are drawn over a few dozen seconds with many ties, and buckets are made
tiny (a few seconds), so most patterns cross bucket boundaries. The models walk
each key's events in (ts, seq) order, as the rules are stated.
"""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import fixtures as fx
from tidemark.operators.sequence import first_later, flush_groups, max_before, next_row, runs
from tidemark.operators.windows import sum_panes_to_windows
from tidemark.plans import logins

KINDS = st.sampled_from(["fail", "fail", "fail", "success", "FAIL", None])
EVENTS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), KINDS), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(events):
    return [(seq, key, f"10.0.0.{seq % 3}", kind, 1_000_000 + t) for seq, (key, t, kind) in enumerate(events)]


def _by_key(rows):
    keyed = defaultdict(list)
    for seq, key, ip, kind, t in rows:
        keyed[key].append((t, seq, kind))
    return {k: sorted(v) for k, v in keyed.items()}


@SETTINGS
@given(EVENTS, st.integers(2, 5))
def test_flush_groups_match_timer_model(spark, events, bucket):
    rows = _rows(events)
    df = fx.logins(spark, rows).where(F.col("event_type") == "fail")
    flushed = flush_groups(df.select("user_id", "ts", "seq"), "user_id", 2, bucket=bucket)
    got = sorted((r["seq"], r["flush_us"] // 1_000_000) for r in flushed.collect())
    expected = []
    for key, evs in _by_key(rows).items():
        fails = [(t, s) for t, s, k in evs if k == "fail"]
        for t, s in fails:
            expected.append((s, 2 + min(u for u, _ in fails if t - 2 <= u <= t)))
    assert got == sorted(expected)


@SETTINGS
@given(EVENTS, st.integers(2, 5))
def test_next_row_matches_model(spark, events, bucket):
    rows = _rows(events)
    out = next_row(fx.logins(spark, rows), "user_id", ["event_type"], 2, bucket=bucket)
    got = {r["seq"]: (r["next"]["seq"] if r["next"] is not None else None) for r in out.collect()}
    for key, evs in _by_key(rows).items():
        for (t, s, _), nxt in itertools.zip_longest(evs, evs[1:]):
            if nxt is not None and nxt[0] - t < 2:
                assert got[s] == nxt[1]
            elif nxt is None:
                assert got[s] is None


@SETTINGS
@given(EVENTS, st.integers(5, 9))
def test_first_later_matches_model(spark, events, bucket):
    rows = _rows(events)
    out = first_later(fx.logins(spark, rows), "user_id", F.col("event_type") == "success", [], 5, bucket=bucket)
    got = {r["seq"]: (r["target"]["seq"] if r["target"] is not None else None) for r in out.collect()}
    for key, evs in _by_key(rows).items():
        for i, (t, s, _) in enumerate(evs):
            later = [e for e in evs[i + 1:] if e[2] == "success"]
            if later and later[0][0] - t < 5:
                assert got[s] == later[0][1]
            elif not later:
                assert got[s] is None


@SETTINGS
@given(EVENTS, st.integers(2, 4))
def test_runs_match_model(spark, events, bucket):
    rows = _rows(events)
    out = runs(fx.logins(spark, rows), "user_id", F.col("event_type") == "fail", 2, bucket=bucket)
    got = {r["seq"]: (r["run_start"]["seq"] if r["run_start"] is not None else None) for r in out.collect()}
    for key, evs in _by_key(rows).items():
        start = None
        prev = None
        for t, s, kind in evs:
            if kind == "fail":
                if not (prev is not None and prev[2] == "fail" and t - prev[0] < 2):
                    start = s
                assert got[s] == start
            else:
                assert got[s] is None
            prev = (t, s, kind)


@SETTINGS
@given(EVENTS)
def test_max_before_matches_model(spark, events):
    rows = _rows(events)
    df = fx.logins(spark, rows).withColumn("b", (F.col("seq") / 3).cast("long"))
    out = max_before(df, ["user_id"], ["seq"], "ts", F.col("b"))
    got = {r["seq"]: (int(r["max_before"].timestamp()) if r["max_before"] else None) for r in out.collect()}
    for key, evs in _by_key(rows).items():
        in_seq = sorted((s, t) for t, s, _ in evs)
        best = None
        for s, t in in_seq:
            assert got[s] == best
            best = t if best is None else max(best, t)


@SETTINGS
@given(EVENTS)
def test_login_pairs_match_model(spark, events):
    rows = _rows(events)
    got = sorted((r["first_seq"], r["second_seq"]) for r in logins.login_pairs_of(fx.logins(spark, rows)).collect())
    expected = []
    for key, evs in _by_key(rows).items():
        for a, b in zip(evs, evs[1:]):
            if a[2] == "fail" and b[2] == "fail" and b[0] - a[0] < 2:
                expected.append((a[1], b[1]))
    assert got == sorted(expected)


@SETTINGS
@given(EVENTS)
def test_max_before_two_level_carry(spark, events):
    """The same model with tiny groups of buckets, so the carry crosses many groups."""
    from tidemark.operators import sequence

    rows = _rows(events)
    df = fx.logins(spark, rows).withColumn("b", F.col("seq"))
    saved = sequence._GROUP
    sequence._GROUP = 2
    try:
        out = max_before(df, ["user_id"], ["seq"], "ts", F.col("b")).collect()
    finally:
        sequence._GROUP = saved
    got = {r["seq"]: (int(r["max_before"].timestamp()) if r["max_before"] else None) for r in out}
    for key, evs in _by_key(rows).items():
        best = None
        for s, t in sorted((s, t) for t, s, _ in evs):
            assert got[s] == best
            best = t if best is None else max(best, t)


def test_window_sums_are_right_and_spread_over_tasks(spark):
    """Each window holds the sum of its panes, also across blocks; many windows a pane mean more tasks, not larger ones."""
    rng = random.Random(8)
    panes = sorted({(rng.randint(-300, 300), rng.choice(["a", "b", None])) for _ in range(200)}, key=str)
    rows = [(pane, key, rng.randint(-2, 9)) for pane, key in panes]
    expected = {}
    for pane, key, value in rows:
        for end in range(pane + 1, pane + 121):
            expected[end * 5, key] = expected.get((end * 5, key), 0) + value
    df = spark.createDataFrame(rows, "_pane long, key string, n long")
    sums = sum_panes_to_windows(df, ["key"], "n", 120, 5, "total")
    got = {(r[0], r[1]): r[2] for r in sums.select(F.unix_seconds("window_end"), "key", "total").collect()}
    assert got == expected
    assert sums.rdd.getNumPartitions() == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
