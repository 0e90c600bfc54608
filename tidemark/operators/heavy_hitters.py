"""Sliding-window top-N with bounded count error and bounded memory per window.

Exact sliding top-N must fan every distinct (pane, key) pair out to all the
windows that hold it. Here each pane only forwards keys whose pane count
exceeds ``t = floor(eps * pane_total)`` (plus the pane's busiest key, so every
window with requests ranks at least one key), so at
most ``1 / eps`` keys per pane reach the fan-out, however many distinct keys
the traffic has. A key dropped in a pane had at most ``t`` rows there, so
adding ``t`` for every pane where it was dropped gives an estimate with

    true count <= estimate <= true count + eps * window_total,

and every key whose true count beats the (n+1)-th by more than twice that
error is ranked above all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import seconds
from tidemark.operators.windows import pane_index, sum_panes_to_windows, top_n


def approx_sliding_top_n(
    df: DataFrame,
    key: str,
    ts: str = "ts",
    size: str | int = "10 minutes",
    slide: str | int = "5 seconds",
    n: int = 5,
    eps: float = 0.001,
    cnt: str = "cnt_est",
) -> DataFrame:
    """``window_end, rank, key, cnt`` for the estimated top ``n`` keys of each sliding window.

    Panes of fewer than ``1 / eps`` rows have nothing to prune. For the others
    a small table holds the limit and the busiest key, so no task sorts a pane.
    All keys of a window get the same slack, which cannot change their order:
    it is added to the ranked keys only. Rows with a null key or time do not count.
    """
    size_s, slide_s = seconds(size), seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    per = size_s // slide_s
    panes = (
        df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
        .groupBy(pane_index(ts, slide_s).alias("_pane"), key)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    dense = (
        panes.groupBy("_pane")
        .agg(F.floor(F.sum("_c") * F.lit(eps)).cast("long").alias("_t"), F.min(F.struct(-F.col("_c"), key))[key].alias("_busiest"))
        .where("_t > 0")
    )
    kept = panes.join(dense, "_pane", "left").where(
        F.col("_t").isNull() | (F.col("_c") > F.col("_t")) | (F.col(key) == F.col("_busiest"))
    )
    kept = kept.select("_pane", key, (F.col("_c") - F.coalesce("_t", F.lit(0))).alias("_v"))
    counts = sum_panes_to_windows(kept, [key], "_v", per, slide_s, "_s")
    slack = sum_panes_to_windows(dense, [], "_t", per, slide_s, "_slack")
    ranked = top_n(counts, "window_end", [F.col("_s").desc(), F.col(key).asc()], n).join(slack, "window_end", "left")
    return ranked.select("window_end", "rank", key, (F.col("_s") + F.coalesce("_slack", F.lit(0))).cast("long").alias(cnt))
