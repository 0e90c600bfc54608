"""Event-time windows and per-group rankings.

Sliding windows are computed with panes: rows are first counted per
slide-sized pane and key (map-side combined, so a hot key costs one row per
task), and only those pane counts fan out to the ``size / slide`` windows that
contain them. A 10 min / 5 s window therefore multiplies distinct (pane, key)
pairs by 120 instead of multiplying every input row by 120.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, floor_div, micros_of, seconds


# Values that reach more windows than this are dealt out to so many times more tasks.
WINDOWS_PER_TASK_SHARE = 30
# The keys of a window are dealt out to this many tasks.
KEY_GROUPS = 16


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def pane_index(ts: Column | str, slide_s: int) -> Column:
    """Index of the epoch-aligned pane of ``slide_s`` seconds that holds ``ts``."""
    return floor_div(micros_of(ts), slide_s * MICROS)


def sliding_counts(
    df: DataFrame,
    keys: str | Sequence[str],
    ts: str = "ts",
    size: str | int = "1 hour",
    slide: str | int = "5 minutes",
    cnt: str = "cnt",
    window_end: str = "window_end",
) -> DataFrame:
    """Rows per key in every window ``[end - size, end)``, ``end`` a multiple of ``slide``.

    Returns ``window_end, *keys, cnt`` with one row per window and key that has
    at least one row. Rows with a null time belong to no window. ``size`` must
    be a multiple of ``slide``.
    """
    keys = _cols(keys)
    size_s, slide_s = seconds(size), seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    panes_per_window = size_s // slide_s
    panes = (
        df.where(F.col(ts).isNotNull())
        .groupBy(pane_index(ts, slide_s).alias("_pane"), *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return sum_panes_to_windows(panes, keys, "_n", panes_per_window, slide_s, cnt, window_end)


def sliding_agg(
    df: DataFrame,
    keys: str | Sequence[str],
    aggs: Sequence[Column],
    ts: str = "ts",
    size: str | int = "1 hour",
    slide: str | int = "5 minutes",
    window_end: str = "window_end",
) -> DataFrame:
    """Any aggregates per key over sliding windows ``[end - size, end)``.

    The general form for aggregates that do not merge across panes (distinct
    counts, percentiles): each row is assigned to its ``size / slide``
    windows (an ``Expand``) and aggregated per window and key, with the usual
    partial aggregation before the shuffle. Counts should use
    ``sliding_counts``, which fans out pane counts instead of rows.
    """
    keys = _cols(keys)
    win = F.window(ts, f"{seconds(size)} seconds", f"{seconds(slide)} seconds")
    out = df.where(F.col(ts).isNotNull()).groupBy(win.alias("_w"), *keys).agg(*aggs)
    return out.select(F.col("_w.end").alias(window_end), *[c for c in out.columns if c != "_w"])


def sum_panes_to_windows(
    panes: DataFrame,
    keys: Sequence[str],
    value: str,
    panes_per_window: int,
    slide_s: int,
    out: str,
    window_end: str = "window_end",
    pane: str = "_pane",
) -> DataFrame:
    """Sum per-pane values into the sliding windows that contain each pane.

    A window ending at pane boundary ``e`` holds panes ``e - n .. e - 1``, so
    pane ``p`` contributes to the windows ending at ``p + 1 .. p + n``.
    """
    spans = panes.select((F.col(pane) + 1).alias("_first"), (F.col(pane) + panes_per_window).alias("_last"), *keys, value)
    return sum_spans_to_windows(spans, keys, value, panes_per_window, slide_s, out, window_end)


def sum_spans_to_windows(
    spans: DataFrame, keys: Sequence[str], value: str, panes_per_window: int, slide_s: int, out: str, window_end: str = "window_end"
) -> DataFrame:
    """Sum whole numbers that each count in the windows ending at ``_first .. _last``, in units of the slide.

    Window ends are grouped in blocks of two window lengths, and values are
    shuffled by (block, group of keys). So no task gets a key's whole history,
    and a ranking that follows gets each window from a fixed number of tasks.
    There each value is added where its windows start and taken off behind
    them. The running sum over these changes, in order, holds for all windows up
    to the next change. So a task keeps two rows per value, and neither shuffles
    nor hashes the windows. Its output is many times its input, so the number of
    tasks isn't left to the size of the shuffled rows.
    """
    block = 2 * panes_per_window
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)) if keys else F.lit(0)
    tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions")) * -(-panes_per_window // WINDOWS_PER_TASK_SHARE)
    reached = spans.select(
        F.explode(F.sequence(floor_div(F.col("_first"), block), floor_div(F.col("_last"), block))).alias("_block"),
        group.alias("_group"), "_first", "_last", *keys, value,
    ).repartition(tasks, "_block", "_group")
    starts = F.greatest(F.col("_first"), F.col("_block") * block)
    stops = F.least(F.col("_last") + 1, (F.col("_block") + 1) * block)
    changes = F.array(
        F.struct(starts.alias("at"), F.col(value).alias("by"), F.lit(1).alias("open")),
        F.struct(stops.alias("at"), (-F.col(value)).alias("by"), F.lit(-1).alias("open")),
    )
    changed = reached.select("_block", "_group", *keys, F.explode(changes).alias("_change")).select("_block", "_group", *keys, "_change.*")
    in_order = Window.partitionBy("_block", "_group", *keys).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changed.select(
        *keys, "at", F.lead("at").over(in_order).alias("_next"), F.sum("by").over(so_far).alias(out), F.sum("open").over(so_far).alias("_open")
    )
    # Of several changes at one end, only the last has a complete sum, and only that is followed by a later one.
    ends = sums.where("_open > 0 and _next > at").select(F.explode(F.sequence("at", F.col("_next") - 1)).alias("_end"), *keys, out)
    return ends.select(F.timestamp_micros(F.col("_end") * F.lit(slide_s * MICROS)).alias(window_end), *keys, out)


def tumbling_counts(
    df: DataFrame,
    keys: str | Sequence[str],
    ts: str = "ts",
    size: str | int = "1 hour",
    cnt: str = "cnt",
    start: str = "window_start",
) -> DataFrame:
    """Rows per key in epoch-aligned buckets ``[start, start + size)``."""
    keys = _cols(keys)
    size_s = seconds(size)
    bucket = floor_div(micros_of(ts), size_s * MICROS) * F.lit(size_s * MICROS)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.timestamp_micros(bucket).alias(start), *keys)
        .agg(F.count(F.lit(1)).alias(cnt))
    )


def top_n(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n without ties.

    ``row_number`` with a ``rank <= n`` filter is planned as a partial
    ``WindowGroupLimit`` before the shuffle, so each task forwards at most ``n``
    rows per group and a group with millions of keys never reaches one task whole.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
