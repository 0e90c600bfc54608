"""Per-key sequence patterns over event time, split into time buckets.

Every operator here orders a key's rows by ``(ts, seq)``. A plain
``Window.partitionBy(key)`` would send all rows of a key to one task, and a
single attacked account or busy order can hold a large share of all rows. So
each key is cut into epoch-aligned time buckets no shorter than the pattern's
time bound: the window functions run per ``(key, bucket)``, and the few rows
that need their neighbour in the adjacent bucket get it from a per-bucket
summary (one row per key and bucket) joined back on ``(key, bucket)``. Rows
farther apart than a bucket can never satisfy the time bound, so the result is
exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, floor_div, micros_of, seconds

_B = "_bucket"


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def bucket_micros(horizon_s: float, bucket: str | int | None) -> int:
    """Bucket width in microseconds: ``bucket`` if given, else the larger of the bound and one minute."""
    width = seconds(bucket) if bucket is not None else max(int(horizon_s) + 1, 60)
    if width < horizon_s:
        raise ValueError("bucket must be at least as long as the time bound")
    return int(width * MICROS)


def with_bucket(df: DataFrame, ts: str, width_us: int) -> DataFrame:
    return df.withColumn(_B, floor_div(micros_of(ts), width_us))


def next_row(
    df: DataFrame,
    keys: str | Sequence[str],
    fields: Sequence[str],
    horizon: str | int,
    ts: str = "ts",
    seq: str = "seq",
    out: str = "next",
    bucket: str | int | None = None,
) -> DataFrame:
    """Add ``out``: a struct of ``fields`` (plus ``ts``, ``seq``) of the key's next row by ``(ts, seq)``.

    The next row is always found when it lies less than ``horizon`` after the
    current one; a next row farther away may be reported as null.
    """
    keys = _cols(keys)
    width = bucket_micros(seconds(horizon), bucket)
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([*fields, ts, seq])])
    rows = with_bucket(df, ts, width)
    w = Window.partitionBy(*keys, _B).orderBy(F.col(ts), F.col(seq))
    rows = rows.withColumn("_in_bucket", F.lead(payload).over(w)).withColumn("_pos", F.row_number().over(w))
    # The summary comes from the same window partitioning, so both branches share one shuffle.
    firsts = rows.where(F.col("_pos") == 1).select(*keys, (F.col(_B) - 1).alias(_B), payload.alias("_next_first"))
    joined = rows.drop("_pos").join(firsts, on=[*keys, _B], how="left")
    return joined.withColumn(out, F.coalesce("_in_bucket", "_next_first")).drop("_in_bucket", "_next_first", _B)


def previous_row(
    df: DataFrame,
    keys: str | Sequence[str],
    fields: Sequence[str],
    horizon: str | int,
    ts: str = "ts",
    seq: str = "seq",
    out: str = "prev",
    bucket: str | int | None = None,
) -> DataFrame:
    """Add ``out``: the key's previous row by ``(ts, seq)``, always found when less than ``horizon`` before."""
    keys = _cols(keys)
    width = bucket_micros(seconds(horizon), bucket)
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([*fields, ts, seq])])
    rows = with_bucket(df, ts, width)
    w = Window.partitionBy(*keys, _B).orderBy(F.col(ts), F.col(seq))
    rows = rows.withColumn("_in_bucket", F.lag(payload).over(w)).withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    lasts = rows.where(F.col("_is_last")).select(*keys, (F.col(_B) + 1).alias(_B), payload.alias("_prev_last"))
    joined = rows.drop("_is_last").join(lasts, on=[*keys, _B], how="left")
    return joined.withColumn(out, F.coalesce("_in_bucket", "_prev_last")).drop("_in_bucket", "_prev_last", _B)


def first_later(
    df: DataFrame,
    keys: str | Sequence[str],
    is_target: Column,
    fields: Sequence[str],
    horizon: str | int,
    ts: str = "ts",
    seq: str = "seq",
    out: str = "target",
    bucket: str | int | None = None,
) -> DataFrame:
    """Add ``out``: the first later row of the key (by ``(ts, seq)``) where ``is_target`` holds.

    Rows in between are skipped (followed-by, skip-till-next-match). The
    target is always found when it lies less than ``horizon`` after the
    current row; a farther one may be reported as null.
    """
    keys = _cols(keys)
    width = bucket_micros(seconds(horizon), bucket)
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([*fields, ts, seq])])
    target = F.when(F.coalesce(is_target, F.lit(False)), payload)
    rows = with_bucket(df, ts, width).withColumn("_target_row", target)
    # Descending order with a frame ending just before the current row: the
    # growing frame is evaluated incrementally, and its last non-null value is
    # the nearest later target.
    w = (
        Window.partitionBy(*keys, _B)
        .orderBy(F.col(ts).desc(), F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_in_bucket", F.last("_target_row", ignorenulls=True).over(w))
    # The bucket's first target is the nearest later target of its first row, or that row itself.
    w_all = Window.partitionBy(*keys, _B).orderBy(F.col(ts), F.col(seq))
    rows = rows.withColumn("_pos", F.row_number().over(w_all))
    first_target = F.coalesce("_target_row", "_in_bucket")
    firsts = rows.where(F.col("_pos") == 1).where(first_target.isNotNull()).select(
        *keys, (F.col(_B) - 1).alias(_B), first_target.alias("_next_first")
    )
    joined = rows.drop("_pos").join(firsts, on=[*keys, _B], how="left")
    return joined.withColumn(out, F.coalesce("_in_bucket", "_next_first")).drop(
        "_in_bucket", "_next_first", "_target_row", _B
    )


def flush_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    gap: str | int,
    ts: str = "ts",
    flush: str = "flush_us",
    bucket: str | int | None = None,
) -> DataFrame:
    """Add ``flush``: ``gap`` plus the least ``ts`` among the key's rows in ``[ts - gap, ts]`` (epoch µs).

    This is the closed form of a buffer that every row arms a timer ``gap``
    ahead and any timer empties: rows sharing a flush time leave the buffer
    together. Rows within ``gap`` of a bucket's start are copied into it as
    context, so each range frame sees every row it needs.
    """
    keys = _cols(keys)
    gap_us = int(seconds(gap) * MICROS)
    width = bucket_micros(seconds(gap), bucket)
    us = micros_of(ts)
    home = floor_div(us, width)
    spill = us >= (home + 1) * F.lit(width) - F.lit(gap_us)
    rows = (
        df.withColumn("_home", home)
        .withColumn("_us", us)
        .withColumn(_B, F.explode(F.when(spill, F.array(home, home + 1)).otherwise(F.array(home))))
    )
    w = Window.partitionBy(*keys, _B).orderBy("_us").rangeBetween(-gap_us, 0)
    rows = rows.withColumn(flush, F.min("_us").over(w) + F.lit(gap_us))
    return rows.where(F.col(_B) == F.col("_home")).drop(_B, "_home", "_us")


# Buckets per group in the two-level prefix over per-bucket summaries.
_GROUP = 1024


def _prefix_max_before(summary: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Per key, the greatest ``value`` of the summary rows before each row in ``order`` (a long column).

    Two levels, so no task holds a key's whole history: a running maximum
    within groups of ``_GROUP`` consecutive values of ``order``, plus a running
    maximum over the groups' maxima (one row per group).
    """
    grp = floor_div(F.col(order), _GROUP)
    rows = summary.withColumn("_grp", grp)
    within = Window.partitionBy(*keys, "_grp").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_grp", F.max(value).over(within))
    groups = rows.groupBy(*keys, "_grp").agg(F.max(value).alias("_gmax"))
    across = Window.partitionBy(*keys).orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(*keys, "_grp", F.max("_gmax").over(across).alias("_before_grp"))
    joined = rows.join(groups, on=[*keys, "_grp"], how="left")
    return joined.withColumn(out, F.greatest("_in_grp", "_before_grp")).drop("_grp", "_in_grp", "_before_grp")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the key's rows strictly before this one in ``order``.

    ``bucket`` must not decrease along ``order``. The running maximum runs per
    ``(key, bucket)``; the carry from earlier buckets comes from a running
    maximum over the per-bucket maxima, a table of one row per bucket.
    """
    keys = list(keys)
    rows = df.withColumn(_B, bucket)
    ordered = Window.partitionBy(*keys, _B).orderBy(*order)
    rows = rows.withColumn("_local", F.max(value).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("_bmax", F.max(value).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    rows = rows.withColumn("_pos", F.row_number().over(ordered))
    # One row per bucket, taken from the same window partitioning (one shuffle for both branches).
    per_bucket = rows.where(F.col("_pos") == 1).select(*keys, _B, "_bmax")
    carry = _prefix_max_before(per_bucket, keys, _B, "_bmax", "_carry")
    joined = rows.drop("_bmax", "_pos").join(carry.select(*keys, _B, "_carry"), on=[*keys, _B], how="left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_local", "_carry", _B)


def runs(
    df: DataFrame,
    keys: str | Sequence[str],
    is_member: Column,
    gap: str | int,
    ts: str = "ts",
    seq: str = "seq",
    out: str = "run_start",
    bucket: str | int | None = None,
) -> DataFrame:
    """Label maximal runs of consecutive member rows, each less than ``gap`` after the one before.

    Adds ``out``, the ``struct(ts, seq)`` of the run's first row, to member
    rows (null on other rows). Any non-member row, or a gap of ``gap`` or more,
    ends a run. Within a bucket a row takes the latest run start at or before
    it; a run that began in an earlier bucket is carried over through the
    per-bucket latest starts.
    """
    keys = _cols(keys)
    gap_us = int(seconds(gap) * MICROS)
    width = bucket_micros(seconds(gap), bucket)
    rows = df.withColumn("_member", F.coalesce(is_member, F.lit(False)))
    rows = previous_row(rows, keys, ["_member"], gap, ts, seq, "_prev", bucket)
    cont = (
        F.col("_member")
        & F.coalesce(F.col("_prev._member"), F.lit(False))
        & (micros_of(ts) - micros_of(F.col("_prev")[ts]) < F.lit(gap_us))
    )
    start = F.when(F.col("_member") & ~cont, F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq")))
    rows = with_bucket(rows.withColumn("_start", start), ts, width)
    ordered = Window.partitionBy(*keys, _B).orderBy(F.col(ts), F.col(seq))
    rows = rows.withColumn("_in_bucket", F.last("_start", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_is_last", F.lead(F.lit(1)).over(ordered).isNull())
    latest = rows.where(F.col("_is_last")).select(*keys, _B, F.col("_in_bucket").alias("_latest"))
    # Starts grow with time, so the latest start before a bucket is the greatest of the earlier buckets' latest.
    carry = _prefix_max_before(latest, keys, _B, "_latest", "_carry").select(*keys, _B, "_carry")
    joined = rows.join(carry, on=[*keys, _B], how="left")
    label = F.when(F.col("_member"), F.coalesce("_in_bucket", "_carry"))
    return joined.withColumn(out, label).drop("_member", "_prev", "_start", "_in_bucket", "_carry", "_is_last", _B)
