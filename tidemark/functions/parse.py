"""Parsers for the two raw line formats, as pure column expressions.

Both parsers return the typed fields and a ``reason`` column: null for an
accepted line, otherwise the first check the line fails. Keeping the parse in
built-in expressions (split, regex match, try_cast) keeps it in the JVM, inside
whole-stage codegen, with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional leading '-', surrounded by ASCII spaces only
# (\z: the very end, so a trailing newline does not match).
_INT_TEXT = r"^ *(-?[0-9]+) *\z"

# The access-log time stamp: dd/MM/yyyy:HH:mm:ss, two digits each but a four-digit year.
_LOG_TIME_TEXT = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})\z"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the timestamp range.
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799

# Behaviour reject reasons, in the order they are checked.
BEHAVIOR_REASONS = ("null", "empty", "fields", "user_id", "item_id", "category_id", "ts")

# Access-log reject reasons, in the order they are checked.
ACCESS_REASONS = ("null", "empty", "fields", "time")


def _int_field(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` when it is a plain in-range integer, else null.

    Written without a CASE so the expression is always evaluated: Catalyst
    then shares the line split between the filter and the projection.
    """
    return F.regexp_extract(text, _INT_TEXT, 1).try_cast(type_name)


def parse_behavior(line: Column | str) -> list[Column]:
    """Parse ``user_id,item_id,category_id,behavior,epoch_seconds``.

    Fields after the fifth are ignored; the behaviour text is kept exactly.
    Returns the columns ``user_id, item_id, category_id, behavior, ts, reason``
    as separate expressions (not one struct), so column pruning drops the
    work for fields a job does not use.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, ",")

    def field(i: int) -> Column:
        return F.get(parts, i)

    user_id = _int_field(field(0), "bigint")
    item_id = _int_field(field(1), "bigint")
    category_id = _int_field(field(2), "int")
    epoch = _int_field(field(4), "bigint")
    # Seconds outside years 1..9999 have no timestamp; they are rejected, not a job failure.
    epoch = F.when(epoch.between(_MIN_EPOCH_S, _MAX_EPOCH_S), epoch)
    reason = (
        F.when(line.isNull(), F.lit("null"))
        .when(line == "", F.lit("empty"))
        .when(F.size(parts) < 5, F.lit("fields"))
        .when(user_id.isNull(), F.lit("user_id"))
        .when(item_id.isNull(), F.lit("item_id"))
        .when(category_id.isNull(), F.lit("category_id"))
        .when(epoch.isNull(), F.lit("ts"))
    )
    return [
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        category_id.alias("category_id"),
        field(3).alias("behavior"),
        F.timestamp_seconds(epoch).alias("ts"),
        reason.alias("reason"),
    ]


def parse_log_time(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` as a UTC timestamp; null unless exactly that layout and a real time."""
    exact = F.regexp_extract(text, _LOG_TIME_TEXT, 1)
    return F.try_to_timestamp(F.concat(exact, F.lit(" +0000")), F.lit("dd/MM/yyyy:HH:mm:ss Z"))


def parse_access(line: Column | str) -> list[Column]:
    """Parse ``ip - user dd/MM/yyyy:HH:mm:ss zone METHOD url [...]``, split at single spaces.

    Consecutive spaces give empty fields and tabs are not separators. The zone
    field is not applied: the time is read as UTC. Returns the columns
    ``ip, user_id, ts, method, url, reason``.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, " ")

    def field(i: int) -> Column:
        return F.get(parts, i)

    ts = parse_log_time(field(3))
    reason = (
        F.when(line.isNull(), F.lit("null"))
        .when(line == "", F.lit("empty"))
        .when(F.size(parts) < 7, F.lit("fields"))
        .when(ts.isNull(), F.lit("time"))
    )
    return [
        field(0).alias("ip"),
        field(2).alias("user_id"),
        ts.alias("ts"),
        field(5).alias("method"),
        field(6).alias("url"),
        reason.alias("reason"),
    ]
