"""Event-time arithmetic on the epoch, independent of the session time zone.

All buckets are aligned to the Unix epoch in UTC and computed on integer
microseconds, so they are exact and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def seconds(text_or_number: str | int | float) -> int:
    """Duration in whole seconds from a number or text such as ``'15 minutes'``."""
    if isinstance(text_or_number, (int, float)):
        return int(text_or_number)
    amount, unit = str(text_or_number).split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "sec": 1, "minute": 60, "min": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * factor)


def micros_of(ts: Column | str) -> Column:
    """Event time as epoch microseconds."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_div(value: Column, step: int) -> Column:
    """Integer floor division for long columns (correct for negative values)."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def floor_time(ts: Column | str, step_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_seconds`` holding ``ts``."""
    us = micros_of(ts)
    step = step_seconds * MICROS
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts), 86400).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """``ts`` rendered as ``yyyy-MM-dd HH:mm:ss.S`` in UTC, whatever the session zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    tod = F.pmod(secs, F.lit(86400))
    frac = F.floor(F.pmod(micros_of(ts), F.lit(MICROS)) / 100000).cast("int")
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        F.format_string("%02d:%02d:%02d", (tod / 3600).cast("int"), ((tod % 3600) / 60).cast("int"), (tod % 60).cast("int")),
        F.lit("."),
        frac.cast("string"),
    )
