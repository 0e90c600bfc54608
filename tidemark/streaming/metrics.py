"""Late-data accounting from a streaming query's progress reports."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

_REMEMBERED = "spark.sql.streaming.numRecentProgressUpdates"


def late_rows(query: StreamingQuery) -> tuple[int, int]:
    """``(input_rows, rows_dropped_by_watermark)`` summed over the query's micro-batches.

    Rows older than the watermark are dropped by the first stateful operator
    they reach, so the per-operator counts add up without double counting.
    A query only remembers its last batches; if there may have been more, this
    raises an error instead of returning too few.
    """
    inputs = dropped = 0
    reports = query.recentProgress
    if len(reports) >= int(SparkSession.active().conf.get(_REMEMBERED)):
        raise ValueError(f"reports of earlier micro-batches may be gone: set {_REMEMBERED} higher")
    for progress in reports:
        inputs += int(progress.get("numInputRows", 0) or 0)
        for op in progress.get("stateOperators", []) or []:
            dropped += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return inputs, dropped
