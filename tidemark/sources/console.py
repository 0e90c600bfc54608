"""Console output: print reports in batch and stream to the console sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_reports(reports: DataFrame) -> None:
    """Print the ``report`` text of every window, oldest first, fetching one partition at a time."""
    for row in reports.orderBy("window_end").select("report").toLocalIterator():
        print(row["report"], end="")


def console_stream(df: DataFrame, checkpoint: str, output_mode: str = "append", rows: int = 1_000):
    """Start a streaming query that prints each micro-batch to the console, up to ``rows`` rows of it."""
    return (
        df.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", "false")
        .option("numRows", rows)
        .option("checkpointLocation", checkpoint)
        .start()
    )
