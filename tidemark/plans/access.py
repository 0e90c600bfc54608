"""Jobs over web-server access logs: ingest, validation and traffic rankings.

A log line is identified by ``(log_file, line_no)``; a chunk shipped twice
repeats lines exactly, so filters run before de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_access
from tidemark.functions.report import TOP_URLS_LAYOUT, render_reports
from tidemark.functions.time import floor_div
from tidemark.operators.heavy_hitters import approx_sliding_top_n
from tidemark.operators.sequence import max_before
from tidemark.operators.windows import sliding_counts, top_n, tumbling_counts
from tidemark.plans.behavior import rank_history
from tidemark.session import write_intermediate
from tidemark.sources.tables import read_table

LINE_KEY = ["log_file", "line_no"]
REQUEST_COLUMNS = ["log_file", "line_no", "ip", "user_id", "ts", "method", "url"]

# Lines per bucket when scanning a log file in line order.
LINE_BUCKET = 1_000_000


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every log row with its parse: key, line, typed fields and ``reason``."""
    return lines.select("log_file", "line_no", "line", *parse_access("line"))


def dedupe_lines(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(LINE_KEY)


def accepted_requests(lines: DataFrame, where: Column | None = None, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Accepted requests, one per ``(log_file, line_no)``, optionally filtered before de-duplication."""
    rows = parsed_lines(lines).where(F.col("reason").isNull())
    if where is not None:
        rows = rows.where(where)
    keep = list(dict.fromkeys([*LINE_KEY, *columns]))
    return dedupe_lines(rows.select(*keep)).select(*columns)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the first failing check."""
    rows = parsed_lines(lines).where(F.col("reason").isNotNull())
    return dedupe_lines(rows.select("log_file", "line_no", "line", "reason"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, one per accepted log line."""
    return accepted_requests(_lines(spark, data_dir))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access ingest quarantine: unparseable lines and why."""
    return rejected_lines(_lines(spark, data_dir))


def validate_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: line counts, repeated rows, accepted and rejected lines, time span, out-of-order lines."""
    return validate_lines(_lines(spark, data_dir))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Per-file health of a log-line DataFrame (see ``validate_access_log``)."""
    parsed = parsed_lines(lines).select(*LINE_KEY, "ts", F.col("reason").isNull().alias("ok"))
    per_line = parsed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("ok").alias("ok"), F.first("ts").alias("ts")
    )
    # One pass: the running maximum of accepted times runs over every line
    # (rejected ones carry no time), and all counts aggregate from its output.
    timed = write_intermediate(per_line.withColumn("ts", F.when(F.col("ok"), F.col("ts"))), "log-lines")
    scanned = max_before(timed, ["log_file"], ["line_no"], "ts", floor_div(F.col("line_no"), LINE_BUCKET))
    late = F.col("ok") & (F.col("ts") < F.col("max_before"))
    return scanned.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("ok").cast("long")).alias("accepted"),
        F.sum((~F.col("ok")).cast("long")).alias("rejected"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(late, F.lit(1))).alias("out_of_order"),
    )


def url_path(url: Column | str) -> Column:
    """The URL up to, not including, its first '?'."""
    url = F.col(url) if isinstance(url, str) else url
    return F.substring_index(url, "?", 1)


def sliding_url_counts_of(lines: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    return sliding_counts(accepted_requests(lines, columns=["url", "ts"]), "url", "ts", size, slide)


def sliding_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL in every ten-minute window sliding by five seconds."""
    return sliding_url_counts_of(_lines(spark, data_dir))


def top_urls_of(lines: DataFrame, n: int = 5, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    counts = sliding_url_counts_of(lines, size, slide)
    return top_n(counts, "window_end", [F.col("cnt").desc(), F.col("url").asc()], n).select("window_end", "rank", "url", "cnt")


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five seconds, the five URLs with most requests in the preceding ten minutes."""
    return top_urls_of(_lines(spark, data_dir))


def top_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic report of each window's top-five URLs."""
    return render_reports(top_urls(spark, data_dir), "url", TOP_URLS_LAYOUT)


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five seconds, the five busiest URL paths (query strings removed) over the preceding ten minutes."""
    rows = accepted_requests(_lines(spark, data_dir), columns=["url", "ts"]).select(url_path("url").alias("path"), "ts")
    counts = sliding_counts(rows, "path", "ts", "10 minutes", "5 seconds")
    return top_n(counts, "window_end", [F.col("cnt").desc(), F.col("path").asc()], 5).select("window_end", "rank", "path", "cnt")


def url_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each URL that reached a top-five window: how often, how high and when."""
    return rank_history(top_urls(spark, data_dir), "url")


def top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, the ten client addresses with most requests."""
    rows = accepted_requests(_lines(spark, data_dir), columns=["ip", "ts"])
    counts = tumbling_counts(rows, ["ip"], "ts", "1 hour", "cnt", "hour_start")
    return top_n(counts, "hour_start", [F.col("cnt").desc(), F.col("ip").asc()], 10).select("hour_start", "rank", "ip", "cnt")


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per minute and method (raw, case-sensitive)."""
    rows = accepted_requests(_lines(spark, data_dir), columns=["method", "ts"])
    return tumbling_counts(rows, ["method"], "ts", "1 minute", "cnt", "minute_start")


def approx_daily_client_ips(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per log file: exact requests and a HyperLogLog++ estimate of distinct client addresses."""
    rows = accepted_requests(_lines(spark, data_dir), columns=["log_file", "ip"])
    return rows.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("clients_est"),
    )


def approx_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five seconds, the estimated five busiest URLs of the last ten minutes, memory bounded per window."""
    rows = accepted_requests(_lines(spark, data_dir), columns=["url", "ts"])
    return approx_sliding_top_n(rows, "url", "ts", "10 minutes", "5 seconds", 5, eps=0.001)

