"""Compare a Spark DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("behavior_feed", "access_lines", "login_events", "order_events", "placed_orders")


def duck(data_dir: str, sql: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Integer columns with nulls come back as floats; compare whole numbers as integers.
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        # Dates compare as midnight UTC, the form a date column takes in pandas.
        return _norm_value(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    pdf = df.toPandas()
    return rows_of(pdf, list(df.columns))


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert the DataFrame and the SQL return the same multiset of rows; return the row count."""
    got = spark_rows(df)
    expected_pdf = duck(data_dir, sql)
    assert list(expected_pdf.columns) == list(df.columns), (list(expected_pdf.columns), df.columns)
    expected = rows_of(expected_pdf, list(df.columns))
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
