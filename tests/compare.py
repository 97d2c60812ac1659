"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_events", "event_messages", "view_writes", "location_lines", "departments", "week_messages", "week_archive"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if float(v).is_integer():
            return int(v)
        return float(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def _normalise(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in df.astype("object").itertuples(index=False, name=None)]


def rows(df: pd.DataFrame, ordered: bool) -> list[tuple]:
    tuples = _normalise(df)
    if ordered:
        return tuples
    return sorted(tuples, key=lambda t: tuple((v is not None, type(v).__name__, v if v is not None else 0) for v in t))


def spark_rows(df, ordered: bool) -> list[tuple]:
    # collect() keeps 64-bit integers exact, where a pandas column with nulls would turn float.
    tuples = [tuple(_value(v) for v in r) for r in df.collect()]
    if ordered:
        return tuples
    return sorted(tuples, key=lambda t: tuple((v is not None, type(v).__name__, v if v is not None else 0) for v in t))


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    a, b = spark_rows(spark_df, ordered), rows(expected, ordered)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_sql = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
