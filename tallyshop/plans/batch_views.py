"""Batch recomputes of the quantity views from the raw archive.

Stored views are Parquet. The hourly view holds one row per hour and
location, which stays small at any event volume (about 440,000 rows a year
for 50 locations), so it is partitioned by month: a refresh of a few hours
rewrites one or two small folders and a full rebuild writes one file a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.operators.rollups import all_grains, rollup, with_view_names
from tallyshop.schema import BATCH_VIEWS, GRAIN_BY_VIEW, VIEW_KEYS
from tallyshop.session import fresh_dir
from tallyshop.sources.archive import hour_range, scan_hour_range, scan_raw_events, tuple_at_least, tuple_below

HOURLY = ["year", "month", "day", "hour", "location", "count"]
MONTH_PARTITION = ["year", "month"]
HOURLY_VIEW_SCHEMA = "year INT, month INT, day INT, hour INT, location STRING, count BIGINT"


def read_hourly_view(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOURLY_VIEW_SCHEMA).parquet(path).select(*HOURLY)


def _write_hourly(hourly: DataFrame, path: str, dynamic: bool) -> None:
    writer = hourly.select(*HOURLY).repartition(*MONTH_PARTITION).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*MONTH_PARTITION).parquet(path)


def rebuild_hourly_batch_view(spark: SparkSession, archive_path: str, view_path: str) -> DataFrame:
    """Recompute quantity per hour and location from the whole archive and overwrite the view.

    Returns the stored view, read back.
    """
    hourly = rollup(scan_raw_events(spark, archive_path), "events_per_location_per_hour")
    _write_hourly(hourly, view_path, dynamic=False)
    return read_hourly_view(spark, view_path)


def rebuild_batch_views(spark: SparkSession, hourly_view_path: str, root: str) -> DataFrame:
    """Derive the day, month and year per-location views from the stored hourly view.

    Each view is overwritten as its own table under ``root/<view>``. Returns
    ``[view, year, month, day, location, count]`` read back from the three.
    """
    hourly = read_hourly_view(spark, hourly_view_path)
    parts = []
    for view in BATCH_VIEWS:
        rolled = rollup(hourly, view, measure="count")
        rolled.write.mode("overwrite").parquet(f"{root}/{view}")
        stored = spark.read.parquet(f"{root}/{view}")
        parts.append(
            stored.select(
                F.lit(view).alias("view"),
                *[(F.col(k) if k in GRAIN_BY_VIEW[view].keys else F.lit(None).cast("int")).alias(k)
                  for k in ("year", "month", "day")],
                "location",
                "count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_all_grain_views(spark: SparkSession, archive_path: str, path: str) -> DataFrame:
    """All nine views from one scan, written once as a table partitioned by view.

    Returns ``[view, year, month, day, hour, location, count]`` read back.
    """
    tagged = with_view_names(all_grains(scan_raw_events(spark, archive_path)))
    tagged.select("view", *VIEW_KEYS, "count").repartition("view").write.mode("overwrite").partitionBy("view").parquet(path)
    stored = spark.read.schema(
        "year INT, month INT, day INT, hour INT, location STRING, count BIGINT, view STRING"
    ).parquet(path)
    return stored.select("view", *VIEW_KEYS, "count")


def _month_bounds(start, end):
    # Months holding any hour of [start, end), as [first month, month after the last).
    last = dt.datetime(*end) - dt.timedelta(hours=1)
    after = (last.year + 1, 1) if last.month == 12 else (last.year, last.month + 1)
    return (start[0], start[1]), after


def refresh_hourly_view_range(
    spark: SparkSession, archive_path: str, view_path: str, start, end, staging_path: str | None = None
) -> DataFrame:
    """Recompute the hourly view for stored hours in ``[start, end)`` and replace only those hours.

    Only archive partitions in the range are read. The months that hold range
    hours are rebuilt from the fresh rows plus the stored rows of their other
    hours, staged, and then swapped in by dynamic partition overwrite, so no
    other month is touched. Returns the refreshed rows.
    """
    start, end = tuple(start), tuple(end)
    fresh = rollup(scan_hour_range(spark, archive_path, start, end), "events_per_location_per_hour").select(*HOURLY)
    first_month, after_last_month = _month_bounds(start, end)
    stored = read_hourly_view(spark, view_path)
    in_months = tuple_at_least(MONTH_PARTITION, first_month) & tuple_below(MONTH_PARTITION, after_last_month)
    kept = stored.filter(in_months & ~hour_range(start, end))
    staging = staging_path or fresh_dir(spark, "hourly-refresh")
    _write_hourly(fresh.unionByName(kept), staging, dynamic=False)
    months = lambda view: {tuple(row) for row in view.select(*MONTH_PARTITION).distinct().collect()}
    staged = read_hourly_view(spark, staging)
    emptied = months(stored.filter(in_months)) - months(staged)
    _write_hourly(staged, view_path, dynamic=True)
    nothing = staged.drop(*MONTH_PARTITION).limit(0)
    for month in emptied:  # a partition without new rows isn't overwritten above
        folder = "/".join(f"{column}={value}" for column, value in zip(MONTH_PARTITION, month, strict=True))
        nothing.write.mode("overwrite").parquet(f"{view_path.rstrip('/')}/{folder}")
    return read_hourly_view(spark, view_path).filter(hour_range(start, end))
