"""The raw event archive: Parquet partitioned by (year, month, day, hour)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.schema import ARCHIVE_PARTITION, RAW_COLUMNS, RAW_EVENTS


def scan_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive with its declared schema and column order.

    The schema is given, not inferred, so partition folders keep their INT
    types and a scan never lists files just to guess types.
    """
    return spark.read.schema(RAW_EVENTS).parquet(path).select(*RAW_COLUMNS)


def tuple_at_least(cols: list[str], values: tuple) -> Column:
    """Lexicographic ``(cols) >= values`` built from plain comparisons.

    Plain comparisons reach the Parquet reader as pushed filters, and over a
    partitioned archive they prune folders.
    """
    c, v = F.col(cols[0]), values[0]
    if len(cols) == 1:
        return c >= F.lit(v)
    return (c > F.lit(v)) | ((c == F.lit(v)) & tuple_at_least(cols[1:], values[1:]))


def tuple_below(cols: list[str], values: tuple) -> Column:
    """Lexicographic ``(cols) < values`` built from plain comparisons."""
    c, v = F.col(cols[0]), values[0]
    if len(cols) == 1:
        return c < F.lit(v)
    return (c < F.lit(v)) | ((c == F.lit(v)) & tuple_below(cols[1:], values[1:]))


def before_hour(end: tuple[int, int, int, int]) -> Column:
    """Stored (year, month, day, hour) before ``end``; prunes like ``hour_range``."""
    return (F.col("year") <= end[0]) & tuple_below(ARCHIVE_PARTITION, end)


def hour_range(start: tuple[int, int, int, int], end: tuple[int, int, int, int]) -> Column:
    """Stored (year, month, day, hour) in ``[start, end)``.

    The leading year bounds are redundant but let row-group statistics skip
    whole years before the finer test runs.
    """
    return (
        F.col("year").between(start[0], end[0])
        & tuple_at_least(ARCHIVE_PARTITION, start)
        & tuple_below(ARCHIVE_PARTITION, end)
    )


def scan_hour_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Archive rows whose stored hour partition lies in ``[start, end)``."""
    return scan_raw_events(spark, path).filter(hour_range(tuple(start), tuple(end)))


def write_raw_events(raw: DataFrame, path: str, mode: str = "append") -> None:
    """Write archive rows into their hour partitions.

    Rows are brought together by hour. Adaptive execution then sizes the write
    tasks from the shuffled data (``spark.sql.adaptive.advisoryPartitionSizeInBytes``):
    it splits a hot hour over several tasks and gives small hours to one.
    """
    (
        raw.select(*RAW_COLUMNS)
        .hint("rebalance", *ARCHIVE_PARTITION)
        .write.mode(mode)
        .partitionBy(*ARCHIVE_PARTITION)
        .parquet(path)
    )
