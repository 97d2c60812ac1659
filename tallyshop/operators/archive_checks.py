"""Checks and local-time views over the raw event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.time import calendar_parts, stored_minus_utc_minutes
from tallyshop.operators.joins import join_small
from tallyshop.schema import ARCHIVE_PARTITION, PRODUCT_ID_SPAN, RAW_COLUMNS


def event_time_parts(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per archive row: event_id and the wall-clock parts of its timestamp in ``tz``."""
    parts = calendar_parts(F.col("timestamp"), tz)
    return raw.select("event_id", *[parts[p].alias(p) for p in ("year", "month", "day", "hour", "minutes")])


def events_per_location_per_hour_local(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Quantity per local hour and location, hours taken from the timestamp in ``tz``.

    The stored calendar columns are ignored, so the repeated autumn hour
    collects both of its instants.
    """
    parts = calendar_parts(F.col("timestamp"), tz)
    local = raw.select(*[parts[p].alias(p) for p in ("year", "month", "day", "hour")], "location", "quantity")
    return local.groupBy("year", "month", "day", "hour", "location").agg(
        F.sum(F.col("quantity").cast("long")).alias("count")
    )


def calendar_mismatch_report(raw: DataFrame) -> DataFrame:
    """Rows whose stored calendar parts differ from the UTC parts of their timestamp.

    ``offset_minutes`` is the stored parts read as a wall clock minus the UTC
    time truncated to the minute: -420 or -480 for a US Pacific clock.
    """
    utc = calendar_parts(F.col("timestamp"), "UTC")
    stored = {p: F.col(p) for p in ("year", "month", "day", "hour", "minutes")}
    differs = None
    for p, col in stored.items():
        d = ~col.eqNullSafe(utc[p])
        differs = d if differs is None else (differs | d)
    return raw.filter(F.col("timestamp").isNotNull() & differs).select(
        "event_id",
        "timestamp",
        *stored.keys(),
        stored_minus_utc_minutes(*stored.values(), F.col("timestamp")).alias("offset_minutes"),
    )


def _null_mask(cols: list[str]):
    # One bit per column that is null, so (null, "x") and ("x", null) differ.
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return mask


def redelivered_events_report(raw: DataFrame) -> DataFrame:
    """Groups of archive rows equal in every column but ``event_id``, with two or more rows.

    Rows are grouped by the five payload columns the report shows, compared
    exactly, plus a 128-bit fingerprint of the other thirteen (two
    independently seeded 64-bit hashes and a null mask) instead of those
    columns themselves. The shuffle then carries a few small values per row
    rather than whole rows with multi-KB strings. The smallest ``event_id`` is
    a string minimum, which Spark aggregates by sorting, with a map-side
    partial step.
    """
    shown = ["message_id", "transaction_id", "timestamp", "location", "quantity"]
    hidden = [c for c in RAW_COLUMNS if c != "event_id" and c not in shown]
    fp1 = F.xxhash64(*[F.col(c) for c in hidden])
    fp2 = F.xxhash64(F.lit("second-seed"), *[F.col(c) for c in reversed(hidden)])
    keyed = raw.select(fp1.alias("_fp1"), fp2.alias("_fp2"), _null_mask(hidden).alias("_nulls"), "event_id", *shown)
    groups = keyed.groupBy("_fp1", "_fp2", "_nulls", *shown).agg(
        F.min("event_id").alias("first_event_id"),
        F.count(F.lit(1)).alias("copies"),
    )
    return groups.filter(F.col("copies") >= 2).select("first_event_id", "copies", *shown)


def product_range_violations(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows whose department is unknown or whose product id lies outside its range.

    A department's ids run from ``base_product_id`` to ``base_product_id + 4997``.
    The department list is a fixed dimension; it is broadcast only after its
    size is checked.
    """
    depts = departments.select(F.col("department").alias("_dept"), "base_product_id")
    joined = join_small(raw.select("event_id", "department", "product_id"), depts,
                        F.col("department") == F.col("_dept"), how="left", max_rows=100_000)
    base = F.col("base_product_id")
    inside = F.col("product_id").isNotNull() & base.isNotNull() & F.col("product_id").between(
        base, base + F.lit(PRODUCT_ID_SPAN)
    )
    return joined.filter(~F.coalesce(inside, F.lit(False))).select(
        "event_id", "department", "product_id", "base_product_id"
    )


def archive_partition_counts(raw: DataFrame) -> DataFrame:
    """Rows, quantity and distinct non-null locations per stored hour partition.

    Summed per (hour, location) first, then per hour: two hash aggregations
    with map-side combining, where a distinct count next to other aggregates
    would make Spark duplicate every row through an ``Expand``.
    """
    per_location = raw.groupBy(*ARCHIVE_PARTITION, "location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
    )
    return per_location.groupBy(*ARCHIVE_PARTITION).agg(
        F.sum("rows").alias("rows"),
        F.sum("quantity").alias("quantity"),
        F.count("location").alias("locations"),
    )


def unknown_locations_report(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored location values that are not a known state code, with rows and quantity.

    ``maps_to`` is the known code the value becomes once trimmed and upper-cased
    (null when even that is unknown), which tells a cleanup job what it could
    repair. The archive is first reduced to one row per distinct location
    value, so the join only sees that small table and the fixed code list.
    """
    per_value = raw.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("quantity").cast("long")).alias("quantity")
    )
    codes = locations.select(F.col("location").alias("_code")).distinct()
    exact = join_small(per_value, codes, F.col("location") == F.col("_code"), how="left_anti", max_rows=100_000)
    cleaned = F.upper(F.btrim(F.col("location")))
    mapped = join_small(exact.withColumn("_cleaned", cleaned), codes, F.col("_cleaned") == F.col("_code"), how="left",
                        max_rows=100_000)
    return mapped.select("location", "rows", "quantity", F.col("_code").alias("maps_to"))
