"""Operators over topic records ``[topic, kafka_partition, kafka_offset, arrival_ts, value, ...]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.decode import lenient_columns, strict_columns
from tallyshop.functions.rows import project_where
from tallyshop.functions.text import space_tokens
from tallyshop.functions.time import MICROS_PER_HOUR, calendar_parts, epoch_millis_to_timestamp, utc_date
from tallyshop.schema import INT32_MAX, INT32_MIN, RECORD_KEY

HOURLY_KEYS = ["year", "month", "day", "hour", "location"]
# Arrival order of records; the topic only breaks ties between topics.
ARRIVAL_ORDER = ["arrival_ts", "kafka_partition", "kafka_offset", "topic"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset).

    Rows sharing that key are copies in every column, so a plain ``distinct``
    over the (already narrowed) columns keeps one of each. Unlike a keyed
    ``dropDuplicates``, which needs sort-based aggregation to carry the other
    columns along, it plans as a hash aggregation with a map-side combine.
    The key is near-unique, so the shuffle spreads evenly.
    """
    return records.distinct()


def hourly_facts(records: DataFrame, keep=tuple(RECORD_KEY)) -> DataFrame:
    """One fact per strictly valid record: UTC hour, location and ``count`` (quantity as long).

    Validity is the strict message schema with productId also within 32 bits,
    which is what the rollup streams accept. No aggregation happens here.
    Repeated offsets are not removed; apply ``distinct_records`` to the facts
    (keeping the record key) so that only the narrow fact rows are shuffled.
    """
    fields, valid = strict_columns(F.col("value"), product_id_32bit=True)
    ts = epoch_millis_to_timestamp(fields["timestamp"])
    parts = calendar_parts(ts, "UTC")
    columns = [
        *[F.col(k) for k in keep],
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["hour"].alias("hour"),
        fields["location"].alias("location"),
        fields["quantity"].cast("long").alias("count"),
    ]
    return project_where(records, columns, valid)


def reject_reason(value_col: str = "value"):
    """The archive's verdict on a record: null (accepted) or the first failing check."""
    fields, ok = lenient_columns(F.col(value_col))
    return (
        F.when(~ok, F.lit("malformed"))
        .when(fields["location"].isNull(), F.lit("null_location"))
        .when(~fields["productId"].between(INT32_MIN, INT32_MAX), F.lit("product_id_out_of_range"))
    )


def split_rejects(records: DataFrame) -> DataFrame:
    """Every record with its payload and ``reject_reason`` (null when accepted)."""
    return records.select("topic", "kafka_partition", "kafka_offset", "value", reject_reason().alias("reject_reason"))


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected records per UTC arrival date and reason.

    Records are labelled first and deduplicated after, so the deduplicating
    shuffle carries the key, a date and a reason instead of whole payloads.
    """
    reason = reject_reason()
    labelled = project_where(
        records,
        [*[F.col(k) for k in RECORD_KEY], utc_date(F.col("arrival_ts")).alias("arrival_date"), reason.alias("reject_reason")],
        reason.isNotNull(),
    )
    return (
        distinct_records(labelled)
        .groupBy("arrival_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def late_arrival_per_hour(records: DataFrame) -> DataFrame:
    """Per event hour: valid records, those arriving after the hour ended, and their quantity."""
    facts = distinct_records(hourly_facts(records, keep=(*RECORD_KEY, "arrival_ts")))
    # Hour end as epoch micros, computed from the UTC parts without any time zone.
    hour_end_us = (
        F.unix_date(F.make_date("year", "month", "day")).cast("long") * 86_400_000_000
        + (F.col("hour").cast("long") + 1) * MICROS_PER_HOUR
    )
    late = F.unix_micros(F.col("arrival_ts")) >= hour_end_us
    return facts.groupBy("year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.coalesce(F.sum(F.when(late, F.col("count"))), F.lit(0)).cast("long").alias("late_quantity"),
    )


def hourly_gap(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Per event hour, what the topic's accepted records and the archive's rows hold, and the difference.

    Both sides are summed by hour first; the few hours are then brought together
    by one grouping, in which a null hour matches a null hour.
    """
    fields, ok = lenient_columns(F.col("value"))
    parts = calendar_parts(epoch_millis_to_timestamp(fields["timestamp"]), "UTC")
    hour = HOURLY_KEYS[:4]
    accepted = ok & reject_reason().isNull()
    facts = distinct_records(project_where(
        records, [*[F.col(k) for k in RECORD_KEY], *[parts[p].alias(p) for p in hour], fields["quantity"].alias("quantity")], accepted
    ))
    sums = lambda rows, name: rows.groupBy(*hour).agg(F.count("*").alias(f"{name}s"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    topic, archive = sums(facts, "record"), sums(raw, "row")
    both = topic.select(*hour, "records", F.col("quantity").alias("topic"), F.lit(0).alias("rows"), F.lit(0).alias("archive")).union(
        archive.select(*hour, F.lit(0), F.lit(0), "rows", "quantity")
    )
    totals = [F.sum(c).alias(n) for c, n in (("records", "topic_records"), ("topic", "topic_quantity"), ("rows", "archive_rows"), ("archive", "archive_quantity"))]
    return both.groupBy(*hour).agg(*totals).withColumn("missing_quantity", F.col("topic_quantity") - F.col("archive_quantity"))


def _hour_slot() -> Column:
    """The event hour as one number; one of its own where the time has no calendar parts."""
    slot = F.unix_date(F.make_date("year", "month", "day")).cast("long") * 24 + F.col("hour")
    return F.coalesce(slot, F.lit(-(2**63)))


def running_totals(
    facts: DataFrame, order=ARRIVAL_ORDER, bucket_seconds: float = 60, carried: DataFrame | None = None
) -> DataFrame:
    """Per fact, its (year, month, day, hour, location) total so far in arrival order.

    A single hot key can hold a large share of all rows, so the prefix sum is
    not done in one window per key. Rows are cut into arrival-time buckets:
    (1) each (key, bucket) is summed; (2) a window over those small sums gives
    the total of all earlier buckets; (3) a window inside each (key, bucket)
    adds the running sum within the bucket. Steps 2 and 3 partition by the
    same columns as the join, so the big side is shuffled once. The facts are
    read twice, so pass stored ones. Facts whose time has no calendar parts form
    a group of their own per location. ``carried`` may hold each key's total of all
    earlier facts (``HOURLY_KEYS`` and ``count``); it counts as a bucket before the first.
    """
    keys = ["_slot", "location"]
    bucket = F.floor(F.unix_micros(F.col(order[0])) / F.lit(int(bucket_seconds * 1_000_000))).cast("long")
    tagged = facts.withColumns({"_bucket": bucket, "_slot": _hour_slot()})
    bucket_sums = tagged.groupBy(*keys, "_bucket").agg(F.sum("count").alias("_bucket_sum"))
    if carried is not None:
        earlier = carried.select(_hour_slot().alias("_slot"), "location", F.lit(-(2**63)).alias("_bucket"), F.col("count").alias("_bucket_sum"))
        bucket_sums = bucket_sums.unionByName(earlier)
    before = (
        bucket_sums.withColumn(
            "_before",
            F.coalesce(
                F.sum("_bucket_sum").over(
                    Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        ).drop("_bucket_sum")
    )
    joined = tagged.join(before, on=[*keys, "_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("count", (F.col("_before") + F.sum("count").over(within)).cast("long")).drop("_bucket", "_before", "_slot")


def tokens(records: DataFrame) -> DataFrame:
    """One row per space-separated token of each distinct record's value, with its position."""
    return distinct_records(records).select(
        "topic", "kafka_partition", "kafka_offset",
        F.posexplode(space_tokens(F.col("value"))).alias("position", "word"),
    ).withColumn("position", F.col("position").cast("int"))
