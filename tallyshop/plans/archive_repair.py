"""Jobs that mend the raw archive: records it missed, and faults in what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.functions.time import calendar_parts
from tallyshop.operators.joins import join_small
from tallyshop.schema import ARCHIVE_PARTITION, RAW_COLUMNS
from tallyshop.sources.archive import scan_raw_events, write_raw_events
from tallyshop.streaming.ingest import to_raw_events

# The ids that a message keeps from its producer on, whoever archives it.
MESSAGE_IDS = ["message_id", "timestamp", "transaction_id"]
TEXT_COLUMNS = ["visit_origin", "device_type", "os", "location", "department", "action", "payment_type", "shipment_type"]


def missing_events(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Archive rows for the topic records that the archive accepts but doesn't hold.

    A record is there if an archived row has its three message ids; a null id
    matches nothing. Such records are recognised by ``event_id`` once they have
    been added, since that id follows from a record's place in the topic. Of the
    archive, only the ids are read, and only files that reach into the records'
    time span.
    """
    wanted = to_raw_events(records).checkpoint()
    first, last = wanted.agg(F.min("timestamp"), F.max("timestamp")).first()
    held = raw.where(F.col("timestamp").between(first, last)).select(*MESSAGE_IDS)
    missing = wanted.join(held, MESSAGE_IDS, "left_anti").distinct()
    undated = missing.where(F.col("timestamp").isNull()).join(raw.where("timestamp is null").select("event_id"), "event_id", "left_anti")
    return missing.where(F.col("timestamp").isNotNull()).unionByName(undated)


def backfill_archive(spark: SparkSession, archive_path: str, records: DataFrame) -> int:
    """Append the records that the archive lacks to their hour partitions; returns their number.

    Nothing that is archived is rewritten, and a second run adds nothing.
    """
    missing = missing_events(records, scan_raw_events(spark, archive_path)).checkpoint()
    added = missing.count()
    if added:
        write_raw_events(missing, archive_path)
    return added


def repaired(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Archive rows with UTC calendar parts, real nulls, known location codes and each event once.

    ``codes`` has the known codes in ``location``. The steps follow each other in
    that order. Rows that then differ in nothing but ``event_id`` are one event
    delivered again: the smallest id stays. Repairing the result again changes
    nothing.
    """
    utc = calendar_parts(F.col("timestamp"), "UTC")
    mended = raw.withColumns({p: F.when(F.col("timestamp").isNull(), F.col(p)).otherwise(c) for p, c in utc.items()})
    mended = mended.withColumns({c: F.nullif(F.col(c), F.lit("null")) for c in TEXT_COLUMNS})
    # Any white space at both ends is ignored, so a code is looked up by its bare upper-case form.
    bare = lambda c: F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    known = codes.where("location <> ''").select(bare(F.col("location")).alias("_bare"), F.col("location").alias("_code")).distinct()
    mended = join_small(mended.withColumn("_bare", bare(F.col("location"))), known, "_bare", "left")
    mended = mended.withColumn("location", F.coalesce("_code", "location")).select(*RAW_COLUMNS)
    payload = [c for c in RAW_COLUMNS if c != "event_id"]
    # Spread by ids, not by hour, so that no hot hour meets in one task.
    spread = mended.repartition(*MESSAGE_IDS)
    return spread.groupBy(*payload).agg(F.min("event_id").alias("event_id")).select(*RAW_COLUMNS)


def repair_archive(spark: SparkSession, archive_path: str, codes: DataFrame, out_path: str) -> DataFrame:
    """Write the repaired archive to a new folder, partitioned by the repaired hours, and read it back."""
    write_raw_events(repaired(scan_raw_events(spark, archive_path), codes), out_path, mode="overwrite")
    return scan_raw_events(spark, out_path)
