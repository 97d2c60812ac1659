"""Compaction of the archive and of the view stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.operators.joins import join_small
from tallyshop.operators.views import counter_writes, speed_writes, standing_counter_rows
from tallyshop.schema import ARCHIVE_PARTITION, RAW_COLUMNS, VIEW_KEYS, VIEW_WRITE_COLUMNS
from tallyshop.sources.archive import scan_raw_events
from tallyshop.sources.catalog import publish_view
from tallyshop.sources.viewstore import read_log, write_log


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    out_path: str,
    rows_per_file: int = 2_000_000,
    table: str | None = None,
) -> DataFrame:
    """Rewrite the archive into few, large files per hour partition.

    Each hour gets ``ceil(rows / rows_per_file)`` files: rows are spread over
    that many salts by a hash of the event id and shuffled on (hour, salt), so
    a hot hour is split across tasks while a quiet hour stays one file. The
    per-hour row counts are one small aggregate (one row per hour); they are
    broadcast only after their size is checked. The result is written to a
    new location; with ``table`` that SQL name is switched to it in one step.
    """
    raw = scan_raw_events(spark, archive_path)
    sizes = raw.groupBy(*ARCHIVE_PARTITION).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_files")
    ).checkpoint()
    sized = join_small(raw, sizes, on=ARCHIVE_PARTITION, max_rows=1_000_000)
    salt = F.pmod(F.xxhash64("event_id", "message_id", "transaction_id"), F.col("_files"))
    # One write task per output file, given explicitly so that adaptive execution
    # neither merges thousands of hour files into one task nor caps their number.
    tasks = int(sizes.agg(F.sum("_files")).first()[0] or 1)
    (
        sized.withColumn("_salt", salt)
        .repartition(tasks, *ARCHIVE_PARTITION, "_salt")
        .select(*RAW_COLUMNS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*ARCHIVE_PARTITION)
        .parquet(out_path)
    )
    compacted = scan_raw_events(spark, out_path)
    return publish_view(spark, table, compacted) if table else compacted


def view_snapshot(writes: DataFrame) -> DataFrame:
    """One write per view that reads the same as all of ``writes``.

    Counter views keep the standing rows of every batch under their own run and
    batch id, so that a batch written again later still replaces its first write;
    only superseded writes and copies go. Speed views keep each key's winning row
    as it was, so later writes still compare against the same write time, batch id
    and count.
    """
    standing = standing_counter_rows(counter_writes(writes))
    speeds = speed_writes(writes)
    winner = F.max_by(F.struct(*VIEW_WRITE_COLUMNS), F.struct("written_at", "batch_id", "count"))
    kept = speeds.groupBy("view", *VIEW_KEYS).agg(winner.alias("_w")).select("_w.*")
    return standing.select(*VIEW_WRITE_COLUMNS).unionByName(kept.select(*VIEW_WRITE_COLUMNS))


def compact_view_store(spark: SparkSession, writes: DataFrame, out_path: str, table: str | None = None) -> DataFrame:
    """Write the snapshot of ``writes`` to a new store and, with ``table``, switch that SQL name to it."""
    write_log(view_snapshot(writes), out_path)
    snapshot = read_log(spark, out_path)
    return publish_view(spark, table, snapshot) if table else snapshot
