"""A store of aggregate views kept as an append-only log of batch writes, in Parquet.

Layout: ``<root>/view=<name>/part-*.parquet`` with columns ``run_id,
batch_id, year, month, day, hour, location, count, written_at``. The rows have
the same shape as any other log of view writes, so the read rules in
``tallyshop.operators.views`` serve both.

A batch is stored under its run and batch id (as columns) and stamped with
the time of its write. Nothing is rewritten in place: a batch replayed after a
failure is appended again with a later ``written_at``, and the read rules keep
only the latest write of each batch (counter views) or of each key (speed
views), so the replay replaces the earlier write for every reader. A write is
one Spark job whose files appear together at commit; a write cut short leaves
no files, or is superseded by its replay. Compaction
(``tallyshop.plans.compaction``) later folds the log into one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.operators.views import read_view
from tallyshop.schema import VIEW_KEYS, VIEW_STORE_PARTITION, VIEW_WRITE_COLUMNS, VIEW_WRITES


def write_batch(rows: DataFrame, root: str, run_id: str, batch_id: int, written_at=None) -> None:
    """Append one batch of view rows ``[view, keys..., count]`` under (run_id, batch_id).

    Each view's rows go to one task, so a batch adds one file per view.
    """
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    out = rows.select(
        "view",
        F.lit(run_id).alias("run_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        *VIEW_KEYS,
        F.col("count").cast("long").alias("count"),
        stamp.alias("written_at"),
    )
    write_log(out.repartition(*VIEW_STORE_PARTITION), root)


def write_log(writes: DataFrame, root: str) -> None:
    """Append rows already shaped as view writes."""
    writes.select(*VIEW_WRITE_COLUMNS).write.mode("append").partitionBy(*VIEW_STORE_PARTITION).parquet(root)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All stored writes, in the usual view-write column order."""
    return spark.read.schema(VIEW_WRITES).parquet(root).select(*VIEW_WRITE_COLUMNS)


def scan_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    """One stored view's current rows ``[year, month, day, hour, location, count]``.

    Only that view's folder is read; the counter or speed rule is chosen by
    the view's name.
    """
    return read_view(read_log(spark, root).filter(F.col("view") == F.lit(view)), view)
