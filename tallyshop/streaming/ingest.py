"""Continuous archiving of the topic into the hour-partitioned raw event archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshop.functions.decode import lenient_columns
from tallyshop.functions.ids import uuid_from
from tallyshop.functions.rows import project_where
from tallyshop.functions.time import calendar_parts, epoch_millis_to_timestamp
from tallyshop.operators.topic import reject_reason
from tallyshop.schema import ARCHIVE_PARTITION, MESSAGE_FIELDS, RAW_COLUMNS, RECORD_KEY, WIRE_TO_ARCHIVE
from tallyshop.session import path_exists
from tallyshop.sources.archive import hour_range, scan_raw_events
from tallyshop.sources.topic import distinct_stream_records, spread_records
from tallyshop.streaming.common import run_to_end, with_trigger


def raw_event_columns() -> list:
    """Archive columns of a topic record: snake_case fields plus UTC calendar parts.

    ``event_id`` is derived from (topic, partition, offset), so a record read
    again after a restart gets the id it had before.
    """
    fields, _ = lenient_columns(F.col("value"))
    ts = epoch_millis_to_timestamp(fields["timestamp"])
    parts = calendar_parts(ts, "UTC")
    cols = {WIRE_TO_ARCHIVE[n]: fields[n] for n, _ in MESSAGE_FIELDS}
    cols["timestamp"] = ts
    cols["product_id"] = fields["productId"].try_cast("int")
    cols["event_id"] = uuid_from(F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset"))
    cols.update(parts)
    return [cols[c].alias(c) for c in RAW_COLUMNS]


def to_raw_events(records: DataFrame) -> DataFrame:
    """Archive rows for the records the archive accepts."""
    return project_where(records, raw_event_columns(), reject_reason().isNull())


def decoded_records(records: DataFrame) -> DataFrame:
    """Every record decoded once: archive columns, its place in the topic, and the verdict.

    Only refused records keep their payload, so that later steps move narrow rows.
    """
    reason = reject_reason()
    return records.select(
        *raw_event_columns(),
        *RECORD_KEY,
        "arrival_ts",
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        reason.alias("reject_reason"),
    )


def not_archived(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """The archive rows whose ``event_id`` the archive doesn't hold; reads only the hours that the rows fall in."""
    hour = F.when(F.col("year").isNotNull(), F.struct(*ARCHIVE_PARTITION))
    first, last = rows.agg(F.min(hour), F.max(hour)).first()
    reached = F.col("year").isNull()
    if first is not None:
        reached = reached | hour_range(tuple(first), (*last[:3], last[3] + 1))
    return rows.join(raw.where(reached).select("event_id"), "event_id", "left_anti").select(*RAW_COLUMNS)


def ingest_raw(
    records: DataFrame,
    archive_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    may_repeat: bool = True,
    after_archive: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Archive accepted records and store refused ones, from one read and one decoding of the topic.

    A batch that a stop cut short runs again when the stream restarts. So a run's
    first batch leaves out what is already stored: ``event_id`` follows from a
    record's place in the topic. All later batches are appended without a look at
    the archive. ``after_archive`` is called with the batch id between the two writes.
    """
    spark = records.sparkSession
    checked = set()

    def store(batch: DataFrame, batch_id: int) -> None:
        # Held, so that neither the decoding nor the deduplication runs for each output.
        held = batch.persist()
        accepted = held.where("reject_reason IS NULL").select(*RAW_COLUMNS)
        refused = held.where("reject_reason IS NOT NULL").select(*RECORD_KEY, "arrival_ts", "value", "reject_reason")
        if not checked:
            if path_exists(spark, archive_path):
                accepted = not_archived(accepted, scan_raw_events(batch.sparkSession, archive_path))
            if path_exists(spark, rejects_path):
                known = batch.sparkSession.read.schema(refused.schema).parquet(rejects_path).select(*RECORD_KEY)
                refused = refused.join(known, RECORD_KEY, "left_anti")
        # Ranges of (hour, event_id) give each task whole hours, or a share of a busy one.
        # So a batch adds about one file per hour and one per task, however many hours it spans.
        accepted = accepted.repartitionByRange(*ARCHIVE_PARTITION, "event_id")
        accepted.write.mode("append").partitionBy(*ARCHIVE_PARTITION).parquet(archive_path)
        if after_archive is not None:
            after_archive(batch_id)
        refused.write.mode("append").parquet(rejects_path)
        checked.add(batch_id)
        held.unpersist()

    distinct = distinct_stream_records(decoded_records(spread_records(records, may_repeat)), may_repeat)
    return with_trigger(distinct.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), trigger).start()


def resume_ingest(records: DataFrame, archive_path: str, rejects_path: str, checkpoint: str, **kwargs) -> None:
    """Restart archiving on its checkpoint, catch up on everything unread, then stop."""
    run_to_end(ingest_raw(records, archive_path, rejects_path, checkpoint, trigger={"availableNow": True}, **kwargs))
