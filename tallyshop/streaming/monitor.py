"""Stream monitoring: records per arrival window, per-window word counts, previews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshop.functions.text import space_tokens
from tallyshop.sources.topic import distinct_stream_records
from tallyshop.streaming.common import with_trigger


def batch_counts(records: DataFrame, seconds: int = 10) -> DataFrame:
    """Records per arrival window ``[window_start, +seconds)``, aligned to the epoch."""
    return records.groupBy(F.window("arrival_ts", f"{seconds} seconds")).agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.col("window.start").alias("window_start"), "records")


def word_counts(records: DataFrame, seconds: int = 5) -> DataFrame:
    """Occurrences of each space-separated token per arrival window."""
    words = records.select("arrival_ts", F.explode(space_tokens(F.col("value"))).alias("word"))
    return words.groupBy(F.window("arrival_ts", f"{seconds} seconds"), "word").agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.col("window.start").alias("window_start"), "word", "count")


def windowed_log(
    records: DataFrame, counts: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
    trigger: dict | None = None, may_repeat: bool = True,
) -> StreamingQuery:
    """Store what ``counts`` makes of each micro-batch's records, tagged with the batch id.

    A window that several batches add to has a row from each; no window has to be
    kept in state. ``read_windowed_log`` adds them up.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        # Appended; a replayed batch writes the same values under the same id.
        counts(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = distinct_stream_records(records, may_repeat).writeStream.foreachBatch(store)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_windowed_log(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each window's total over all batches; a batch that was stored again counts once."""
    once = log.groupBy("batch_id", *keys).agg(F.max(value).alias(value))
    return once.groupBy(*keys).agg(F.sum(value).alias(value))


def preview_stream(records: DataFrame, n: int = 10, trigger: dict | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print the first ``n`` records of every micro-batch to the console."""
    writer = records.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def preview_batches(records: DataFrame, path: str, checkpoint: str, n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print and keep the first ``n`` records of every micro-batch, in arrival order.

    A per-partition top-``n`` keeps the work bounded however large a batch is.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy("arrival_ts", "kafka_partition", "kafka_offset").limit(n)
        head = head.withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        head.show(n, truncate=False)
        head.write.mode("append").parquet(path)
        head.unpersist()

    writer = records.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
