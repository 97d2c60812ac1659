"""Ready-to-run jobs over a dataset folder holding ``<table>.parquet`` files.

Each function takes a Spark session and the folder, reads the tables it
needs, and returns its result as a DataFrame. Jobs that store something
(views, archives, stream output) write below the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.functions.decode import decode_lenient as _decode_lenient
from tallyshop.functions.decode import decode_strict as _decode_strict
from tallyshop.functions.encode import encode_events
from tallyshop.operators import archive_checks, reports, rollups, serving, topic, views
from tallyshop.plans import archive_repair, batch_views, compaction
from tallyshop.schema import VIEW_KEYS
from tallyshop.session import fresh_dir
from tallyshop.sources import archive, catalog, viewstore
from tallyshop.sources.locations import parse_location_lines
from tallyshop.sources.tables import read_table, table_path
from tallyshop.sources.topic import publish_events, read_event_stream
from tallyshop.streaming import ingest, monitor, rollups as stream_rollups, running

AVAILABLE_NOW = {"availableNow": True}
VIEW_COLUMNS = ["view", *VIEW_KEYS, "count"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.scan_raw_events(spark, table_path(tables_dir, "raw_events"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_writes")


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_stream(spark, "parquet", table_path(tables_dir, "event_messages"))


# ------------------------------------------------------------ archive rollups


def events_per_location_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: quantity per stored hour and location over the whole archive."""
    return rollups.events_per_location_per_hour(_raw(spark, tables_dir))


def events_per_location_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored day and location over the whole archive."""
    return rollups.events_per_location_per_day(_raw(spark, tables_dir))


def events_per_location_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored month and location over the whole archive."""
    return rollups.events_per_location_per_month(_raw(spark, tables_dir))


def events_per_location_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored year and location over the whole archive."""
    return rollups.events_per_location_per_year(_raw(spark, tables_dir))


def events_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time quantity per location over the whole archive."""
    return rollups.events_per_location(_raw(spark, tables_dir))


def events_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored year over the whole archive."""
    return rollups.events_per_year(_raw(spark, tables_dir))


def events_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored month over the whole archive."""
    return rollups.events_per_month(_raw(spark, tables_dir))


def events_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored day over the whole archive."""
    return rollups.events_per_day(_raw(spark, tables_dir))


def events_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per stored hour over all locations."""
    return rollups.events_per_hour(_raw(spark, tables_dir))


def all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine grains in one result, tagged by grouping id."""
    return rollups.all_grains(_raw(spark, tables_dir))


def yearly_quantity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per stored archive year."""
    return rollups.quantity_per_year(_raw(spark, tables_dir))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly quantity per location, ordered by location then time; first 1,000 rows."""
    return reports.hourly_report(_raw(spark, tables_dir), n=1000)


def events_per_location_per_hour_local(spark: SparkSession, tables_dir: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """Quantity per wall-clock hour in a time zone (default US Pacific) and location."""
    return archive_checks.events_per_location_per_hour_local(_raw(spark, tables_dir), tz)


# ------------------------------------------------------------ batch views


def rebuild_hourly_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the hourly batch view from the whole archive, overwrite it, read it back."""
    out = fresh_dir(spark, "hourly-batch-view")
    return batch_views.rebuild_hourly_batch_view(spark, table_path(tables_dir, "raw_events"), out)


def rebuild_batch_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the hourly view, derive the day, month and year per-location views, read them back."""
    root = fresh_dir(spark, "batch-views")
    batch_views.rebuild_hourly_batch_view(spark, table_path(tables_dir, "raw_events"), f"{root}/events_per_location_per_hour")
    return batch_views.rebuild_batch_views(spark, f"{root}/events_per_location_per_hour", root)


def rebuild_all_grain_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine views from one archive scan, written as one table partitioned by view."""
    out = fresh_dir(spark, "all-grain-views")
    return batch_views.rebuild_all_grain_views(spark, table_path(tables_dir, "raw_events"), out)


def refresh_hourly_view_range(spark: SparkSession, tables_dir: str, start=(2017, 12, 31, 0), end=(2018, 1, 2, 0)) -> DataFrame:
    """Rebuild the hourly view, then refresh the hours in ``[start, end)`` from the archive."""
    root = fresh_dir(spark, "hourly-refresh")
    archive_path = table_path(tables_dir, "raw_events")
    batch_views.rebuild_hourly_batch_view(spark, archive_path, f"{root}/view")
    return batch_views.refresh_hourly_view_range(spark, archive_path, f"{root}/view", start, end, f"{root}/staging")


# ------------------------------------------------------------ archive access and checks


def scan_raw_archive(spark: SparkSession, tables_dir: str, start=(2017, 12, 31, 20), end=(2018, 1, 1, 4)) -> DataFrame:
    """Archive rows of a range of stored hour partitions (default 2017-12-31 20h to 2018-01-01 04h)."""
    return archive.scan_hour_range(spark, table_path(tables_dir, "raw_events"), start, end)


ARCHIVE_TABLE = "tallyshop_raw_archive"
VIEW_STORE_TABLE = "tallyshop_view_store"


def compact_archive_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the archive into few large files per hour partition, switch the archive table to it, read it back.

    Readers of the SQL name see the previous files or the compacted ones,
    never a mix: the switch is one catalog update.
    """
    out = fresh_dir(spark, "archive-compacted")
    return compaction.compact_archive(spark, table_path(tables_dir, "raw_events"), out, table=ARCHIVE_TABLE)


def republish_archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every archive row as a wire message, publish to a text folder, read back."""
    out = fresh_dir(spark, "republished")
    publish_events(encode_events(_raw(spark, tables_dir)), out, fmt="text")
    return spark.read.text(out).select("value")


def load_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the locations file lines into upper-case name, name and two-letter code."""
    return parse_location_lines(read_table(spark, tables_dir, "location_lines"))


def event_time_parts(spark: SparkSession, tables_dir: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """Wall-clock calendar parts of each event's timestamp in a time zone (default US Pacific)."""
    return archive_checks.event_time_parts(_raw(spark, tables_dir), tz)


def calendar_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows whose stored calendar parts differ from their UTC timestamp, with the offset."""
    return archive_checks.calendar_mismatch_report(_raw(spark, tables_dir))


def redelivered_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of archive rows equal in everything but event_id: redelivered messages."""
    return archive_checks.redelivered_events_report(_raw(spark, tables_dir))


def product_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows whose product id lies outside its department's range, or whose department is unknown."""
    return archive_checks.product_range_violations(_raw(spark, tables_dir), read_table(spark, tables_dir, "departments"))


def unknown_locations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive location values outside the known state codes, and what they would map to."""
    codes = parse_location_lines(read_table(spark, tables_dir, "location_lines"))
    return archive_checks.unknown_locations_report(_raw(spark, tables_dir), codes)


def archive_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, quantity and distinct locations per stored hour partition."""
    return archive_checks.archive_partition_counts(_raw(spark, tables_dir))


def top_products_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored month and department, the ten products with the largest purchased quantity."""
    return reports.top_products_per_department(_raw(spark, tables_dir))


def channel_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored month, ad channel and device: events of each action, and purchases per product click."""
    return reports.channel_conversion(_raw(spark, tables_dir))


def repair_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive anew with its known faults mended, and read it back."""
    codes = parse_location_lines(read_table(spark, tables_dir, "location_lines"))
    return archive_repair.repair_archive(spark, table_path(tables_dir, "raw_events"), codes, fresh_dir(spark, "archive-repaired"))


# ------------------------------------------------------------ archive and topic together


def _week_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.scan_raw_events(spark, table_path(tables_dir, "week_archive"))


def serve_merged_views(spark: SparkSession, tables_dir: str, cut=(2018, 1, 2, 12)) -> DataFrame:
    """All nine views from the week's archive before the cut hour (default 2018-01-02 12h) and its topic after it."""
    facts = topic.distinct_records(topic.hourly_facts(read_table(spark, tables_dir, "week_messages")))
    return serving.merged_views(_week_archive(spark, tables_dir), facts, cut)


def topic_archive_hourly_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, what the week's topic and its archive hold, and the quantity that the archive lacks."""
    return topic.hourly_gap(read_table(spark, tables_dir, "week_messages"), _week_archive(spark, tables_dir))


def backfill_archive_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the topic records that the week's archive missed to a copy of it, and read the copy back."""
    path = fresh_dir(spark, "archive-backfilled")
    archive.write_raw_events(_week_archive(spark, tables_dir), path)
    archive_repair.backfill_archive(spark, path, read_table(spark, tables_dir, "week_messages"))
    return archive.scan_raw_events(spark, path)


# ------------------------------------------------------------ topic, in batch


def decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose value satisfies the strict message schema, with the 13 typed fields."""
    return _decode_strict(_messages(spark, tables_dir))


def decode_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records the archive's lenient decoder accepts, with the 13 typed fields."""
    return _decode_lenient(_messages(spark, tables_dir))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record with its payload and the archive's reject reason (null when accepted)."""
    return topic.split_rejects(_messages(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records per UTC arrival date and reason."""
    return topic.reject_summary(_messages(spark, tables_dir))


def to_hourly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly fact (UTC hour, location, quantity) per distinct strictly valid topic record."""
    return topic.distinct_records(topic.hourly_facts(_messages(spark, tables_dir)))


def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated tokens of each distinct topic record, with positions."""
    return topic.tokens(_messages(spark, tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid topic record, its hour and location's quantity total so far in arrival order."""
    facts = topic.distinct_records(
        topic.hourly_facts(_messages(spark, tables_dir), keep=("topic", "kafka_partition", "kafka_offset", "arrival_ts"))
    )
    return topic.running_totals(facts.checkpoint()).select(
        "topic", "kafka_partition", "kafka_offset", "year", "month", "day", "hour", "location", "count"
    )


def late_arrival_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: valid records, and the records and quantity that arrived after the hour."""
    return topic.late_arrival_per_hour(_messages(spark, tables_dir))


# ------------------------------------------------------------ streams


def ingest_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic as a stream (to the end of what is available) and read the archive back."""
    root = fresh_dir(spark, "ingest")
    ingest.resume_ingest(_topic_stream(spark, tables_dir), f"{root}/archive", f"{root}/rejects", f"{root}/checkpoint")
    return archive.scan_raw_events(spark, f"{root}/archive")


def counter_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the counter stream over the topic and read the nine counter views back."""
    root = fresh_dir(spark, "counter-rollups")
    q = stream_rollups.counter_rollups(_topic_stream(spark, tables_dir), f"{root}/views", f"{root}/checkpoint",
                                       trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    return views.read_counter_views(viewstore.read_log(spark, f"{root}/views")).select(*VIEW_COLUMNS)


def stateful_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stateful stream over the topic and read the nine speed views back."""
    root = fresh_dir(spark, "stateful-rollups")
    q = stream_rollups.stateful_rollups(_topic_stream(spark, tables_dir), f"{root}/views", f"{root}/checkpoint",
                                        trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    return views.read_speed_views(viewstore.read_log(spark, f"{root}/views")).select(*VIEW_COLUMNS)


def stateful_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the streaming hourly totals, read from the keys each batch emitted."""
    root = fresh_dir(spark, "hourly-totals")
    q = stream_rollups.hourly_speed_view(_topic_stream(spark, tables_dir), f"{root}/views", f"{root}/checkpoint",
                                         trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    return views.read_speed_views(viewstore.read_log(spark, f"{root}/views")).select(*VIEW_KEYS, "count")


def speed_view_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the stateful stream, the keys it changed and their new totals."""
    root = fresh_dir(spark, "speed-update-log")
    q = stream_rollups.stateful_rollups(_topic_stream(spark, tables_dir), f"{root}/views", f"{root}/checkpoint",
                                        trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    return viewstore.read_log(spark, f"{root}/views").select("batch_id", "view", *VIEW_KEYS, "count", "written_at")


def stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid topic record, its hour and location's running total, from a stream."""
    root = fresh_dir(spark, "running-totals")
    facts = stream_rollups.fact_stream(_topic_stream(spark, tables_dir),
                                       keep=("topic", "kafka_partition", "kafka_offset", "arrival_ts"))
    q = running.stream_running_totals(facts, f"{root}/out", f"{root}/totals", f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    return running.read_running_totals(spark, f"{root}/out")


def monitor_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct topic records per 10-second arrival window, from a stream."""
    root = fresh_dir(spark, "batch-counts")
    q = monitor.windowed_log(_topic_stream(spark, tables_dir), monitor.batch_counts,
                             f"{root}/log", f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    log = spark.read.parquet(f"{root}/log")
    return monitor.read_windowed_log(log, ["window_start"], "records")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per 5-second arrival window, from a stream."""
    root = fresh_dir(spark, "word-count")
    q = monitor.windowed_log(_topic_stream(spark, tables_dir), monitor.word_counts,
                             f"{root}/log", f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    log = spark.read.parquet(f"{root}/log")
    return monitor.read_windowed_log(log, ["window_start", "word"], "count")


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the first ten records of each micro-batch; returns what was printed."""
    root = fresh_dir(spark, "preview")
    q = monitor.preview_batches(_topic_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint", n=10,
                                trigger=AVAILABLE_NOW)
    stream_rollups.run_to_end(q)
    return spark.read.parquet(f"{root}/out")


# ------------------------------------------------------------ stored views


def read_counter_view(spark: SparkSession, tables_dir: str, view: str = "events_per_location_per_hour") -> DataFrame:
    """One stored counter view (default hourly), per-batch increments folded per key."""
    return views.read_view(_writes(spark, tables_dir), view)


def read_speed_view(spark: SparkSession, tables_dir: str, view: str = "events_per_location_per_hour_speed") -> DataFrame:
    """One stored speed view (default hourly), latest write per key."""
    return views.read_view(_writes(spark, tables_dir), view)


def add_to_counter_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every counter write, one folder per view, and read the nine views back."""
    store = fresh_dir(spark, "counter-store")
    viewstore.write_log(views.counter_writes(_writes(spark, tables_dir)), store)
    return views.read_counter_views(viewstore.read_log(spark, store)).select(*VIEW_COLUMNS)


def upsert_speed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every speed write, one folder per view, and read the nine views back."""
    store = fresh_dir(spark, "speed-store")
    viewstore.write_log(views.speed_writes(_writes(spark, tables_dir)), store)
    return views.read_speed_views(viewstore.read_log(spark, store)).select(*VIEW_COLUMNS)


def preview_view(spark: SparkSession, tables_dir: str, view: str = "events_per_location_per_hour_speed", n: int = 100) -> DataFrame:
    """First 100 keys of a stored view (default hourly speed view) in key order."""
    return reports.preview_view(views.read_view(_writes(spark, tables_dir), view), VIEW_KEYS, n)


def counter_views_as_of(spark: SparkSession, tables_dir: str, moment: str = "2018-01-01 00:00:00+00:00") -> DataFrame:
    """The nine counter views as they stood at a past moment (default 2018-01-01 00:00 UTC)."""
    writes = views.as_of(views.counter_writes(_writes(spark, tables_dir)), moment)
    return views.read_counter_views(writes).select(*VIEW_COLUMNS)


def speed_views_as_of(spark: SparkSession, tables_dir: str, moment: str = "2018-01-01 00:00:00+00:00") -> DataFrame:
    """The nine speed views as they stood at a past moment (default 2018-01-01 00:00 UTC)."""
    writes = views.as_of(views.speed_writes(_writes(spark, tables_dir)), moment)
    return views.read_speed_views(writes).select(*VIEW_COLUMNS)


def compact_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact all stored views into one snapshot per view, swap it in, and read it back."""
    store = fresh_dir(spark, "views-compacted")
    snapshot = compaction.compact_view_store(spark, _writes(spark, tables_dir), store, table=VIEW_STORE_TABLE)
    return views.read_views(snapshot).select(*VIEW_COLUMNS)


def register_view_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the archive and the eighteen views as SQL tables; rows each exposes."""
    raw, writes = _raw(spark, tables_dir), _writes(spark, tables_dir)
    names = catalog.register_view_tables(spark, raw, writes)
    per_view = views.read_views(writes).groupBy("view").agg(F.count(F.lit(1)).alias("row_count"))
    raw_rows = spark.table("raw_events").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("raw_events").alias("view"), "row_count"
    )
    declared = spark.createDataFrame([(n,) for n in names], "table_name STRING")
    counts = per_view.unionByName(raw_rows)
    return declared.join(counts, declared["table_name"] == counts["view"], "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def permanent_view_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the archive and the stored views for all sessions, compact the views, and sum up what a new session reads."""
    names = catalog.declare_permanent_tables(spark, table_path(tables_dir, "raw_events"), table_path(tables_dir, "view_writes"))
    store = fresh_dir(spark, "views-compacted")
    compaction.compact_view_store(spark, _writes(spark, tables_dir), store)
    catalog.switch_view_store(spark, store)
    later = spark.newSession()
    measure = lambda name: "quantity" if name == "raw_events" else "count"
    return later.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, sum({measure(name)}) AS total FROM {name}" for name in names
    ))


def view_grain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and total per stored view, to check that the grains add up."""
    return views.view_grain_totals(_writes(spark, tables_dir))


def view_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last batch and write time per stored view and stream run."""
    return views.view_freshness(_writes(spark, tables_dir))


def replayed_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batches written more than once, and whether a rewrite changed them."""
    return views.replayed_batch_audit(_writes(spark, tables_dir))


def speed_total_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-view totals that fell between successive writes of a key."""
    return views.speed_total_regressions(_writes(spark, tables_dir))


def reconcile_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly keys where the batch recompute, counter view and speed view disagree."""
    writes = _writes(spark, tables_dir)
    batch = rollups.events_per_location_per_hour(_raw(spark, tables_dir))
    counter = views.read_view(writes, "events_per_location_per_hour")
    speed = views.read_view(writes, "events_per_location_per_hour_speed")
    return views.reconcile(batch, counter, speed)
