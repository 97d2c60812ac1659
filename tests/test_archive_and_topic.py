"""Jobs over the archive and the topic together: merged views, gaps, backfill, repair, names for all sessions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyshop import jobs
from tallyshop.functions.encode import encode_events
from tallyshop.operators import serving, topic
from tallyshop.plans import archive_repair, compaction
from tallyshop.schema import RAW_COLUMNS, RAW_EVENTS, TOPIC_RECORDS, VIEW_WRITES
from tallyshop.session import fresh_dir
from tallyshop.sources import archive, catalog, viewstore
from tests import lenient_reference

CUT = (2018, 1, 2, 12)


def event(i: int, when: dt.datetime, quantity: int | None = 1, **changes) -> tuple:
    """An archive row made up for the test."""
    row = dict.fromkeys(RAW_COLUMNS, "x") | {
        "year": when.year, "month": when.month, "day": when.day, "hour": when.hour, "minutes": when.minute, "event_id": f"id{i:04}",
        "message_id": i, "timestamp": when, "location": "CA", "product_id": 7, "quantity": quantity, "transaction_id": i * 10,
    }
    return tuple((row | changes)[c] for c in RAW_COLUMNS)


def records_of(spark, raw):
    """Topic records that hold the given archive rows."""
    return encode_events(raw).select(
        F.lit("shop").alias("topic"), F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("arrival_ts"), F.lit(None).cast("string").alias("message_key"), "value",
    ).checkpoint()


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# ------------------------------------------------------------ merged views


def test_a_day_across_the_cut_has_one_total(spark):
    day = [dt.datetime(2018, 1, 2, hour, 30) for hour in range(24)]
    raw = spark.createDataFrame([event(i, when, 1) for i, when in enumerate(day)], RAW_EVENTS)
    live = spark.createDataFrame([event(i, when, 100) for i, when in enumerate(day)], RAW_EVENTS)
    facts = topic.distinct_records(topic.hourly_facts(records_of(spark, live)))
    got = {(r.view, r.hour): r["count"] for r in serving.merged_views(raw, facts, CUT).collect()}
    assert got["events_per_day", None] == got["events_per_location", None] == 12 + 1200
    assert [got["events_per_hour", hour] for hour in range(24)] == [1] * 12 + [100] * 12


def test_merged_views_read_only_archive_folders_before_the_cut(spark):
    root = fresh_dir(spark, "merged")
    hours = [dt.datetime(2018, 1, 2, hour) for hour in range(24)]
    archive.write_raw_events(spark.createDataFrame([event(i, when) for i, when in enumerate(hours)], RAW_EVENTS), root)
    facts = spark.createDataFrame([], "year int, month int, day int, hour int, location string, count long")
    merged = serving.merged_views(archive.scan_raw_events(spark, root), facts, CUT)
    assert merged.where("view = 'events_per_hour'").count() == 12
    scan = archive.scan_raw_events(spark, root).where(archive.before_hour(CUT))
    scan.collect()
    plan = scan._jdf.queryExecution().executedPlan()
    assert plan.collectLeaves().head().metrics().apply("numFiles").value() == 12
    assert "PartitionFilters: [isnotnull(year" in merged._jdf.queryExecution().executedPlan().toString()


# ------------------------------------------------------------ what the archive missed


def accepted(spark, tables_dir) -> list[tuple]:
    """(record key, decoded fields) of the records that the archive accepts, decoded in plain Python."""
    found = {}
    for row in spark.read.parquet(f"{tables_dir}/week_messages.parquet").collect():
        fields = lenient_reference.decode(row.value)
        if fields is not lenient_reference.MALFORMED and fields["location"] is not None and -(2**31) <= fields["productId"] < 2**31:
            found[row.topic, row.kafka_partition, row.kafka_offset] = fields
    return list(found.items())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_hourly_gap_matches_plain_python(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    sides = Counter(), Counter(), Counter(), Counter()
    for _, fields in accepted(spark, tables_dir):
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=fields["timestamp"])
        hour = (when.year, when.month, when.day, when.hour)
        sides[0][hour] += 1
        sides[1][hour] += fields["quantity"]
    for row in spark.read.parquet(f"{tables_dir}/week_archive.parquet").collect():
        hour = (row.year, row.month, row.day, row.hour)
        sides[2][hour] += 1
        sides[3][hour] += row.quantity or 0
    wanted = {(*hour, *(side[hour] for side in sides), sides[1][hour] - sides[3][hour]) for hour in {*sides[0], *sides[2]}}
    assert {tuple(row) for row in jobs.topic_archive_hourly_gap(spark, tables_dir).collect()} == wanted


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_backfill_adds_exactly_what_is_missing(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    before = archive.scan_raw_events(spark, f"{tables_dir}/week_archive.parquet")
    after = jobs.backfill_archive_from_topic(spark, tables_dir).checkpoint()
    assert before.exceptAll(after).count() == 0
    added = after.exceptAll(before)
    held = {(r.message_id, r.timestamp, r.transaction_id) for r in before.collect()}
    ids = lambda f: (f["messageId"], dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=f["timestamp"]), f["transactionId"])
    wanted = Counter((*ids(f), f["os"], f["location"], f["quantity"]) for _, f in accepted(spark, tables_dir) if ids(f) not in held)
    assert Counter((r.message_id, r.timestamp, r.transaction_id, r.os, r.location, r.quantity) for r in added.collect()) == wanted
    assert added.select("event_id").distinct().count() == added.count() == wanted.total()


def test_a_second_backfill_adds_nothing(spark):
    root, start = fresh_dir(spark, "backfill"), dt.datetime(2018, 1, 1)
    raw = spark.createDataFrame([event(i, start + dt.timedelta(minutes=20 * i)) for i in range(12)], RAW_EVENTS)
    archive.write_raw_events(raw.where("message_id % 3 > 0"), root)
    # A time far beyond Spark's range has no timestamp, so no three ids can match it.
    records = records_of(spark, raw)
    lost = records.limit(1).withColumns({"kafka_offset": F.lit(10**6), "value": F.regexp_replace("value", '"timestamp":[0-9]+', '"timestamp":9000000000000000000')})
    records = records.unionByName(lost).unionByName(records)
    assert archive_repair.backfill_archive(spark, root, records) == 5
    assert archive_repair.backfill_archive(spark, root, records) == 0
    assert archive.scan_raw_events(spark, root).count() == 13


# ------------------------------------------------------------ repair


def test_repairing_again_changes_nothing(spark, odd):
    codes = jobs.load_locations(spark, odd)
    once = archive_repair.repaired(archive.scan_raw_events(spark, f"{odd}/raw_events.parquet"), codes).checkpoint()
    assert same(once, archive_repair.repaired(once, codes))


def test_repair_follows_the_order_of_its_steps(spark):
    when = dt.datetime(2018, 1, 1, 5)
    rows = [
        event(2, when, message_id=1, transaction_id=1, location=" ca\r", os="null"), event(1, when, message_id=1, transaction_id=1, os=None, hour=21, day=31, month=12, year=2017),
        event(3, when, location="null"), event(4, when, location="Cal"), event(5, when, timestamp=None, hour=9),
    ]
    codes = spark.createDataFrame([("CA",), ("",), (None,)], "location string")
    got = {r.event_id: (r.day, r.hour, r.location, r.os) for r in archive_repair.repaired(spark.createDataFrame(rows, RAW_EVENTS), codes).collect()}
    assert got == {"id0001": (1, 5, "CA", None), "id0003": (1, 5, None, "x"), "id0004": (1, 5, "Cal", "x"), "id0005": (1, 9, "CA", "x")}


# ------------------------------------------------------------ running totals and rankings


def test_running_totals_keep_records_without_calendar_parts_and_decode_once(spark):
    raw = spark.createDataFrame([event(i, dt.datetime(2018, 1, 1), i) for i in (1, 2, 3)], RAW_EVENTS)
    records = records_of(spark, raw)
    far = records.withColumns({"kafka_partition": F.lit(1), "value": F.regexp_replace("value", '"timestamp":[0-9]+', '"timestamp":9000000000000000000')})
    root = fresh_dir(spark, "totals")
    records.unionByName(far).select(*TOPIC_RECORDS.names).write.parquet(f"{root}/event_messages.parquet")
    totals = jobs.running_totals(spark, root)
    assert Counter((r.year, r["count"]) for r in totals.collect()) == Counter([(2018, 1), (2018, 3), (2018, 6), (None, 1), (None, 3), (None, 6)])
    assert "from_json" not in totals._jdf.queryExecution().executedPlan().toString()


def test_products_are_cut_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in jobs.top_products_per_department(spark, sf001)._jdf.queryExecution().executedPlan().toString()


# ------------------------------------------------------------ names for all sessions


def test_new_sessions_read_the_views_before_and_after_compaction(spark, sf001):
    writes = spark.read.parquet(f"{sf001}/view_writes.parquet")
    names = catalog.declare_permanent_tables(spark, f"{sf001}/raw_events.parquet", f"{sf001}/view_writes.parquet")
    read = lambda: {name: spark.newSession().table(name).count() for name in names}
    before = read()
    assert len(before) == 19 and min(before.values()) > 0
    compaction.compact_view_store(spark, writes, store := fresh_dir(spark, "compacted"))
    catalog.switch_view_store(spark, store)
    assert store in spark.newSession().table("events_per_year").inputFiles()[0]
    assert read() == before
    viewstore.write_log(spark.createDataFrame([], VIEW_WRITES), empty := fresh_dir(spark, "empty"))
    spark.createDataFrame([], VIEW_WRITES).write.mode("append").parquet(empty)
    catalog.switch_view_store(spark, empty)
    assert {count for name, count in read().items() if name != "raw_events"} == {0}
