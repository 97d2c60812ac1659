"""Jobs whose result SQL cannot state alone: stores, refreshes, compaction, catalog, ingest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyshop import jobs
from tallyshop.operators import topic, views
from tallyshop.plans import batch_views, compaction
from tallyshop.schema import VIEW_KEYS, VIEW_WRITES
from tallyshop.session import fresh_dir
from tallyshop.sources import catalog, viewstore
from tests import lenient_reference as ref


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_ingest_archives_what_the_lenient_rules_accept(spark, odd):
    archived = jobs.ingest_raw_archive(spark, odd)
    records = spark.read.parquet(f"{odd}/event_messages.parquet").dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"]).collect()
    expected = []
    for m in records:
        if ref.reject_reason(m.value) is None:
            d = ref.decode(m.value)
            expected.append((d["messageId"], d["timestamp"], d["location"], d["quantity"], d["productId"], d["os"]))
    got = archived.select("message_id", F.unix_millis("timestamp"), "location", "quantity", "product_id", "os").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert archived.select("event_id").distinct().count() == archived.count()
    mismatched = archived.filter(
        (F.col("year") != F.year("timestamp")) | (F.col("hour") != F.hour("timestamp")) | (F.col("minutes") != F.minute("timestamp"))
    )
    assert mismatched.count() == 0


def test_refresh_replaces_only_the_range(spark, sf001):
    root = fresh_dir(spark, "refresh-test")
    archive_path = f"{sf001}/raw_events.parquet"
    before = batch_views.rebuild_hourly_batch_view(spark, archive_path, f"{root}/view")
    # Make the stored range stale so the refresh has something to replace.
    in_range = F.struct("year", "month", "day", "hour").between(F.struct(F.lit(2017), F.lit(12), F.lit(31), F.lit(0)),
                                                               F.struct(F.lit(2018), F.lit(1), F.lit(1), F.lit(23)))
    stale = before.withColumn("count", F.when(in_range, F.lit(-1)).otherwise(F.col("count")))
    stale_path = f"{root}/stale"
    stale.write.mode("overwrite").partitionBy("year", "month").parquet(stale_path)
    refreshed = batch_views.refresh_hourly_view_range(spark, archive_path, stale_path, (2017, 12, 31, 0), (2018, 1, 2, 0),
                                                      f"{root}/staging")
    after = batch_views.read_hourly_view(spark, stale_path)
    assert _rows(after) == _rows(before)
    assert refreshed.count() == before.filter(in_range).count()


def test_compacted_views_read_the_same_and_take_later_writes(spark, sf001):
    writes = spark.read.parquet(f"{sf001}/view_writes.parquet")
    cut = writes.agg(F.percentile_approx("written_at", 0.7)).first()[0]
    early, late = writes.filter(F.col("written_at") <= cut), writes.filter(F.col("written_at") > cut)
    snapshot = compaction.compact_view_store(spark, early, fresh_dir(spark, "compact-test"))
    assert _rows(views.read_views(snapshot)) == _rows(views.read_views(early))
    assert _rows(views.read_views(snapshot.unionByName(late))) == _rows(views.read_views(writes))


def test_registering_twice_changes_nothing(spark, sf001):
    first = _rows(jobs.register_view_tables(spark, sf001))
    second = _rows(jobs.register_view_tables(spark, sf001))
    assert first == second and len(first) == 19
    n = spark.sql("SELECT count(*) AS n FROM events_per_location_per_hour_speed").first().n
    assert dict(first)["events_per_location_per_hour_speed"] == n


def test_publish_view_switches_readers_in_one_step(spark):
    root = fresh_dir(spark, "publish-test")
    spark.createDataFrame([(1, 2017)], "x INT, year INT").write.partitionBy("year").parquet(f"{root}/v1")
    spark.createDataFrame([(2, 2018), (3, 2018)], "x INT, year INT").write.partitionBy("year").parquet(f"{root}/v2")
    name = "publish_test_" + root.rsplit("-", 1)[-1]
    catalog.publish_view(spark, name, spark.read.parquet(f"{root}/v1"))
    assert [r.x for r in spark.table(name).collect()] == [1]
    catalog.publish_view(spark, name, spark.read.parquet(f"{root}/v2"))
    assert sorted(r.x for r in spark.sql(f"SELECT x FROM {name}").collect()) == [2, 3]


@pytest.mark.parametrize("bucket_seconds", [1, 60, 86400])
def test_running_totals_do_not_depend_on_bucket_size(spark, sf001, bucket_seconds):
    facts = topic.distinct_records(topic.hourly_facts(
        spark.read.parquet(f"{sf001}/event_messages.parquet"),
        keep=("topic", "kafka_partition", "kafka_offset", "arrival_ts")))
    from pyspark.sql import Window

    w = Window.partitionBy(*topic.HOURLY_KEYS).orderBy(*topic.ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    plain = facts.withColumn("count", F.sum("count").over(w))
    bucketed = topic.running_totals(facts, bucket_seconds=bucket_seconds)
    cols = ["kafka_partition", "kafka_offset", "count"]
    assert _rows(bucketed, cols) == _rows(plain, cols)


def test_view_store_replay_supersedes_first_write(spark):
    root = fresh_dir(spark, "store-test")
    rows = spark.createDataFrame([("events_per_year", 2017, None, None, None, None, 5)],
                                 "view STRING, year INT, month INT, day INT, hour INT, location STRING, count BIGINT")
    viewstore.write_batch(rows, root, "run", 0, written_at=dt.datetime(2018, 1, 1))
    viewstore.write_batch(rows.withColumn("count", F.lit(7).cast("long")), root, "run", 1, written_at=dt.datetime(2018, 1, 2))
    viewstore.write_batch(rows.withColumn("count", F.lit(6).cast("long")), root, "run", 0, written_at=dt.datetime(2018, 1, 3))
    got = views.read_counter_views(viewstore.read_log(spark, root)).first()["count"]
    assert got == 13
    assert viewstore.read_log(spark, root).schema == VIEW_WRITES
    assert VIEW_KEYS == ["year", "month", "day", "hour", "location"]


def test_regression_across_midnight_is_found(spark):
    from tallyshop.operators.views import speed_total_regressions

    # Made-up writes of one key: the total falls right after midnight, and on a later day.
    rows = [
        ("events_per_year_speed", "r", 0, 2017, None, None, None, None, 10, dt.datetime(2018, 1, 1, 23, 59)),
        ("events_per_year_speed", "r", 1, 2017, None, None, None, None, 5, dt.datetime(2018, 1, 2, 0, 1)),
        ("events_per_year_speed", "r", 2, 2017, None, None, None, None, 8, dt.datetime(2018, 1, 2, 0, 2)),
        ("events_per_year_speed", "r2", 0, 2017, None, None, None, None, 3, dt.datetime(2018, 1, 5, 0, 0)),
    ]
    got = speed_total_regressions(spark.createDataFrame(rows, VIEW_WRITES)).collect()
    assert sorted((r.batch_id, r.previous_count, r["count"]) for r in got) == [(0, 8, 3), (1, 10, 5)]


def test_scan_view_reads_one_view_folder(spark, sf001):
    root = fresh_dir(spark, "scan-view")
    writes = spark.read.parquet(f"{sf001}/view_writes.parquet")
    viewstore.write_log(writes, root)
    got = viewstore.scan_view(spark, root, "events_per_location_per_hour_speed")
    assert _rows(got) == _rows(views.read_view(writes, "events_per_location_per_hour_speed"))
    assert "PartitionFilters: [isnotnull(view" in got._jdf.queryExecution().executedPlan().toString()


def test_redelivery_groups_tell_nulls_in_different_columns_apart(spark):
    from tallyshop.operators.archive_checks import redelivered_events_report
    from tallyshop.schema import RAW_EVENTS

    # Made-up archive rows: two true copies, and two rows that differ only in which column is null.
    ts = dt.datetime(2018, 1, 1, 0, 0)
    base = [2018, 1, 1, 0, 0, None, 1, ts, "app_ad", None, None, "CA", "TV", 1, 2, "purchase", 5, "paypal", "pickup"]

    def row(event_id, device, os_):
        r = list(base)
        r[5], r[9], r[10] = event_id, device, os_
        return tuple(r)

    rows = [row("b", "pc", "linux"), row("a", "pc", "linux"), row("c", None, "x"), row("d", "x", None)]
    got = redelivered_events_report(spark.createDataFrame(rows, RAW_EVENTS)).collect()
    assert [(r.first_event_id, r.copies) for r in got] == [("a", 2)]


def test_compaction_jobs_switch_their_names(spark, sf001):
    first = jobs.compact_views(spark, sf001)
    files1 = set(spark.table(jobs.VIEW_STORE_TABLE).inputFiles())
    second = jobs.compact_views(spark, sf001)
    files2 = set(spark.table(jobs.VIEW_STORE_TABLE).inputFiles())
    assert files1 and files2 and not files1 & files2
    assert _rows(first) == _rows(second)


def test_counter_stream_stateful_stream_and_batch_agree(spark, sf001):
    from tallyshop.operators.rollups import all_grains, with_view_names

    counter = jobs.counter_rollup_stream(spark, sf001)
    speed = jobs.stateful_rollup_stream(spark, sf001).withColumn("view", F.regexp_replace("view", "_speed$", ""))
    facts = jobs.to_hourly_facts(spark, sf001)
    batch = with_view_names(all_grains(facts, measure="count")).select("view", *VIEW_KEYS, "count")
    assert _rows(counter) == _rows(speed) == _rows(batch)


def test_compaction_leaves_one_file_per_quiet_hour_and_splits_big_hours(spark, sf001):
    import collections

    root = fresh_dir(spark, "compact-files")
    archive_path = f"{sf001}/raw_events.parquet"
    compacted = compaction.compact_archive(spark, archive_path, f"{root}/one", rows_per_file=1_000_000)
    per_hour = collections.Counter(f.rsplit("/", 1)[0] for f in compacted.inputFiles())
    assert set(per_hour.values()) == {1}
    # With a tiny file size the busiest hours are split over several files, each holding at most that many rows.
    small = compaction.compact_archive(spark, archive_path, f"{root}/small", rows_per_file=3)
    sizes = small.groupBy(F.input_file_name().alias("f")).count().collect()
    assert max(r["count"] for r in sizes) <= 3
    assert small.count() == spark.read.parquet(archive_path).count()
