"""Physical plans: pruning and pushdown reach the scan, one scan for nine grains, no Python in batch jobs."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from tallyshop import jobs
from tallyshop.session import fresh_dir
from tallyshop.sources import archive

# Jobs that run streams or write output execute while being built; their plans are checked elsewhere.
STREAMING_OR_WRITING = {
    "ingest_raw_archive", "counter_rollup_stream", "stateful_rollup_stream", "stateful_hourly_totals",
    "speed_view_update_log", "stream_running_totals", "monitor_batch_counts", "stream_word_count", "stream_preview",
    "rebuild_hourly_batch_view", "rebuild_batch_views", "rebuild_all_grain_views", "refresh_hourly_view_range",
    "compact_archive_partitions", "republish_archive_events", "add_to_counter_view", "upsert_speed_view",
    "compact_views", "repair_raw_archive", "backfill_archive_from_topic", "permanent_view_tables",
}
BATCH_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in STREAMING_OR_WRITING
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_evaluate_no_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hour_range_prunes_partition_folders(spark, sf001):
    root = fresh_dir(spark, "plan-archive")
    raw = archive.scan_raw_events(spark, f"{sf001}/raw_events.parquet").filter(
        (F.col("year") == 2017) & (F.col("month") == 12) & (F.col("day") >= 30))
    archive.write_raw_events(raw, root)
    scan = archive.scan_hour_range(spark, root, (2017, 12, 31, 20), (2018, 1, 1, 4))
    plan = _plan(scan)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert len(scan.collect()) == raw.filter("day = 31 and hour >= 20").count()
    leaf = scan._jdf.queryExecution().executedPlan().collectLeaves().head()
    files_read = leaf.metrics().apply("numFiles").value()
    # Exactly the files in the folders of hours 20 to 23 on the 31st are read.
    in_range = total = 0
    for folder, _, names in os.walk(root):
        parquet = [n for n in names if n.endswith(".parquet")]
        total += len(parquet)
        if "day=31" in folder and folder.rsplit("hour=", 1)[-1] in ("20", "21", "22", "23"):
            in_range += len(parquet)
    assert files_read == in_range and in_range < total


def test_range_filter_reaches_the_parquet_reader(spark, sf001):
    plan = _plan(jobs.scan_raw_archive(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2017)" in plan


def test_all_grains_scan_the_archive_once(spark, sf001):
    plan = _plan(jobs.all_grains(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<year:int,month:int,day:int,hour:int,location:string,quantity:int>" in plan


def test_every_grain_sums_to_the_archive_total(spark, sf001):
    grains = jobs.all_grains(spark, sf001).groupBy("gid").agg(F.sum("count").alias("total")).collect()
    total = spark.read.parquet(f"{sf001}/raw_events.parquet").agg(F.sum("quantity")).first()[0]
    assert len(grains) == 9 and {r.total for r in grains} == {total}
