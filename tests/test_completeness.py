"""Nothing is lost or counted twice: late records, rewritten batches, emptied months, values with trailing text."""

import pytest
from pyspark.sql import functions as F

from tallyshop.functions.decode import single_object
from tallyshop.operators import views
from tallyshop.plans import batch_views, compaction
from tallyshop.session import fresh_dir
from tallyshop.sources.archive import scan_raw_events
from tallyshop.sources.tables import read_table, table_path

ONCE = {"availableNow": True}


def test_a_batch_rewritten_after_compaction_replaces_its_first_write(spark, sf001):
    writes = views.counter_writes(read_table(spark, sf001, "view_writes"))
    times = writes.groupBy("view", "run_id", "batch_id").agg(F.min("written_at").alias("first"), F.max("written_at").alias("last"))
    cut = times.where("first < last").orderBy("first").first().first
    snapshot = compaction.compact_view_store(spark, writes.where(F.col("written_at") <= cut), fresh_dir(spark, "cut"))
    both = views.read_counter_views(snapshot.unionByName(writes.where(F.col("written_at") > cut).select(*snapshot.columns)))
    full = views.read_counter_views(writes)
    assert both.exceptAll(full).count() == 0 and full.exceptAll(both).count() == 0


def test_refresh_clears_a_month_whose_events_are_gone(spark, sf001):
    root = fresh_dir(spark, "emptied")
    batch_views.rebuild_hourly_batch_view(spark, table_path(sf001, "raw_events"), f"{root}/view")
    before = batch_views.read_hourly_view(spark, f"{root}/view").where("month <> 8").count()
    scan_raw_events(spark, table_path(sf001, "raw_events")).where("month <> 8").write.parquet(f"{root}/archive")
    left = batch_views.refresh_hourly_view_range(spark, f"{root}/archive", f"{root}/view", (2017, 8, 1, 0), (2017, 9, 1, 0))
    assert left.count() == 0
    assert batch_views.read_hourly_view(spark, f"{root}/view").count() == before


@pytest.mark.parametrize(
    ("value", "alone"),
    [
        ('{"a":1}', True), (' {"a":{"b":[{}]}} ', True), ("{'a':'}{'}", True), ('{"a":"},{"}', True),
        ('{"a":1},{"a":2}', False), ('{"a":1}}', False), ('{"a":1},}', False), ('{"a":1}]}', False), ('{"a":1} {"a":2}', False),
    ],
)
def test_exactly_one_object(spark, value, alone):
    assert spark.range(1).select(single_object(F.lit(value))).first()[0] is alone
