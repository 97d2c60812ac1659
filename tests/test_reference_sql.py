"""Every job with reference SQL returns exactly what the SQL returns, on two datasets."""

import pytest

from tallyshop import jobs
from tallyshop.sql import reference_sql
from tests.compare import assert_same, duckdb_result

ORDERED = {"hourly_report", "preview_view"}
SQL = {name: text for name, text in reference_sql().items() if hasattr(jobs, name)}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, dataset):
    tables_dir = request.getfixturevalue(dataset)
    expected = duckdb_result(SQL[name], tables_dir)
    assert_same(getattr(jobs, name)(spark, tables_dir), expected, ordered=name in ORDERED)


TIME_SENSITIVE = ["events_per_location_per_hour_local", "event_time_parts", "calendar_mismatch_report",
                  "late_arrival_per_hour", "monitor_batch_counts", "counter_views_as_of", "to_hourly_facts"]
