"""One answer from the archive's batch totals and the topic's live ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyshop.operators.rollups import all_grains, quantity_total, with_view_names
from tallyshop.schema import ARCHIVE_PARTITION, VIEW_KEYS
from tallyshop.sources.archive import before_hour, tuple_at_least


def merged_views(raw: DataFrame, facts: DataFrame, cut: tuple[int, int, int, int]) -> DataFrame:
    """All nine views: archive rows of stored hours before ``cut`` plus topic facts from that hour on.

    Each event hour is taken from one side only, so nothing counts twice, and a
    day, month or year across the cut has one total. ``facts`` are distinct hourly
    facts; those whose time has no calendar parts belong to no hour and are left
    out. Only archive folders before the cut are read, and both sides are summed
    by hour before the nine grains are formed.
    """
    cut = tuple(cut)
    batch = raw.where(before_hour(cut)).groupBy(*VIEW_KEYS).agg(quantity_total())
    live = facts.where(tuple_at_least(ARCHIVE_PARTITION, cut)).groupBy(*VIEW_KEYS).agg(quantity_total("count"))
    return with_view_names(all_grains(batch.unionByName(live), measure="count")).select("view", *VIEW_KEYS, "count")
