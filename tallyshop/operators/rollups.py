"""Quantity rollups at the nine time/location grains.

The column named ``count`` is a sum of ``quantity``, not a row count. Every
rollup is a hash aggregation with a map-side partial sum, so a hot location
is combined inside each scan task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.schema import GRAIN_BY_VIEW, GRAINS, VIEW_KEYS, Grain


def quantity_total(measure: str = "quantity") -> "F.Column":
    return F.sum(F.col(measure).cast("long")).alias("count")


def rollup(facts: DataFrame, grain: Grain | str, measure: str = "quantity") -> DataFrame:
    """Sum of ``measure`` per key of one grain; keys without rows have no row."""
    g = GRAIN_BY_VIEW[grain] if isinstance(grain, str) else grain
    return facts.groupBy(*g.keys).agg(quantity_total(measure))


def events_per_location_per_hour(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_location_per_hour", measure)


def events_per_location_per_day(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_location_per_day", measure)


def events_per_location_per_month(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_location_per_month", measure)


def events_per_location_per_year(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_location_per_year", measure)


def events_per_location(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_location", measure)


def events_per_year(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_year", measure)


def events_per_month(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_month", measure)


def events_per_day(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_day", measure)


def events_per_hour(facts: DataFrame, measure: str = "quantity") -> DataFrame:
    return rollup(facts, "events_per_hour", measure)


def grouping_sets(hourly: DataFrame, grains=GRAINS, measure: str = "count") -> DataFrame:
    """All requested grains of an hourly table in one aggregation, tagged by ``gid``.

    ``gid`` is Spark's ``grouping_id()`` over (year, month, day, hour, location):
    bit 1 means the column is rolled up and null. There is no grand total.
    """
    sets = [list(g.keys) for g in grains]
    return (
        hourly.groupingSets(sets, *VIEW_KEYS)
        .agg(F.grouping_id().cast("int").alias("gid"), F.sum(F.col(measure).cast("long")).alias("count"))
        .select("gid", *VIEW_KEYS, "count")
    )


def all_grains(facts: DataFrame, measure: str = "quantity", pre_aggregate: bool = True) -> DataFrame:
    """The nine grains from one input, ``[gid, year, month, day, hour, location, count]``.

    With ``pre_aggregate`` the input is first summed to the hourly grain, so the
    nine-way ``Expand`` runs over hourly totals rather than over every event:
    one scan, two small exchanges. Streaming inputs must pass ``False``, since
    Spark allows only one streaming aggregation per query.

    Summing the hourly totals keeps null semantics: a key whose quantities are
    all null stays null, because ``sum`` ignores nulls and yields null only when
    every input is null.
    """
    if pre_aggregate:
        hourly = facts.groupBy(*VIEW_KEYS).agg(F.sum(F.col(measure).cast("long")).alias("count"))
        return grouping_sets(hourly, measure="count")
    return grouping_sets(facts, measure=measure)


def with_view_names(tagged: DataFrame, suffix: str = "") -> DataFrame:
    """Replace ``gid`` by the view name of each of the nine grains."""
    mapping = F.create_map(*[x for g in GRAINS for x in (F.lit(g.gid), F.lit(g.view + suffix))])
    return tagged.withColumn("view", mapping[F.col("gid")]).drop("gid")


def quantity_per_year(raw: DataFrame) -> DataFrame:
    """Total quantity per stored archive year: ``[year, quantity]``."""
    return raw.groupBy("year").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
