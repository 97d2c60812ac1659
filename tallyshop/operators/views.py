"""Read rules and audits for stored views kept as per-batch writes.

A stored view is a log of writes ``[view, run_id, batch_id, year, month, day,
hour, location, count, written_at]``: one row per key per batch write.

* Counter views hold increments. Identical rows count once; within one
  (view, run_id, batch_id) only the latest ``written_at`` stands, because a
  rewrite of a batch replaces it; a key's value is the sum over standing rows.
* Speed views hold running totals. A key's value is the count of its latest
  write, ties going to the larger ``batch_id``, then the larger ``count``.

Keys are (year, month, day, hour, location) tuples with nulls matching nulls,
which is how ``groupBy`` already treats them. All rules are aggregations with
map-side partial results, so a key written by every batch stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.schema import COUNTER_VIEWS, SPEED_SUFFIX, SPEED_VIEWS, VIEW_KEYS

WRITE = ["view", "run_id", "batch_id"]


def is_speed(view_col: str = "view"):
    return F.col(view_col).endswith(SPEED_SUFFIX)


def counter_writes(writes: DataFrame) -> DataFrame:
    return writes.filter(F.col("view").isin(COUNTER_VIEWS))


def speed_writes(writes: DataFrame) -> DataFrame:
    return writes.filter(F.col("view").isin(SPEED_VIEWS))


def as_of(writes: DataFrame, moment) -> DataFrame:
    """Writes made at or before ``moment`` (a timestamp literal or column)."""
    return writes.filter(F.col("written_at") <= F.lit(moment).cast("timestamp"))


def standing_counter_rows(writes: DataFrame) -> DataFrame:
    """Distinct rows of the latest write of every (view, run_id, batch_id).

    The latest ``written_at`` per batch is a tiny aggregate (one row per batch);
    joining on it with ``written_at`` as a join key keeps the plan an equi-join
    that adaptive execution can broadcast or split when a batch is skewed.
    """
    latest = writes.groupBy(*WRITE).agg(F.max("written_at").alias("written_at"))
    return writes.join(latest, on=[*WRITE, "written_at"], how="left_semi").distinct()


def read_counter_views(writes: DataFrame) -> DataFrame:
    """Current value of every key of the counter views in ``writes``: ``[view, keys..., count]``."""
    return standing_counter_rows(writes).groupBy("view", *VIEW_KEYS).agg(F.sum("count").alias("count"))


def read_speed_views(writes: DataFrame) -> DataFrame:
    """Current value of every key of the speed views in ``writes``: ``[view, keys..., count]``."""
    winner = F.max_by(F.col("count"), F.struct("written_at", "batch_id", "count"))
    return writes.groupBy("view", *VIEW_KEYS).agg(winner.alias("count"))


def read_views(writes: DataFrame) -> DataFrame:
    """Both kinds of view, each read with its own rule."""
    return read_counter_views(counter_writes(writes)).unionByName(read_speed_views(speed_writes(writes)))


def read_view(writes: DataFrame, view: str) -> DataFrame:
    """One view's keys and values, read with the rule its name calls for."""
    mine = writes.filter(F.col("view") == F.lit(view))
    reader = read_speed_views if view.endswith(SPEED_SUFFIX) else read_counter_views
    return reader(mine).select(*VIEW_KEYS, "count")


def view_grain_totals(writes: DataFrame) -> DataFrame:
    """Per view present in ``writes``: number of keys and the sum of their values."""
    counters = read_counter_views(writes.filter(~is_speed()))
    speeds = read_speed_views(writes.filter(is_speed()))
    return counters.unionByName(speeds).groupBy("view").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("count").alias("total")
    )


def view_freshness(writes: DataFrame) -> DataFrame:
    """Per (view, run_id): last batch, last write time, batches and distinct writes.

    Distinct writes, then batches, then runs: three small hash aggregations
    with map-side combining, instead of two distinct counts that Spark would
    evaluate by duplicating every row.
    """
    distinct_writes = writes.select(*WRITE, "written_at").distinct()
    per_batch = distinct_writes.groupBy(*WRITE).agg(
        F.count(F.lit(1)).alias("_writes"), F.max("written_at").alias("_last")
    )
    return per_batch.groupBy("view", "run_id").agg(
        F.max("batch_id").alias("last_batch_id"),
        F.max("_last").alias("last_written_at"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("_writes").alias("writes"),
    )


def replayed_batch_audit(writes: DataFrame) -> DataFrame:
    """Batches written more than once, and whether a rewrite changed their rows.

    Exact set comparison without pairing writes: the writes of a batch are all
    equal iff every distinct (key, count) row of the batch occurs in each of
    them. So count, per distinct row, the writes that hold it, and compare with
    the batch's number of writes.
    """
    rows = writes.select(*WRITE, "written_at", *VIEW_KEYS, "count").distinct()
    per_batch = writes.select(*WRITE, "written_at").distinct().groupBy(*WRITE).agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    ).filter(F.col("writes") >= 2)
    presence = rows.groupBy(*WRITE, *VIEW_KEYS, "count").agg(F.count(F.lit(1)).alias("_held_by"))
    partial = presence.groupBy(*WRITE).agg(F.min("_held_by").alias("_min_held"))
    return per_batch.join(partial, on=WRITE, how="left").select(
        *WRITE,
        "writes",
        "first_written_at",
        "last_written_at",
        (F.col("_min_held") < F.col("writes")).alias("changed"),
    )


def speed_total_regressions(writes: DataFrame) -> DataFrame:
    """Speed-view rows whose count fell below that of the key's previous row.

    Rows of a key are ordered by written_at, then batch_id, then count. A key
    written by every batch (a yearly total, say) has one row per batch, so its
    history is cut into days of ``written_at``: a window inside each (key, day)
    finds the previous row there, and the first row of a day compares with the
    last row of the key's latest earlier day, taken from a small table of
    one row per key and day.
    """
    order = ["written_at", "batch_id", "count"]
    key = ["view", *VIEW_KEYS]
    rows = speed_writes(writes).distinct().withColumn("_day", F.unix_date(F.to_date(F.col("written_at"))))
    last_of_day = rows.groupBy(*key, "_day").agg(F.max_by("count", F.struct(*order)).alias("_last"))
    carried = last_of_day.withColumn(
        "_carried", F.lag("_last").over(Window.partitionBy(*key).orderBy("_day"))
    ).drop("_last")
    in_day = rows.withColumn("_previous", F.lag("count").over(Window.partitionBy(*key, "_day").orderBy(*order)))
    joined = in_day.join(
        carried,
        on=[in_day[k].eqNullSafe(carried[k]) for k in key] + [in_day["_day"] == carried["_day"]],
        how="left",
    ).select(in_day["*"], carried["_carried"])
    return (
        joined.withColumn("previous_count", F.coalesce(F.col("_previous"), F.col("_carried")))
        .filter(F.col("count") < F.col("previous_count"))
        .select("view", *VIEW_KEYS, "written_at", "run_id", "batch_id", "previous_count", "count")
    )


def reconcile(batch: DataFrame, counter: DataFrame, speed: DataFrame, keys=VIEW_KEYS) -> DataFrame:
    """Keys where the three sources disagree (null differs from any number).

    Each source holds at most one row per key, so a union of the three and one
    grouping aligns them without a join, and null keys match naturally.
    """
    def tag(df: DataFrame, name: str) -> DataFrame:
        cols = {n: (F.col("count") if n == name else F.lit(None).cast("long")) for n in ("batch_count", "counter_count", "speed_count")}
        return df.select(*keys, *[c.alias(n) for n, c in cols.items()])

    aligned = tag(batch, "batch_count").unionByName(tag(counter, "counter_count")).unionByName(tag(speed, "speed_count"))
    merged = aligned.groupBy(*keys).agg(
        F.max("batch_count").alias("batch_count"),
        F.max("counter_count").alias("counter_count"),
        F.max("speed_count").alias("speed_count"),
    )
    agree = F.col("batch_count").eqNullSafe(F.col("counter_count")) & F.col("counter_count").eqNullSafe(F.col("speed_count"))
    return merged.filter(~agree)
