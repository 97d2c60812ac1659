"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshop.session import fresh_dir, remove_dir


BROADCAST_LINKS = 500_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the like, such that no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def set_aside(df: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns of these names renamed, and the names to give back to them."""
    moved = {c: free_name(df, f"own_{c}") for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(moved), {new: old for old, new in moved.items()}


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files, broadcasts and plans of DataFrames that are out of use.

    It does so only after the driver has collected garbage, and a driver with
    memory to spare may not do that for hours while the executors' disks fill up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """(id, class_id) of every id in the links (a, b): the smallest id that it is connected to.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour on to its larger ones, then to its smaller ones. Paths halve in
    each round. Each round is stored below ``folder``, by default a new one in the
    shared folder, and replaces the one before.
    """
    spark = links.sparkSession
    folder = folder or fresh_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, f"{folder}/0")
    state = None
    for number in count(1):
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            break
        state = now
        # At most two ids a link: few enough of them go to every task instead of through two shuffles.
        side = F.broadcast if now[0] <= BROADCAST_LINKS else lambda df: df
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(side(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(side(least), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(least.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/{number}")
        remove_dir(spark, f"{folder}/{number - 1}")
    low = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(low.select("b", "b"))


def successors(rows: DataFrame, key: str, ranges: int = 256) -> DataFrame:
    """``rows``, whose keys are distinct, with ``next_id``: the next larger key, or for the largest key the smallest.

    Keys are cut into ranges of about equal size, so that no task sorts them all;
    the last key of a range is followed by the first of the next range.
    """
    bounds = rows.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)])).first()[0] or []
    place = F.size(F.filter(F.lit(np.array(sorted(set(bounds)), dtype=np.int64)), lambda bound: bound < F.col(key))) if bounds else F.lit(0)
    ranged = rows.withColumn("range", place)
    firsts = {row.range: row.low for row in ranged.groupBy("range").agg(F.min(key).alias("low")).collect()}
    order = sorted(firsts)
    after = {r: firsts[order[(i + 1) % len(order)]] for i, r in enumerate(order)}
    follow = F.create_map(*(F.lit(x) for pair in after.items() for x in pair))[F.col("range")] if after else F.lit(None).cast("long")
    own = F.lead(key).over(Window.partitionBy("range").orderBy(key))
    return ranged.withColumn("next_id", F.coalesce(own, follow)).drop("range")
