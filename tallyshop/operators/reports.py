"""Ordered reports: a key-ordered head of a rollup or a stored view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.operators.rollups import events_per_location_per_hour


def ordered_head(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls first, strings by code point).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of
    at most ``n`` rows per partition, so no full sort or full collect happens.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def hourly_report(raw: DataFrame, n: int = 1000) -> DataFrame:
    """Quantity per hour and location ordered by location, then time; first ``n`` rows."""
    order = ["location", "year", "month", "day", "hour"]
    return ordered_head(events_per_location_per_hour(raw), order, n).select(*order, "count")


def preview_view(view: DataFrame, keys: list[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows of a stored view in key order."""
    return ordered_head(view, keys, n)


def top_products_per_department(raw: DataFrame, n: int = 10) -> DataFrame:
    """Per stored month and department, the ``n`` products with the largest purchased quantity.

    Ties go to the smaller product id. Each task keeps its own ``n`` best products
    before they are shuffled for the final ranking.
    """
    group = ["year", "month", "department"]
    bought = raw.where((F.col("action") == "purchase") & F.col("product_id").isNotNull())
    sold = bought.groupBy(*group, "product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("purchased"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("purchased"), "product_id"))
    return sold.withColumn("rank", place).where(F.col("rank") <= n).select(*group, "rank", "product_id", "purchased")


# Counted actions and the column that each one's count goes to.
ACTION_COUNTS = {"click_product": "clicks", "wishlist": "wishlists", "save_for_later": "saves", "add_to_cart": "cart_adds", "purchase": "purchases"}


def channel_conversion(raw: DataFrame) -> DataFrame:
    """Per stored month, ad channel and device: events of each action, and purchases per product click.

    A channel is the visit's origin without its campaign parameters, which follow
    the first question mark.
    """
    channel = F.substring_index("visit_origin", "?", 1).alias("channel")
    counts = [F.count_if(F.col("action") == action).alias(name) for action, name in ACTION_COUNTS.items()]
    quantity = F.coalesce(F.sum(F.when(F.col("action") == "purchase", F.col("quantity"))), F.lit(0)).alias("purchased_quantity")
    ratio = F.try_divide(F.col("purchases").cast("double"), F.col("clicks"))
    return raw.groupBy("year", "month", channel, "device_type").agg(*counts, quantity).withColumn("purchases_per_click", ratio)
