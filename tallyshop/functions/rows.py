"""Keeping the rows that pass a test computed in the same projection as their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_where(df: DataFrame, columns: list[Column], keep_if: Column) -> DataFrame:
    """``df.select(*columns)`` restricted to rows where ``keep_if`` holds.

    A plain ``filter`` on a decoded field is pushed by the optimizer below the
    projection that computes it, and generated filter code does not share
    common subexpressions, so a JSON value would be parsed once per field
    check. Here the columns and the test are evaluated together, outside any
    conditional, in one projection (where Spark shares subexpressions, so
    each value is parsed once); a second step turns each row into zero or one
    output row through ``inline``.
    """
    packed = df.select(F.struct(keep_if.alias("_keep"), *columns).alias("_row"))
    kept = packed.select(F.inline(F.when(F.col("_row._keep"), F.array(F.col("_row")))))
    return kept.drop("_keep")
