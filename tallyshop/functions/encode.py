"""Encoding of archive rows back into wire JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.schema import MESSAGE_FIELDS, WIRE_TO_ARCHIVE


def wire_json(df: DataFrame) -> Column:
    """Compact JSON of the 13 wire fields taken from the archive's snake_case columns.

    Fields come in wire order; a null column is left out; ``&``, ``'``, ``/``
    and non-ASCII text stay literal; the timestamp becomes epoch milliseconds.
    """
    parts = []
    for name, _ in MESSAGE_FIELDS:
        col = F.col(WIRE_TO_ARCHIVE[name])
        if name == "timestamp":
            col = F.unix_millis(col)
        parts.append(col.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "true"})


def encode_events(raw: DataFrame) -> DataFrame:
    """One ``value`` row per archive row: the wire message it was archived from."""
    return raw.select(wire_json(raw).alias("value"))
