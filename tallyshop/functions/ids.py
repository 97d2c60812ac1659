"""Stable record identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*cols: Column) -> Column:
    """A lower-case 8-4-4-4-12 hex id that is a pure function of ``cols``.

    Replaying the same record gives the same id, so an archive rebuilt after a
    restart does not hold two ids for one record.
    """
    h = F.md5(F.concat_ws("\u0001", *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
