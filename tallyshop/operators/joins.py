"""Join helpers that broadcast a side only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even if
    the input turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    Beyond ``max_rows`` the join is left to the planner (a shuffle join, with
    adaptive execution free to re-plan it at run time).
    """
    side = F.broadcast(small) if is_small(small, max_rows) else small
    return big.join(side, on=on, how=how)
