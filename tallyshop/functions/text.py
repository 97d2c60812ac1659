"""Splitting message values into tokens, the way a plain ``split(" ")`` does on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(value: Column) -> Column:
    """Array of tokens of ``value`` split at every single space.

    Leading and inner empty tokens are kept and trailing ones dropped: an empty
    value gives one empty token, a value of only spaces gives none, and null
    gives none. Tabs and line ends are ordinary characters.
    """
    # rtrim without a trim string removes only the space character.
    trimmed = F.rtrim(value)
    return (
        F.when(value.isNull(), F.array().cast("array<string>"))
        .when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
