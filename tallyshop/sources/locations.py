"""The headerless locations file: ``NAME_UPPER,Name,CODE`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters stripped from both ends of each field: space, tab, CR, LF.
_STRIP = " \t\r\n"


def parse_location_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each raw line at commas into name_upper, name and location, each stripped.

    Stripping removes spaces, tabs, carriage returns and line feeds at both
    ends; inner spaces (New York) and case stay as written.
    """
    return lines.select(
        *[F.btrim(F.element_at(F.split(F.col(line_col), ",", -1), i + 1), F.lit(_STRIP)).alias(n)
          for i, n in enumerate(["name_upper", "name", "location"])]
    )


def load_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read the locations text file itself; bare carriage returns end lines too."""
    return parse_location_lines(spark.read.text(path).withColumnRenamed("value", "line").filter(F.trim("line") != ""))
