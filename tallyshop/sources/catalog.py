"""Named SQL tables over the archive and the stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyshop.operators.views import read_view
from tallyshop.schema import COUNTER_VIEWS, RAW_EVENTS, SPEED_VIEWS, VIEW_KEYS, VIEW_WRITES


def publish_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Point the SQL name ``name`` at ``df`` (typically a fresh read of rewritten files).

    Replacing a view's definition is one catalog step, so a reader resolving
    the name gets either the old files or the new ones, never a mix of both.
    Table locations are not switched instead: for partitioned data the
    session catalog keeps the old partitions registered, which would expose
    both sets of files.
    """
    df.createOrReplaceTempView(name)
    return spark.table(name)


def register_view_tables(spark: SparkSession, raw: DataFrame, writes: DataFrame) -> list[str]:
    """Declare ``raw_events`` and the eighteen stored views as SQL views.

    Each view name resolves to the rows its read rule exposes: counter views
    fold per-batch increments, speed views keep each key's latest write.
    Declaring again replaces the same definitions, so it changes nothing.
    """
    raw.createOrReplaceTempView("raw_events")
    names = ["raw_events"]
    for view in COUNTER_VIEWS + SPEED_VIEWS:
        read_view(writes, view).select(*VIEW_KEYS, "count").createOrReplaceTempView(view)
        names.append(view)
    return names


# ------------------------------------------------------------ names that outlast a session

VIEW_STORE = "stored_view_writes"

_COUNTER_VIEW = """
SELECT year, month, day, hour, location, sum(count) AS count
FROM (SELECT DISTINCT * FROM {store} WHERE view = '{view}') AS written
LEFT SEMI JOIN (
  SELECT run_id, batch_id, max(written_at) AS written_at FROM {store} WHERE view = '{view}' GROUP BY run_id, batch_id
) AS latest ON written.run_id = latest.run_id AND written.batch_id = latest.batch_id AND written.written_at = latest.written_at
GROUP BY year, month, day, hour, location"""

_SPEED_VIEW = """
SELECT year, month, day, hour, location, max_by(count, struct(written_at, batch_id, count)) AS count
FROM {store} WHERE view = '{view}' GROUP BY year, month, day, hour, location"""


def _declare(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _files(spark: SparkSession, path: str, schema: StructType) -> str:
    """SQL that reads the Parquet files below ``path`` with a fixed schema."""
    columns = ", ".join(f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    if spark.read.schema(schema).parquet(path).isEmpty():  # a folder without files has no columns to name
        return f"SELECT {columns.format(*['NULL'] * len(schema))} WHERE false"
    quoted = path.replace("`", "``")
    return f"SELECT {columns.format(*[f'`{f.name}`' for f in schema])} FROM parquet.`{quoted}`"


def switch_view_store(spark: SparkSession, store_path: str, database: str = "default") -> None:
    """Let all eighteen stored views read the writes below ``store_path`` from now on.

    They all read one name, so replacing its definition switches them together: a
    query sees the files from before or from after, never both.
    """
    _declare(spark, f"{database}.{VIEW_STORE}", _files(spark, store_path, VIEW_WRITES))


def declare_permanent_tables(spark: SparkSession, archive_path: str, store_path: str, database: str = "default") -> list[str]:
    """Declare ``raw_events`` and the eighteen stored views in the session catalog's ``database``.

    Other sessions can query the names without declaring anything. With a metastore
    they also outlast the application. Declaring again changes nothing. Stored views
    are read by the same rules as ``read_view`` applies. Returns the names.
    """
    _declare(spark, f"{database}.raw_events", _files(spark, archive_path, RAW_EVENTS))
    switch_view_store(spark, store_path, database)
    for views, rule in ((COUNTER_VIEWS, _COUNTER_VIEW), (SPEED_VIEWS, _SPEED_VIEW)):
        for view in views:
            _declare(spark, f"{database}.{view}", rule.format(store=f"{database}.{VIEW_STORE}", view=view))
    return ["raw_events", *COUNTER_VIEWS, *SPEED_VIEWS]
