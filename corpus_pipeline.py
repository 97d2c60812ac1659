"""The corpus pipeline: raw documents in, a clean and balanced training mixture out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.llm.decontamination import drop_leaking
from tallyshop.llm.lines import keep_unrepeated_lines
from tallyshop.llm.neardup import keep_one_of_each_class
from tallyshop.llm.source_mixing import draw_mixture
from tallyshop.llm.toxicity import reject_toxic
from tallyshop.session import fresh_dir
from tallyshop.sources.tables import read_table

STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", keep_unrepeated_lines),
    ("near-duplicates", keep_one_of_each_class),
    ("decontamination", drop_leaking),
    ("source mixture", draw_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
