"""Removal of lines that many documents repeat.

The keys of all lines go into an index kept as sorted runs in levels. Documents
enter in batches, largest ids first: a batch's keys are merged against the runs,
those that no run holds yet name this batch's largest document as their keeper,
and the batch is added as a run of its own. When a level is full its runs are
merged into one run of the next level. A last merge of documents against the
index removes the repeated lines everywhere but in their keepers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.common import free_name, set_aside
from tallyshop.session import fresh_dir
from tallyshop.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2
_WHITE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None for a short one."""
    line = line.strip(_WHITE)
    if len(line) < MIN_CHARS or (len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS):
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = {line_key(line) for line in text.as_py().encode().split(b"\n")} - {None}
            ids += [doc_id] * len(own)
            keys += own
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])


class LineIndex:
    """Sorted runs of (key, docs, keeper) below one folder: how many documents hold a line, and which keeps it."""

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.folder, self.runs_per_level = spark, folder, runs_per_level
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        run.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def runs(self) -> DataFrame | None:
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (doc_id, key), all of whose ids are below those added before."""
        batch = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        runs = self.runs()
        if runs is not None:
            fresh = batch.join(runs, "key", "left_anti")
            again = batch.join(runs, "key", "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            batch = fresh.unionByName(again)
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(self.spark.read.parquet(*full)), level + 1)
            level += 1

    @staticmethod
    def _merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def repeated(self, min_documents: int) -> DataFrame:
        """(key, keeper) of the lines held by at least so many documents."""
        return self._merged(self.runs()).where(F.col("docs") >= min_documents).select("key", "keeper")


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold, and two new columns.

    Lines are split at ``\\n`` and compared by ``line_key``; those under 20
    characters always stay. Each repeated line stays in the largest ``doc_id``
    that holds it, as often as it stands there. ``n_lines`` counts a text's lines
    before, ``n_dropped`` those removed. A null text counts as one empty line and
    becomes the empty text. Rows with the same id count as one document. Rows
    without an id keep all lines and don't count as holders.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lines")
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    known.mapInArrow(_keys, "doc_id long, key binary").distinct().write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    shares = [1 - (i + 1) / batches for i in range(batches - 1)]
    bounds = lines.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    index = LineIndex(spark, folder)
    above = None
    for bound in [*dict.fromkeys(bounds), None]:
        batch = lines if bound is None else lines.where(F.col("doc_id") > bound)
        index.add(batch if above is None else batch.where(F.col("doc_id") <= above))
        above = bound

    drops, id_name = free_name(docs, "repeated_lines"), free_name(docs, "line_holder")
    extra = (
        lines.join(index.repeated(min_documents), "key")
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias(id_name))
        .agg(F.collect_list("key").alias(drops))
    )
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]

    def without_repeats(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, counts, dropped = [], [], []
            for text, keys in zip(part.column("text"), part.column(drops), strict=True):
                every = (text.as_py() or "").encode().split(b"\n")
                gone = set(keys.as_py() or ())
                stay = [x for x in every if line_key(x) not in gone] if gone else every
                texts.append(b"\n".join(stay).decode())
                counts.append(len(every))
                dropped.append(len(every) - len(stay))
            yield pa.record_batch(
                [*(part.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                [*kept, "text", "n_lines", "n_dropped"],
            )

    return (
        docs.join(extra, docs["doc_id"] == extra[id_name], "left")
        .drop(id_name)
        .mapInArrow(without_repeats, ", ".join([*schema, "text string, n_lines long, n_dropped long"]))
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were repeats, and the SHA-256 of the text that remains."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def keep_unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` without repeated lines; ``n_chars`` follows the new texts, other columns stay as they are.

    Every row stays. Null texts become empty; rows without an id keep all their lines.
    """
    own, names = set_aside(docs, ("n_lines", "n_dropped"))
    kept = drop_repeated_lines(own).drop("n_lines", "n_dropped").withColumnsRenamed(names)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
