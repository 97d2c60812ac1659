"""Selection of documents that resemble a target corpus, by importance resampling.

Two bags of hashed n-grams, one of a target sample and one of all documents, are
generative models of text. A document's log weight is the ratio of its
probabilities under both. Adding Gumbel noise to the log weights and keeping the
largest k draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.words import PUNCTUATION, WHITE, slices, shingles_of, text_of, words_of
from tallyshop.sources.tables import read_table

BUCKET_BITS = 16
TARGET_SAMPLE = 5_000
_SIGNS = ~PUNCTUATION | WHITE  # what stands between runs of punctuation


def _grams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, every pair of neighbouring words and every run of punctuation."""
    text = text_of(part.column("text"))
    words, signs = words_of(text, PUNCTUATION), words_of(text, _SIGNS)
    pairs, rows, _ = shingles_of(words, 2)
    keys = np.concatenate([words.keys, pairs, signs.keys])
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([words.rows, rows, signs.rows])


def gram_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed probability of each n-gram bucket over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for part in slices(batches):
            counts += np.bincount(_grams(part)[0], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << BUCKET_BITS)
    counts[rows.column("bucket").to_numpy()] += rows.column("n").to_numpy()
    return counts / counts.sum()


def log_weights(docs: DataFrame, target: np.ndarray, raw: np.ndarray) -> DataFrame:
    """(doc_id, log_weight): log ratio of each text's probabilities under the target and the raw model."""
    ratios = docs.sparkSession.sparkContext.broadcast(np.log(target / raw))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            buckets, rows = _grams(part)
            sums = np.bincount(rows, np.take(ratios.value, buckets), minlength=part.num_rows)
            yield pa.record_batch([part.column("doc_id"), pa.array(sums.astype(np.float64))], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weighed, "doc_id long, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column, found by counting ever finer bins; only counts reach the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        if low + width == low or high - width == high:
            break
        inside = rows.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counted = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counted.collect(), key=lambda row: -row.bin):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return high


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, gumbel_key) of the ``share`` of ``docs`` drawn to resemble the texts of ``target``.

    Null and empty texts have log weight 0. The noise depends on ``doc_id`` and
    the seed alone, so repeated rows stay or go together, and ties at the limit
    all stay. Empty tables give an empty sample.
    """
    weights = log_weights(docs, gram_frequencies(target), gram_frequencies(docs))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weights.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(draw))).checkpoint()
    k = round(keyed.count() * share)
    return keyed.where(F.col("gumbel_key") >= kth_largest(keyed, "gumbel_key", k)) if k else keyed.limit(0)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As large a share of the documents as the labels call good, drawn to resemble those.

    The target model is fitted on at most 5,000 documents labelled good, those with
    the smallest hashes of their ids; the raw model on all documents.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("doc_id is not null and quality is not null")
    labels = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("quality"))
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = labels.where("quality = 1").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TARGET_SAMPLE)
    target = docs.join(F.broadcast(good), F.col("doc_id") == F.col("labelled_id"), "left_semi")
    return resample(docs, target, share)
