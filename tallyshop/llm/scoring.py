"""Scores of whole texts under a language model learned from the corpus.

Two scans of the corpus train and apply the byte-level model of ``mixing_model``.
It spells any word; words of the training texts can also come whole, with their
share of all training words. A text's probability mixes both ways for every word,
in proportions that the text itself makes likely.

Exact counts of all words are too many to send everywhere. The second scan
therefore packs a few megabytes of text at a time into one row, and asks for the
counts of the pack's distinct words. Requests are dealt out by ranges of word
keys; each range adds up the training counts of all packs and answers each pack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm import mixing_model as model
from tallyshop.llm.words import slices, text_of, words_of
from tallyshop.session import fresh_dir
from tallyshop.sources.tables import read_table

PACK_BYTES = 8 << 20
WHOLE_WORD_SHARES = np.array([0.02, 0.2, 0.5, 0.8])
_BLOCK = 1 << 16  # cells of the model's table that travel together
_END = np.uint64(0)  # the key of the end that closes every text


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed values, all first bytes before all second ones and so on: like bytes stand together."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unsqueeze(data: bytes, kind: str, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def train_model(docs: DataFrame) -> np.ndarray:
    """The model's table of log odds, from the symbol counts of all texts.

    Every task counts into a table of its own and passes it on in blocks; blocks of
    the same place are added up as they arrive. The table's size is fixed.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(-(-model.CELLS // _BLOCK) * _BLOCK, dtype=np.int32)
        for part in slices(batches):
            model.count_into(table, text_of(part.column("text")))
        for block, cells in enumerate(table.reshape(-1, _BLOCK)):
            if cells.any():
                yield pa.record_batch([pa.array([block], pa.int32()), pa.array([_squeeze(cells)], pa.binary())], ["block", "cells"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = sums.setdefault(block, np.zeros(_BLOCK, dtype=np.int64))
                own += _unsqueeze(cells.as_py(), "i4", _BLOCK)
        for block, cells in sums.items():
            odds = model.log_odds(cells).tobytes()
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([odds], pa.binary())], ["block", "cells"])

    schema = "block int, cells binary"
    table = np.zeros((-(-model.CELLS // _BLOCK), _BLOCK), dtype=np.int8)
    for row in docs.select("text").mapInArrow(counted, schema).repartition("block").mapInArrow(added, schema).toLocalIterator():
        table[row.block] = np.frombuffer(row.cells, dtype=np.int8)
    return table.ravel()


def _packed(held: list[tuple], ranges: int, name: str) -> pa.RecordBatch:
    ids, trained, first, keys, spelled = zip(*held, strict=True)
    sizes = np.concatenate([np.diff(f) for f in first])
    every, train = np.concatenate(keys), np.repeat(np.concatenate(trained), sizes)
    distinct, index = np.unique(every, return_inverse=True)
    counts = np.bincount(index, train, minlength=len(distinct)).astype(np.uint32)
    cuts = np.searchsorted(distinct, np.array([(r << 64) // ranges for r in range(1, ranges)], dtype=np.uint64))
    asked = [
        {"range": r, "n": len(k), "keys": _squeeze(np.diff(k, prepend=np.uint64(0))), "counts": _squeeze(c)}
        for r, (k, c) in enumerate(zip(np.split(distinct, cuts), np.split(counts, cuts), strict=True)) if len(k)
    ]
    row = {
        "pack": name, "ids": np.concatenate(ids).tolist(), "trained": np.concatenate(trained).tolist(), "sizes": sizes.tolist(),
        "words": _squeeze(index.astype(np.uint32)), "spelled": _squeeze(np.concatenate(spelled).astype(np.float32)),
        "asked": asked,
    }
    return pa.RecordBatch.from_pylist([row], schema=_PACK)


_PACK = pa.schema(
    [
        ("pack", pa.string()), ("ids", pa.list_(pa.int64())), ("trained", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())),
        ("words", pa.binary()), ("spelled", pa.binary()),
        ("asked", pa.list_(pa.struct([("range", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))),
    ]
)
_PACK_DDL = (
    "pack string, ids array<long>, trained array<boolean>, sizes array<int>, words binary, spelled binary, "
    "asked array<struct<range int, n int, keys binary, counts binary>>"
)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows that are not ``held_out`` (null counts as not).
    ``score`` is the log10 probability of the lower-cased text, read as its words
    and its end. ``base_score`` is that under smoothed word counts alone: the sum of
    ``log10((c + 1) / (N + V + 1))``. ``n_tokens`` counts the words and the end,
    ``n_known`` those among the training texts. Without training texts the end is
    the only whole word. Null texts count as empty. Words
    are told apart by 64-bit keys. Rows stay as they are, repeated ones too.
    """
    spark = docs.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(~held_out, F.lit(True)).alias("trained"))
    odds = spark.sparkContext.broadcast(train_model(docs.where("trained")))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        held, size = [], 0
        for part in slices(batches):
            text = text_of(part.column("text"))
            words = words_of(text)
            spelled = model.spelling_costs(odds.value, text, words)
            # Every text's end follows its words, as one more token.
            keys, costs = np.insert(words.keys, words.first[1:], _END), np.insert(spelled, words.first[1:], np.inf)
            first = words.first + np.arange(len(words.first))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False) if not part.column("doc_id").null_count else np.array(part.column("doc_id").to_pylist(), dtype=object)
            held.append((ids, part.column("trained").to_numpy(zero_copy_only=False), first, keys, costs))
            size += len(text.data)
            if size >= PACK_BYTES:
                yield _packed(held, ranges, uuid4().hex)
                held, size = [], 0
        if held:
            yield _packed(held, ranges, uuid4().hex)

    def answered(asked: pa.Table) -> pa.Table:
        sizes = asked.column("n").to_pylist()
        # Sorted keys travel as their differences.
        keys = [np.cumsum(_unsqueeze(k.as_py(), "u8", n), dtype=np.uint64) for k, n in zip(asked.column("keys"), sizes, strict=True)]
        counts = [_unsqueeze(c.as_py(), "u4", n) for c, n in zip(asked.column("counts"), sizes, strict=True)]
        distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(index, np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
        own = [part.tobytes() for part in np.split(sums[index], np.cumsum([len(k) for k in keys])[:-1])]
        n = len(own)
        return pa.table({
            "pack": asked.column("pack"), "range": asked.column("range"), "known": pa.array([_squeeze(np.frombuffer(x, np.int64)) for x in own], pa.binary()),
            "size": pa.array([len(k) for k in keys], pa.int32()), "tokens": pa.array([int(sums.sum())] * n), "distinct": pa.array([int((sums > 0).sum())] * n),
        })

    folder = fresh_dir(spark, "scoring")
    docs.mapInArrow(packs, _PACK_DDL).write.parquet(f"{folder}/packs")
    stored = spark.read.parquet(f"{folder}/packs")
    asked = stored.select("pack", F.explode("asked").alias("one")).select("pack", "one.*")
    schema = "pack string, range int, known binary, size int, tokens long, distinct long"
    asked.groupBy("range").applyInArrow(answered, schema).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    totals = answers.groupBy("range").agg(F.max("tokens").alias("n"), F.max("distinct").alias("v")).agg(F.sum("n"), F.sum("v")).first()
    n_tokens, n_distinct = totals[0] or 0, totals[1] or 0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = np.concatenate([_unsqueeze(x["known"], "i8", x["size"]) for x in sorted(row["answers"], key=lambda x: x["range"])])
                sizes = np.array(row["sizes"])
                begins = np.cumsum(sizes) - sizes
                count = known[_unsqueeze(row["words"], "u4", int(sizes.sum()))]
                spelled = _unsqueeze(row["spelled"], "f4", len(count)).astype(np.float64)
                # Logarithms throughout, as the probability of a long word is too small for a float.
                with np.errstate(divide="ignore"):
                    whole = np.log(count / n_tokens) if n_tokens else np.where(np.isinf(spelled), 0.0, -np.inf)
                ways = np.stack([np.add.reduceat(np.logaddexp(np.log(share) + whole, np.log1p(-share) - spelled), begins) for share in WHOLE_WORD_SHARES])
                score = (np.logaddexp.reduce(ways, axis=0) - np.log(len(ways))) / np.log(10)
                base = np.log10((count + 1) / (n_tokens + n_distinct + 1))
                yield pa.record_batch(
                    [
                        pa.array(row["ids"], pa.int64()), pa.array([not x for x in row["trained"]]), pa.array(sizes.astype(np.int64)),
                        pa.array(np.add.reduceat((count > 0).astype(np.int64), begins)), pa.array(np.full(len(sizes), n_tokens, np.int64)),
                        pa.array(np.add.reduceat(base, begins)), pa.array(score),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    replies = answers.groupBy("pack").agg(F.collect_list(F.struct("range", "known", "size")).alias("answers"))
    joined = stored.select("pack", "ids", "trained", "sizes", "words", "spelled").join(replies, "pack")
    return joined.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model learned from six sevenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
