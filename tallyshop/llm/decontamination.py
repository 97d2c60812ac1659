"""Search for benchmark passages, also reworded ones, in a corpus.

Benchmark passages become TF-IDF vectors with word statistics of the whole
corpus. A randomised SVD, whose products with the passage matrix run as Spark
jobs, gives the latent space of their words. Every document is cut into
overlapping windows; those whose latent vectors have a high cosine with a passage,
or with a stretch of a long one, are candidates. A candidate counts as a leak if the longest common subsequence of
words covers enough of the passage, or somewhat less of it and all of its answer,
the words after its last sentence break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.words import distinct_in_rows, slices, text_of, words_of
from tallyshop.sources.tables import read_table

BUCKET_BITS = 18
ITEMS_PER_BLOCK = 512
RANK = 256
OVERSAMPLING = 16
POWER_STEPS = 2
STEP_WORDS = 16
STEPS_PER_WINDOW = 3
WINDOW_WORDS = STEP_WORDS * STEPS_PER_WINDOW
STEPS_AT_ONCE = 4096  # bounds the memory for a very long text
MIN_COSINE = 0.3
MIN_COMMON = 0.75
MIN_COMMON_WITH_ANSWER = 0.6


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight of each hashed word; also a word of every document weighs something, as a passage may be in all of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64)
        for part in slices(batches):
            words = words_of(text_of(part.column("text")))
            buckets, _, _ = distinct_in_rows(words.keys, words.rows)
            np.add.at(counts, (buckets >> np.uint64(48 - BUCKET_BITS)).astype(np.int64), np.int64(1))
            counts[-1] += part.num_rows
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 << BUCKET_BITS) + 1)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    weights = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1
    return weights.astype(np.float32)


def _weights_of(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.take(weights, (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))


def stretches(n_words: int) -> list[tuple[int, int]]:
    """Bounds of what a passage is searched by: all of it, or stretches of a window's length if it is much longer than one."""
    if n_words <= WINDOW_WORDS * 3 // 2:
        return [(0, n_words)]
    return [(min(begin, n_words - WINDOW_WORDS), min(begin + WINDOW_WORDS, n_words)) for begin in range(0, n_words, WINDOW_WORDS)]


def latent_words(passages: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Orthonormal directions (word, direction) that hold most of the passages' TF-IDF vectors.

    Randomised SVD: random directions are multiplied by the passage matrix and its
    transpose a few times, orthonormalised in between. Every task multiplies its
    own passages; the driver adds products of vocabulary times rank numbers.
    """

    def product(basis: np.ndarray) -> np.ndarray:
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(shared.value)
            for part in slices(batches):
                words = words_of(text_of(part.column("text")))
                at, value = np.searchsorted(vocabulary, words.keys), _weights_of(words.keys, weights)
                for i in range(part.num_rows):
                    for begin, end in stretches(words.first[i + 1] - words.first[i]):
                        span = slice(words.first[i] + begin, words.first[i] + end)
                        own, x = at[span], value[span]
                        x = x / max(np.linalg.norm(x), 1e-9)
                        np.add.at(out, own, np.outer(x, x @ shared.value[own]))
            yield pa.record_batch([pa.array([out.tobytes()], pa.binary())], ["part"])

        parts = passages.select("text").mapInArrow(own, "part binary").toLocalIterator()
        total = np.zeros_like(basis)
        for row in parts:
            total += np.frombuffer(row.part, dtype=basis.dtype).reshape(basis.shape)
        shared.destroy()
        return total

    width = min(rank + OVERSAMPLING, len(vocabulary))
    basis, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(vocabulary), width)).astype(np.float32))
    for _ in range(POWER_STEPS):
        basis, _ = np.linalg.qr(product(basis))
    strength, turn = np.linalg.eigh(basis.T @ product(basis))
    return (basis @ turn[:, np.argsort(-strength)[:rank]])


def common_subsequence(passage: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each place of the passage."""
    places: dict[int, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    free = full
    for word in text:
        met = free & places.get(word, 0)
        free = ((free + met) | (free - met)) & full
    return len(passage) - free.bit_count()


class _Passages:
    """A block of benchmark passages, ready to be looked for."""

    def __init__(self, ids: list, texts: pa.Array, weights: np.ndarray):
        text = text_of(texts)
        words = words_of(text)
        self.ids, self.weights = ids, weights
        self.words = [words.keys[words.first[i] : words.first[i + 1]].tolist() for i in range(len(ids))]
        self.answers = []
        for i, own in enumerate(self.words):
            ends = words.ends[words.first[i] : words.first[i + 1]]
            breaks = np.flatnonzero(np.isin(text.data[ends - 1], list(b".?!:;")))[:-1] if len(own) else []
            self.answers.append(own[breaks[-1] + 1 :] if len(breaks) else own[-5:])
        self.vocabulary = np.unique(words.keys)

    def place(self, latent: np.ndarray) -> None:
        self.latent = np.vstack([latent, np.zeros((1, latent.shape[1]), np.float32)])
        vectors, self.first_vector = [], []
        for own in self.words:
            self.first_vector.append(len(vectors))
            for begin, end in stretches(len(own)):
                keys = np.array(own[begin:end], dtype=np.uint64)
                vector = _weights_of(keys, self.weights) @ latent[np.searchsorted(self.vocabulary, keys)]
                vectors.append(vector / max(np.linalg.norm(vector), 1e-9))
        self.vectors = np.array(vectors, dtype=np.float32)

    def windows(self, keys: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(row, window's first word, passage, cosine) of all candidates."""
        steps = -(-np.diff(first) // STEP_WORDS)
        starts = np.concatenate([first[i] + STEP_WORDS * np.arange(n) for i, n in enumerate(steps)]) if len(steps) else np.zeros(0, int)
        row = np.repeat(np.arange(len(steps)), steps)
        bounds = np.append(starts, len(keys))
        for at in range(0, len(starts), STEPS_AT_ONCE):
            to = min(at + STEPS_AT_ONCE + STEPS_PER_WINDOW - 1, len(starts))
            for i, item, cosine in self._near(keys[bounds[at] : bounds[to]], starts[at:to] - bounds[at], row[at:to]):
                if i < STEPS_AT_ONCE:
                    yield row[at + i], starts[at + i], item, cosine

    def _near(self, keys: np.ndarray, starts: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(step, passage, cosine) of the candidates among the windows that begin at the steps."""
        value = _weights_of(keys, self.weights)
        squares = np.add.reduceat(value.astype(np.float64) ** 2, starts)
        at = np.searchsorted(self.vocabulary, keys)
        known = np.flatnonzero((np.take(self.vocabulary, at, mode="clip") == keys) & (value > 0))
        sums = np.zeros((len(starts), self.latent.shape[1]), dtype=np.float32)
        if len(known):
            step = np.searchsorted(starts, known, side="right") - 1
            begins = np.flatnonzero(np.diff(step, prepend=-1))
            sums[step[begins]] = np.add.reduceat(value[known, None] * self.latent[at[known]], begins)
        wide, norm = sums.copy(), squares.copy()
        for k in range(1, STEPS_PER_WINDOW):
            same = row[k:] == row[:-k]
            wide[:-k] += sums[k:] * same[:, None]
            norm[:-k] += squares[k:] * same
        norm = np.sqrt(np.maximum(norm, 1e-9))
        near = np.flatnonzero(np.linalg.norm(wide, axis=1) >= MIN_COSINE * norm)  # a cosine can't exceed this share
        cosines = np.maximum.reduceat((wide[near] @ self.vectors.T) / norm[near, None], self.first_vector, axis=1)
        for i, item in np.argwhere(cosines >= MIN_COSINE):
            yield near[i], item, float(cosines[i, item])

    def leaked(self, item: int, text: list[int]) -> float:
        """Share of the passage found in order in the text, or 0 if it doesn't count as a leak."""
        passage, answer = self.words[item], self.answers[item]
        if sum(map(set(text).__contains__, passage)) < MIN_COMMON_WITH_ANSWER * len(passage):
            return 0.0  # no more words than these can be common in order
        share = common_subsequence(passage, text) / len(passage)
        if share >= MIN_COMMON or (share >= MIN_COMMON_WITH_ANSWER and common_subsequence(answer, text) == len(answer)):
            return share
        return 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common) of each benchmark passage that a document holds.

    ``common`` is the share of the passage's words found in order. Passages are
    searched in blocks, each against all documents. Null and empty texts and
    passages match nothing; rows without a ``doc_id`` or ``item_id`` are left out;
    repeated rows give one row.
    """
    spark = docs.sparkSession
    weights = inverse_document_frequencies(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = benchmark.where("item_id is not null and trim(text) <> ''").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.max("text").alias("text"))
    out = spark.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
    last = None
    while True:
        rest = items if last is None else items.where(F.col("item_id") > last)
        block = rest.orderBy("item_id").limit(ITEMS_PER_BLOCK).toArrow()
        if not block.num_rows:
            return out
        ids = block.column("item_id").to_pylist()
        last = ids[-1]
        passages = _Passages(ids, block.column("text").combine_chunks(), weights)
        own = items.where(F.col("item_id").between(ids[0], last))
        passages.place(latent_words(own, passages.vocabulary, weights))
        out = out.union(_search(docs, passages))


def _search(docs: DataFrame, passages: _Passages) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in slices(batches):
            words = words_of(text_of(part.column("text")))
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for row, start, item, cosine in own.windows(words.keys, words.first):
                reach = len(own.words[item])
                begin = max(words.first[row], start - reach)
                end = min(words.first[row + 1], start + WINDOW_WORDS + reach)
                common = own.leaked(item, words.keys[begin:end].tolist())
                if common:
                    found[row, item] = max(found.get((row, item), (0.0, 0.0)), (common, cosine))
            rows, items = [row for row, _ in found], [own.ids[item] for _, item in found]
            yield pa.record_batch(
                [
                    part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                    pa.array([c for _, c in found.values()], pa.float64()), pa.array([c for c, _ in found.values()], pa.float64()),
                ],
                ["doc_id", "item_id", "cosine", "common"],
            )

    leaks = docs.mapInArrow(search, "doc_id long, item_id long, cosine double, common double")
    return leaks.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` without those that hold a benchmark passage."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaking_id"], "left_anti")
