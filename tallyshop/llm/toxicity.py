"""Toxicity scores from a small convolutional network over hashed words.

A word's vector is the sum of the vectors of the word, its first four and its
first six bytes, so inflected forms of a known stem are recognised. Filters one
to three words wide slide over the whole text, each keeps its strongest response,
and a logistic unit weighs those up. The network is trained in numpy on a bounded
sample of labelled documents; training and scoring run inside Spark's tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.common import free_name, set_aside
from tallyshop.llm.words import PUNCTUATION, Text, prefix_keys, slices, text_of, words_of
from tallyshop.sources.tables import read_table

SAMPLE_PER_CLASS = 4_000
PREFIXES = (4, 6)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
EPOCHS = 12
MIN_SAMPLE_DOCUMENTS = 2

_TAPS = [(width, tap) for width in range(len(WIDTHS)) for tap in range(WIDTHS[width])]
_OVER = max(WIDTHS) - 1  # places past a text's end at which a filter may still begin


def _features(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Keys by (feature, place) and each row's first place.

    Every row's words are followed by blank places, so that no filter reaches
    into the next row and a text without words has places too.
    """
    words = words_of(text, PUNCTUATION)
    keys = [words.keys, *(prefix_keys(text, words, n) ^ np.uint64(n) for n in PREFIXES)]
    first = words.first + 2 * _OVER * np.arange(len(words.first))
    out = np.zeros((len(keys), first[-1]), dtype=np.uint32)
    out[:, np.arange(len(words.keys)) + 2 * _OVER * words.rows] = [own >> np.uint64(32) for own in keys]
    return out, first


class TextNetwork:
    """Convolutional text classifier; ``fit`` trains it, ``scores`` applies it."""

    def __init__(self, keys: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.keys = keys
        self.vectors = rng.normal(0, 0.1, (len(keys) + 1, DIMENSIONS)).astype(np.float32)
        self.vectors[-1] = 0  # unknown words
        self.filters = rng.normal(0, 0.3, (len(_TAPS), FILTERS, DIMENSIONS)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.shift = np.zeros(1, dtype=np.float32)

    def lookup(self, features: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, features)
        found = np.take(self.keys, at, mode="clip") == features if len(self.keys) else np.zeros(at.shape, bool)
        return np.where(found, at, len(self.keys)).astype(np.int32)

    def _responses(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places' vectors, and each filter's response at each place as (filter, place)."""
        vectors = np.take(self.vectors, at[0], axis=0)
        for own in at[1:]:
            vectors += np.take(self.vectors, own, axis=0)
        taps = (self.filters.reshape(-1, DIMENSIONS) @ vectors.T).reshape(len(_TAPS), FILTERS, -1)
        out = np.repeat(self.bias[:, None], len(vectors), axis=1)
        for k, (width, tap) in enumerate(_TAPS):
            out[width * FILTERS : (width + 1) * FILTERS, : len(vectors) - tap] += taps[k, :, tap:]
        return vectors, out

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> None:
        """``rows``: per text the ``lookup`` of its features."""
        rng = np.random.default_rng(seed)
        parameters = [self.vectors, self.filters, self.bias, self.out, self.shift]
        squares = [np.full_like(p, 1e-3) for p in parameters]
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for begin in range(0, len(order), 32):
                batch = order[begin : begin + 32]
                at = np.concatenate([rows[i] for i in batch], axis=1)
                if rng.random() < 0.5:  # learn stems too, not whole words alone
                    at = np.vstack([np.full_like(at[:1], len(self.keys)), at[1:]])
                first = np.cumsum([0, *(rows[i].shape[1] for i in batch)])
                steps = self._gradients(at, first, labels[batch])
                for parameter, square, (where, step) in zip(parameters, squares, steps, strict=True):
                    square[where] += step**2
                    parameter[where] -= 0.05 * step / np.sqrt(square[where])
                self.vectors[-1] = 0

    def _gradients(self, at: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[tuple]:
        vectors, responses = self._responses(at)
        n = len(labels)
        best = np.stack([first[i] + responses[:, first[i] : first[i + 1] - _OVER].argmax(axis=1) for i in range(n)])
        pooled = np.maximum(responses[np.arange(len(responses)), best], 0)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.shift, -30, 30)))
        wrong = ((chance - labels) / n).astype(np.float32)
        back = wrong[:, None] * self.out * (pooled > 0)
        filters = np.zeros_like(self.filters)
        words, steps = [], []
        for k, (width, tap) in enumerate(_TAPS):
            own = slice(width * FILTERS, (width + 1) * FILTERS)
            place, flow = best[:, own] + tap, back[:, own]
            filters[k] = np.einsum("nfd,nf->fd", vectors[place], flow)
            words.append(place.ravel())
            steps.append((flow[:, :, None] * self.filters[k]).reshape(-1, DIMENSIONS))
        where, index = np.unique(at[:, np.concatenate(words)], return_inverse=True)
        moved = np.zeros((len(where), DIMENSIONS), dtype=np.float32)
        np.add.at(moved, index.reshape(len(at), -1), np.concatenate(steps)[None])
        every = slice(None)
        return [(where, moved), (every, filters), (every, back.sum(axis=0)), (every, wrong @ pooled), (every, wrong.sum(keepdims=True))]

    def margins(self, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds per row."""
        _, responses = self._responses(at)
        spans = np.stack([first[:-1], first[1:] - _OVER], axis=1).ravel()
        pooled = np.maximum(np.maximum.reduceat(responses, spans, axis=1)[:, ::2], 0)
        return self.out @ pooled + self.shift

    def scores(self, text: Text) -> np.ndarray:
        features, first = _features(text)
        return 1 / (1 + np.exp(-np.clip(self.margins(self.lookup(features), first).astype(np.float64), -30, 30)))


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between two scores that gets the most labels right."""
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    right = np.append(0, np.cumsum(1 - labels)) + np.append(np.cumsum(labels[::-1])[::-1], 0)
    ends = np.concatenate([[0.0], scores, [1.0]])
    best = np.flatnonzero(right == right.max())
    best = best[len(best) // 2]
    return float((ends[best] + ends[best + 1]) / 2)


def _fitted(sample: pa.Table) -> tuple[TextNetwork, dict[str, float]]:
    """The network and the languages' thresholds from rows of (text, lang, toxic)."""
    toxic = sample.column("toxic").to_numpy().astype(np.float32)
    languages = np.array([str(x) for x in sample.column("lang").to_pylist()], dtype=object)
    rows: list[np.ndarray] = []
    for part in slices(iter(sample.select(["text"]).combine_chunks().to_batches())):
        features, first = _features(text_of(part.column("text")))
        rows += np.split(features, first[1:-1], axis=1)
    calibrating = np.arange(len(rows)) % 4 == 3
    learning = np.flatnonzero(~calibrating)
    distinct = [np.unique(rows[i]) for i in learning]
    keys, counts = np.unique(np.concatenate(distinct), return_counts=True) if distinct else (np.zeros(0, np.uint32), np.zeros(0))
    network = TextNetwork(keys[counts >= MIN_SAMPLE_DOCUMENTS])
    for i, row in enumerate(rows):  # in place, to hold one copy at a time
        rows[i] = network.lookup(row)
    network.fit([rows[i] for i in learning], toxic[learning])
    thresholds: dict[str, float] = {}
    held = np.flatnonzero(calibrating)
    if len(held):
        margins = np.concatenate([network.margins(rows[i], np.array([0, rows[i].shape[1]])) for i in held])
        scores = 1 / (1 + np.exp(-np.clip(margins.astype(np.float64), -30, 30)))
        for language in sorted(set(languages[held])):
            own = languages[held] == language
            if 20 <= own.sum() and 0 < toxic[held][own].sum() < own.sum():
                thresholds[language] = _best_threshold(scores[own], toxic[held][own])
    return network, thresholds


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[TextNetwork, dict[str, float]]:
    """A network, and a threshold for each language, from labelled documents.

    ``labels`` has (doc_id, toxic). At most ``per_class`` documents of either
    label are used, those with the smallest hashes of their ids; three quarters
    train the network, the rest calibrate it. A language with too few documents
    to calibrate keeps the threshold 0.5. One task trains on this bounded sample;
    only the trained network comes to the driver.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    ids = F.broadcast(chosen[0].union(chosen[1]).withColumnRenamed("doc_id", "labelled_id"))
    sample = (
        docs.select("doc_id", "text", "lang").join(ids, F.col("doc_id") == F.col("labelled_id"))
        .select("text", "lang", "toxic", F.xxhash64("doc_id").alias("place"))
    )

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            trained = pickle.dumps(_fitted(pa.Table.from_batches(held).sort_by("place")))
            yield pa.record_batch([pa.array([trained], pa.binary())], ["trained"])

    trained = sample.repartition(1).mapInArrow(fitted, "trained binary").collect()
    return pickle.loads(trained[0].trained) if trained else (TextNetwork(np.zeros(0, np.uint32)), {})


def score_toxicity(docs: DataFrame, network: TextNetwork, thresholds: dict[str, float]) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic``, whether it reaches the threshold of the row's language.

    Null texts score as empty ones; null or unknown languages have the threshold 0.5.
    Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic")]
    score = free_name(docs, "toxicity_score")
    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = pa.array(shared.value.scores(text_of(part.column("text"))))
            yield pa.record_batch([*part.columns, scores], [*part.schema.names, score])

    threshold = F.lit(0.5)
    for language, value in thresholds.items():
        threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    out = docs.select(*kept).mapInArrow(scored, ", ".join([*schema, f"{score} double"]))
    return out.withColumn("toxicity", F.col(score)).withColumn("toxic", F.col(score) >= threshold).drop(score)


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), *train(docs, labels))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.col("toxic").alias("over_language_threshold"),
    )


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` without those over their language's threshold; all columns stay as they are.

    Texts without words stay, null ones too. Rows without an id are scored like others; repeated rows stay or go together.
    """
    own, names = set_aside(docs, ("toxic", "toxicity"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    has_words = F.coalesce("text", F.lit("")).rlike(r"\S")
    kept = score_toxicity(own, *train(docs, labels)).where(~F.col("toxic") | ~has_words)
    return kept.drop("toxic", "toxicity").withColumnsRenamed(names).select(*docs.columns)
