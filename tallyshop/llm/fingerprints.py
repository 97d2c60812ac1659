"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

Every word of a text has a weight: its count times its length, since long words
say more about a text than short ones. Each of the fingerprint's samples picks one
word and one level of its weight, from gamma-distributed numbers that depend on
word and sample alone. Two texts pick the same with a chance equal to the
generalised Jaccard similarity of their weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.common import successors
from tallyshop.sources.tables import read_table

SAMPLES = 32
_SAMPLES_PER_ROW = 8  # keeps the generated code of a row short enough to be compiled
_TABLE_BITS = 10


def gamma_quantiles(n: int) -> np.ndarray:
    """Values that cut the Gamma(2, 1) distribution into n equally likely parts, one from each part's middle."""
    chance, x = (np.arange(n) + 0.5) / n, np.full(n, 1.7)
    for _ in range(200):
        step = (1 - (1 + x) * np.exp(-x) - chance) / (x * np.exp(-x))
        x = np.where(step < x, x - np.clip(step, -1, 1), x / 2)
    return x


_GAMMA = gamma_quantiles(1 << _TABLE_BITS)


def _sample(k: Column, word: Column, log_weight: Column, rates: Column, costs: Column) -> Column:
    """One word's entry for sample k: its rank in the upper half, what it stands for in the lower half.

    Consistent weighted sampling takes the word with the least
    ``log(c) - r * (t - b + 1)``, where ``t = floor(log(weight) / r + b)``, r and c
    are gamma and b is uniformly distributed.
    """
    size = 1 << _TABLE_BITS
    draw = F.xxhash64(word, k)
    rate = rates[draw.bitwiseAND(size - 1).cast("int")]
    cost = costs[F.shiftright(draw, _TABLE_BITS).bitwiseAND(size - 1).cast("int")]
    offset = F.shiftrightunsigned(draw, 32) / float(1 << 32)
    level = F.floor(log_weight / rate + offset)
    rank = ((cost - rate * (level - offset + 1) + 96) * float(1 << 24)).cast("long")
    return F.shiftleft(rank, 32).bitwiseOR(F.xxhash64(word, level).bitwiseAND(0xFFFFFFFF))


def fingerprints(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys`` and, for each text column, the array of its samples under the same name.

    Null and empty texts have one empty word. Rows with equal keys are taken as
    one text. If the rows are partitioned by one of the keys, nothing is shuffled.
    """
    words = lambda c: F.split(F.trim(F.lower(F.coalesce(c, F.lit("")))), r"\s+")
    sides = F.inline(F.array(*(F.struct(F.lit(i).alias("side"), words(F.col(c)).alias("words")) for i, c in enumerate(columns))))
    word = texts.select(*keys, sides)
    word = word.select(*keys, "side", F.explode("words").alias("word"))
    word = word.select(*keys, "side", F.xxhash64("word").alias("word"), F.length("word").alias("letters"))
    weighed = word.groupBy(*keys, "side", "word").agg(F.log(F.sum("letters") + F.lit(1.0)).alias("log_weight"))
    rates, costs = F.lit(_GAMMA), F.lit(np.log(_GAMMA))
    part = F.explode(F.lit(np.arange(0, SAMPLES, _SAMPLES_PER_ROW))).alias("first")
    least = [
        F.min(_sample(F.col("first") + k, F.col("word"), F.col("log_weight"), rates, costs)).alias(f"s{k}") for k in range(_SAMPLES_PER_ROW)
    ]
    sampled = weighed.select(*keys, "side", "word", "log_weight", part).groupBy(*keys, "side", "first").agg(*least)
    samples = F.array(*(F.col(f"s{k}").bitwiseAND(0xFFFFFFFF) for k in range(_SAMPLES_PER_ROW)))
    parts = [F.max(F.when((F.col("side") == i) & (F.col("first") == first), samples)) for i in range(len(columns)) for first in range(0, SAMPLES, _SAMPLES_PER_ROW)]
    width = SAMPLES // _SAMPLES_PER_ROW
    return sampled.groupBy(*keys).agg(*(F.concat(*parts[i * width : (i + 1) * width]).alias(c) for i, c in enumerate(columns)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the texts' similarity."""
    return sum((a[k] == b[k]).cast("int") for k in range(SAMPLES)) / float(SAMPLES)


def as_text(samples: Column) -> Column:
    return F.concat(*(F.lpad(F.hex(samples[k]), 8, "0") for k in range(SAMPLES)))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of versions whose second half comes from the next document.

    The next document is that with the next larger ``doc_id``; the first follows
    the last. Null texts count as empty. Rows without an id are left out; of rows
    that repeat an id, the largest text counts.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).cast("long").alias("n_chars"))
    docs = docs.groupBy("doc_id").agg(F.max(F.struct(F.length("text"), "text")).alias("largest")).select("doc_id", "largest.text")
    order = successors(sizes, "doc_id").checkpoint()
    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.expr("int(n_chars div 2)").alias("wanted"))
    heads = docs.join(before.hint("merge"), "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("left(text, wanted)").alias("head"))
    edited = docs.join(heads.hint("merge"), "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    edited = edited.withColumn("edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), head)"))
    facts = edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    samples = fingerprints(edited, ["doc_id"], ["text", "edited"]).join(facts.hint("merge"), "doc_id").checkpoint()
    following = samples.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    return samples.join(order.select("doc_id", "next_id"), "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("text")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how like they are."""
    return fingerprint_with_edits(read_table(spark, tables_dir, "documents"))
