"""Quality rules kept as a ledger of failure bits, in DataFrame functions only.

Every text is measured once and tested against every rule once. The ledger keeps
the measurements and one bit per failed rule. A policy is a named version of a
choice of rules; applying one, changing one or asking what a rule costs reads
only the ledger's bits, never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.session import fresh_dir
from tallyshop.sources.tables import read_table

WHITE = "\t\n\v\f\r "
_GAPS, _SYMBOLS, _CAPITALS = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]+", r"\p{Lu}+"

#: Each rule's failure test over the measurements. A rule's place gives its bit: append new rules, never reorder them.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 4 * word_chars",
    "long_words": "word_chars > 20 * n_words",
}

#: Rules that a text must pass, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words that the text has twice or more.

    Runs are compared by 64-bit hashes. Sorting them brings equal ones together;
    the places of repeated runs then cover three words each, less where they overlap.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    runs = _with(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.struct(F.xxhash64(h[i], h[i + 1], h[i + 2]).alias("key"), i.alias("at"))
    ))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(runs)
        again = _with(ordered, lambda o: F.filter(o, lambda run, i: (run.key == F.get(o, i - 1).key) | (run.key == F.get(o, i + 1).key)))
        places = F.sort_array(F.transform(again, lambda run: run["at"]))
        steps = _with(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    repeats = _with(runs, lambda r: F.when(F.size(F.array_distinct(r.key)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(repeats)


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at; a null text measures like an empty one.

    Words are runs of characters outside ``WHITE``, compared as they are written.
    A line counts as repeated if it holds a word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _GAPS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    matching = lambda signs: (F.length(text) - F.length(F.regexp_replace(text, signs, ""))).cast("long")
    of_words = _with(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda total, word: total + F.length(word)).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
    ))
    of_lines = _with(lines, lambda own: F.struct(
        F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines")
    ))
    return {"of_words": of_words, "of_lines": of_lines, "n_symbols": matching(_SYMBOLS), "n_capitals": matching(_CAPITALS)}


def rule_ledger(docs: DataFrame, path: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Write (doc_id, measurements, failed_rules) of every row below ``path`` and read it back.

    ``failed_rules`` has bit i set if the i-th rule fails. Rows are judged one by
    one, so repeated rows and rows without an id stay as they are. Other columns of
    ``docs`` are not looked at.
    """
    measured = docs.select("doc_id", *(c.alias(n) for n, c in measurements(F.col("text")).items()))
    flat = measured.select("doc_id", *(F.col(c).cast("long").alias(c.split(".")[1]) for c in (
        "of_words.n_words", "of_words.word_chars", "of_words.n_repeat_words", "of_lines.n_lines", "of_lines.n_dup_lines",
    )), "n_symbols", "n_capitals")
    bits = [F.when(F.expr(test), F.lit(1 << place)).otherwise(0) for place, test in enumerate(rules.values())]
    failed = F.lit(0).cast("long")
    for bit in bits:
        failed = failed.bitwiseOR(bit)
    flat.withColumn("failed_rules", failed).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mask_of(names, rules: dict[str, str] = RULES) -> int:
    """The bits of the named rules."""
    places = {name: place for place, name in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of a policy's rules."""
    return F.col("failed_rules").bitwiseAND(mask_of(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that it alone removes.

    The ledger is first counted by failure bits, of which there are few
    combinations however many texts there are.
    """
    mask = mask_of(POLICIES[policy])
    combinations = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask_of([name])).cast("long").alias("bit")) for name in POLICIES[policy])))
    each = combinations.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    failing = F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0))
    alone = F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(failing.alias("n_failing"), alone.alias("n_removed_alone"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdicts of all documents under the base rules and the latest policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "rule-ledger"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_rules",
    )
