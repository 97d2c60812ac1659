"""Recognition of licence texts and notices by canonical digests.

Texts are compared without regard to case, white space, punctuation, copyright
lines and equivalent spellings. Each whole text, and each line as a text of its
own, gets the digest of its canonical words; a join with the digests of known
licences finds those that are equal from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.licence_texts import EQUIVALENT_WORDS, known_licences
from tallyshop.llm.words import PUNCTUATION, running_sums, slices, span_keys, text_of, words_of
from tallyshop.sources.tables import read_table


def _word_keys(words: list[str]) -> np.ndarray:
    return words_of(text_of(pa.array(words)), PUNCTUATION).keys


_FROM = _word_keys(list(EQUIVALENT_WORDS))
_TO = _word_keys(list(EQUIVALENT_WORDS.values()))[np.argsort(_FROM)]
_FROM = np.sort(_FROM)

#: A line that names the holder of the rights: a sign, or "copyright" with a sign, a year or a name after it. Wrapped
#: licence terms also have lines that begin with "copyright notice" or "COPYRIGHT HOLDERS"; those are no notices.
NOTICE_LINE = (
    r"(?dm)^[\h#*/;%!.<>{}-]*+(?:"
    r"©|(?i:\(c\))\h*+[12]\d{3}"
    r"|(?i:copyright)[\h:,]*+(?:©|(?i:\(c\))|[\[<{(]?(?:[12]\d{3}|(?i:year|yyyy|date)))"
    r"|Copyright\h++(?:by\h++)?(?!Holder|Owner|Notice|Licen|Law|Act\b|Statement)\p{Lu}"
    r"|(?i:all\h++rights\h++reserved)[\h.\r]*+$"
    r").*$"
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, digest, whole) of each text and each of its lines; blank ones have none."""
    for part in slices(batches):
        text = text_of(part.column("text"))
        words = words_of(text, PUNCTUATION)
        at = np.searchsorted(_FROM, words.keys)
        keys = np.where(np.take(_FROM, at, mode="clip") == words.keys, np.take(_TO, at, mode="clip"), words.keys)
        breaks = np.union1d(np.flatnonzero(text.data == 10), text.starts)
        line = np.searchsorted(breaks, words.begins, side="right")
        rows = words.rows
        sums, inverse = running_sums(keys)
        ids, digests, whole = [], [], []
        for groups, is_whole in ((rows, True), (line, False)):
            begins = np.flatnonzero(np.diff(groups, prepend=-1))
            digests.append(span_keys(sums, inverse, begins, np.append(begins, len(keys))[1:]).view(np.int64))
            ids.append(rows[begins])
            whole.append(np.full(len(begins), is_whole))
        yield pa.record_batch(
            [part.column("doc_id").take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(digests)), pa.array(np.concatenate(whole))],
            ["doc_id", "digest", "whole"],
        )


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence, whole_text, lines): the known licences that a document is, or has among its lines.

    ``known`` has (licence, text). ``whole_text`` says that the entire document is
    the licence, ``lines`` counts the lines that are it. Null and empty texts match
    nothing. Rows that repeat an id are taken together, also those without one.
    """
    schema = "doc_id long, digest long, whole boolean"
    texts = known.select(F.monotonically_increasing_id().alias("doc_id"), "licence", "text")
    unsigned = F.regexp_replace("text", NOTICE_LINE, "").alias("text")
    digests = texts.select("doc_id", unsigned).mapInArrow(_digests, schema).where("whole").join(texts, "doc_id")
    digests = digests.groupBy("digest").agg(F.min("licence").alias("licence"))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), unsigned).mapInArrow(_digests, schema).join(digests, "digest")
    return found.groupBy("doc_id", "licence").agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are, or quote on a line of their own, a well-known licence or licence notice."""
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    return find_licences(read_table(spark, tables_dir, "documents"), known)
