"""How the sources of a language differ in their words, audited by cells of equal counts.

A term's share in a source depends on nothing but two counts: how often it occurs
there and what it is compared with. Millions of terms have few distinct pairs of
counts, so terms are grouped into cells by those pairs, the divergence is worked out
once per cell, and cells are ranked by value with the number of their terms. Only
the cells that reach a report are expanded into terms again. All arithmetic is on
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshop.llm.words import slices, text_of, word_bounds
from tallyshop.session import fresh_dir
from tallyshop.sources.tables import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
_SCALE = 1_000_000_000
_SLICE_BYTES = 1 << 23
#: Terms are runs of letters A-Z and of all characters beyond ASCII.
_APART = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _terms(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased terms of a slice's texts, and each one's row."""
    text = text_of(part.column("text"))
    begins, ends = word_bounds(text, _APART)
    offsets = np.zeros(len(begins) + 1, dtype=np.int32)
    np.cumsum(ends - begins, out=offsets[1:])
    letters = text.data[~np.take(_APART, text.data)]
    terms = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return terms, np.searchsorted(text.starts, begins, side="right") - 1


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, per language and source, a slice of texts at a time."""
    for part in slices(batches, size=_SLICE_BYTES):
        found, rows = _terms(part)
        found = found.dictionary_encode()
        groups = [part.column(c).dictionary_encode() for c in ("lang", "source")]
        lang, source = (g.indices.to_numpy().astype(np.int64) for g in groups)
        group = lang * len(groups[1].dictionary) + source
        size = max(len(found.dictionary), 1)
        in_rows, counts = np.unique(rows * size + found.indices.to_numpy(), return_counts=True)
        keys, place = np.unique(group[in_rows // size] * size + in_rows % size, return_inverse=True)
        n, docs = np.bincount(place, counts, len(keys)).astype(np.int64), np.bincount(place, minlength=len(keys))
        of, sources = keys // size, max(len(groups[1].dictionary), 1)
        yield pa.record_batch(
            [
                groups[0].dictionary.take(pa.array(of // sources)), groups[1].dictionary.take(pa.array(of % sources)),
                found.dictionary.take(pa.array(keys % size)), pa.array(n), pa.array(docs),
            ],
            ["lang", "source", "term", "n", "docs"],
        )


def _share(count: str, total: str) -> Column:
    """A term's smoothed share in billionths; counts are widened, as a billion times one may not fit a long."""
    return F.expr(f"1 + ({_SCALE} * (cast({count} as decimal(20, 0)) + 1)) div ({total} + n_terms)")


def _ranked_terms(terms: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each (lang, source) that are commoner there than in the language."""
    group = ["lang", "source"]
    terms = terms.select("lang", "term", "lang_n", F.inline("holders"))
    cells = terms.groupBy(*group, "n", "lang_n").agg(F.count("*").alias("members")).join(sizes, group)
    cells = cells.withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where("p > q")
    cells = cells.select(*group, "n", "lang_n", "members", F.expr("((p - q) * (p - q)) div q").alias("value")).checkpoint()
    values = cells.groupBy(*group, "value").agg(F.sum("members").alias("members"))
    downwards = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = values.withColumn("place", F.row_number().over(downwards)).where(F.col("place") <= top)
    above = F.sum("members").over(downwards.rowsBetween(Window.unboundedPreceding, -1))
    values = values.withColumn("above", F.coalesce(above, F.lit(0))).where(F.col("above") < top)
    reported = cells.join(values.select(*group, "value", "above"), [*group, "value"]).select(*group, "n", "lang_n", "value", "above")
    equal = Window.partitionBy(*group, "value", "above").orderBy("term")
    # At most ``top`` values of each source are reported, so their cells are few.
    expanded = terms.join(F.broadcast(reported), [*group, "n", "lang_n"]).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= top)
    ranked = expanded.withColumn("rank", F.col("above") + F.col("place")).where(F.col("rank") <= top)
    return ranked.select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", F.col("rank").cast("int").alias("rank"))


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What ``_share`` gives, by long division in steps that fit 64 bits."""
    whole, rest = np.divmod(counts + 1, totals)
    for step in (10_000, _SCALE // 10_000):
        digits, rest = np.divmod(rest * step, totals)
        whole = whole * step + digits
    return 1 + whole


def _ranked_pairs(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every other source of each source's language, by the divergence summed over all kept terms.

    Terms with the same count in every source form a cell. The sources' names and
    sizes go to every task: they are far fewer than the result's rows, one for each
    pair of them.
    """
    known: dict[str, dict[str, int]] = {}
    for row in sizes.where("n_terms > 0").toLocalIterator():
        known.setdefault(row.lang, {})[row.source] = row.total + row.n_terms

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (piece for batch in batches for lang in known for piece in (batch.filter(pc.equal(batch.column("lang"), lang)),) if piece.num_rows):
            lang, of = part.column("lang")[0].as_py(), part.column("holders")
            names, totals = pa.array(known[lang], pa.string()), np.array([*known[lang].values()])
            rows = np.repeat(np.arange(len(of)), of.value_lengths().to_numpy())
            counts = np.zeros((len(of), len(names)), dtype=np.int64)
            counts[rows, pc.index_in(of.flatten().field("source"), names).to_numpy()] = of.flatten().field("n").to_numpy()
            shares, members = _shares(counts, totals), part.column("members").to_numpy()
            for at, source in enumerate(known[lang]):
                apart = shares[:, at, None] - shares
                values = members @ (apart * apart // shares)
                yield pa.record_batch([pa.repeat(lang, len(names)), pa.repeat(source, len(names)), names, pa.array(values)], ["lang", "source", "item", "value"])

    cells = terms.groupBy("lang", "holders").agg(F.count("*").alias("members"))
    values = cells.mapInArrow(summed, "lang string, source string, item string, value long")
    values = values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    every = pairs.join(values, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return every.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by how far their term shares
    lie from the source's own; part ``term`` lists the ``top`` terms that are
    commoner in the source than in its language. Each language keeps the terms that
    at least ``min_documents`` of its rows hold. Null texts, languages and sources
    count as empty strings; repeated rows count each time. Equal values rank by
    item in byte order. A source without any term still has its pairs. An empty
    table gives no row.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Slices are counted already, so one shuffle by term serves both groupings.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    held = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("holders")
    )
    held.where(F.col("docs") >= min_documents).drop("docs").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    totals = terms.select("lang", F.inline("holders")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("n_terms"))
    sizes = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sizes.na.fill(0, ["total", "lang_total", "n_terms"]).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    return _ranked_pairs(terms, sizes).unionByName(_ranked_terms(terms, sizes, top))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of all documents apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
