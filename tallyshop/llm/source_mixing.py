"""Sampling a corpus so that its tokens follow target shares of sources, languages and topics.

Token counts are summed by cell (source, language, topic). Iterative proportional
fitting scales the cells until each margin has its target shares, without asking
any cell for more tokens than it has. The ratio of a cell's fitted to its present
tokens is the chance with which each of its documents is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.common import free_name
from tallyshop.llm.words import slices, text_of, word_bounds
from tallyshop.sources.tables import read_table

MAX_CELLS = 1_000_000
KEPT_SHARE = 0.6
FLATTENING = 0.7
FIT_ROUNDS = 200
FIT_TOLERANCE = 1e-9
MARGINS = ("source", "lang", "topic")


def rake(
    tokens: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], kept_share: float = KEPT_SHARE
) -> np.ndarray:
    """The chance of each cell with which a sample of ``kept_share`` of all tokens has the target shares.

    ``margins[m][i]`` is cell i's level in margin m, ``targets[m]`` has the share of
    each level. Levels without tokens are skipped and the other targets scaled up. Where
    the targets ask for more than there is, the sample comes as close as it can.
    """
    cells = tokens / tokens.sum()
    most = cells / kept_share
    for _ in range(FIT_ROUNDS):
        moved = 0.0
        for levels, shares in zip(margins, targets, strict=True):
            now = np.bincount(levels, cells, minlength=len(shares))
            wanted = np.where(now > 0, shares, 0)
            factors = np.divide(wanted / wanted.sum(), now, out=np.zeros(len(now)), where=now > 0)
            moved = max(moved, np.abs(factors[now > 0] - 1).max())
            cells = np.minimum(cells * factors[levels], most)
        if moved < FIT_TOLERANCE:
            break
    return np.minimum(cells / most, 1)


def flattened(tokens: Mapping[object, float], power: float = FLATTENING) -> dict[object, float]:
    """Shares that favour rare levels: each level's tokens to a power below 1, scaled to sum to 1."""
    raised = {level: count**power for level, count in tokens.items() if count > 0}
    return {level: value / sum(raised.values()) for level, value in raised.items()}


def _with_tokens(docs: DataFrame, tokens: str) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = text_of(part.column("text"))
            begins, _ = word_bounds(text)
            counts = np.diff(np.searchsorted(begins, text.starts))
            yield pa.record_batch([*part.columns, pa.array(counts.astype(np.int64))], [*part.schema.names, tokens])

    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in docs.columns]
    return docs.mapInArrow(counted, ", ".join([*schema, f"{tokens} long"]))


def text_form() -> F.Column:
    """A topic for texts without one: the form they are written in."""
    text = F.coalesce("text", F.lit(""))
    return (
        F.when(text.contains("```") | text.rlike(r"[{};]\s*\n"), "code")
        .when(text.contains(" | "), "table")
        .when(text.rlike(r"(?m)^\s*([-*]|[0-9]+[.)])\s"), "list")
        .when(F.length(text) < 500, "note")
        .otherwise("prose")
    )


def mix_sources(
    docs: DataFrame, targets: Mapping[str, Mapping[object, float]] | None = None, topic: F.Column | None = None,
    kept_share: float = KEPT_SHARE, seed: int = 0,
) -> DataFrame:
    """A sample of about ``kept_share`` of the tokens of ``docs`` whose tokens follow the target shares, with each row's ``chance`` and ``tokens``.

    ``targets`` maps source, lang and topic to the share of each level; levels
    that it leaves out get no documents. A margin without targets gets its
    present shares flattened by the power 0.7. Null levels are a level of their
    own. Whether a document is drawn depends on its id and text alone, so repeated
    rows stay or go together. Texts without words weigh as one token. An empty
    table gives an empty sample. Columns named ``chance`` and ``tokens`` are replaced.
    """
    docs = docs.drop("chance", "tokens")
    names = {m: free_name(docs, f"{m}_level") for m in MARGINS}
    levels = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form() if topic is None else topic}
    size = free_name(docs, "token_count")
    sized = _with_tokens(docs, size).withColumns({names[m]: levels[m].cast("string") for m in MARGINS})
    sized = sized.withColumn(size, F.greatest(F.col(size), F.lit(1)))
    cells = sized.groupBy(*names.values()).agg(F.sum(size).alias("n")).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of source, language and topic; group rare sources first")
    chances = docs.sparkSession.createDataFrame(_chances(cells, names, targets or {}, kept_share), ", ".join([*(f"{n} string" for n in names.values()), "chance double"]))
    same = [sized[n].eqNullSafe(chances[n]) for n in names.values()]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    return (
        sized.join(F.broadcast(chances), same[0] & same[1] & same[2]).where(draw < F.col("chance"))
        .withColumn("tokens", F.col(size)).select(*docs.columns, "chance", "tokens")
    )


def _chances(cells, names: dict[str, str], targets: Mapping[str, Mapping[object, float]], kept_share: float) -> list[tuple]:
    if cells.empty:
        return []
    codes, shares = [], []
    for margin, name in names.items():
        column = cells[name].astype(object).where(cells[name].notna(), None)
        present = cells["n"].groupby(column, dropna=False).sum()
        present = {None if level != level else level: float(n) for level, n in present.items()}
        wanted = targets.get(margin) or flattened(present)
        order = {level: i for i, level in enumerate(present)}
        codes.append(np.array([order[level] for level in column]))
        shares.append(np.array([float(wanted.get(level, 0)) for level in present]))
        if not shares[-1].sum():
            raise ValueError(f"no {margin} of the targets occurs in the documents")
    chances = rake(cells["n"].to_numpy(float), codes, shares, kept_share)
    keys = [[None if x != x else x for x in cells[name]] for name in names.values()]
    return list(zip(*keys, chances.tolist(), strict=True))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a corpus with flattened shares of sources, languages and forms."""
    drawn = mix_sources(read_table(spark, tables_dir, "documents"))
    return drawn.select("doc_id", "source", "lang", "tokens", "chance")


def draw_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents drawn for the mixture, with their source, language, tokens and chance."""
    return mix_sources(docs)
