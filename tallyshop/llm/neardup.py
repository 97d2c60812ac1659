"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is the weighted set of its word shingles; a repeated one weighs up to twice as
much as others, so that a line pasted in many times doesn't hide the rest. Each shingle sends arrivals of a
Poisson process whose rate is its weight to random registers; a register keeps its
earliest arrival. A text stops early, once no later arrival can win a register.
The chance that two texts agree in a register is their probability Jaccard
similarity. Texts that agree in a band of registers are put next to each other by
one sort, in which the following bands break ties. Each is compared with the one
before it and with the first of the band. Copies edited in different places can be
like their original and yet unlike each other, so every group's members are then
compared with a few of its most central texts, those that share their other bands with
most texts. Groups that still hold several classes go on with their next central texts,
until that links few of them. The pairs of a round grow with the texts and not with the
square of a group. The texts of groups that hold several classes even then go through an
exact join: similar texts share one of their rarest shingles, so only those that do are
compared.

Before two shingle sets are fetched and compared, short marks of both tell how many
shingles they differ in at least. Most texts that are only just too different to be linked
go no further than that, and no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.common import components, release_finished, stored
from tallyshop.llm.words import distinct_in_rows, mixed, shingles_of, slices, text_of, words_of
from tallyshop.operators.joins import is_small
from tallyshop.session import fresh_dir, remove_dir
from tallyshop.sources.tables import read_table

SIMILARITY = 0.8
BROADCAST_PAIRS = 1_000_000
LEADERS = 4
COUNTED_TEXTS = 50_000  # so many texts tell which shingles are common; this affects speed only
WORTHWHILE = 0.01  # share of linked pairs from which on central texts lead another round
BLOCK_TEXTS = 1_000  # holders of one shingle that a task pairs with as many others
BANDS = 16
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
MARK_WORDS = 8  # 64-bit words of a set's marks
OUTLINE = "struct<size: bigint, marks: array<bigint>>"


def prob_min_hash(keys: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (row, register) of weighted sets given as (key, weight, row) entries; 0 where a row has none."""
    earliest = np.full((n_rows, registers), np.inf)
    winners = np.zeros(n_rows * registers, dtype=np.uint64)
    state, clock = keys.copy(), np.zeros(len(keys))
    while len(keys):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        clock = clock - np.log(((state >> np.uint64(12)) + np.uint64(1)) / 2**52) / weights
        alive = clock < earliest.max(axis=1)[rows]
        keys, weights, rows, state, clock = keys[alive], weights[alive], rows[alive], state[alive], clock[alive]
        place = rows.astype(np.int64) * registers + (mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest.ravel(), place, clock)
        won = earliest.ravel()[place] == clock
        winners[place[won]] = keys[won]
    return winners.reshape(n_rows, registers)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.reshape(len(signatures), BANDS, BAND_REGISTERS)
    out = np.zeros(bands.shape[:2], dtype=np.uint64)
    for k in range(BAND_REGISTERS):
        out = mixed(out * np.uint64(31) + bands[:, :, k] + np.uint64(k + 1))
    return out.view(np.int64)


def marks_of(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Marks of sets of 48-bit keys: a bit is set if an odd number of the row's keys fall on it.

    A key that only one of two sets has flips one bit, so two marks never differ in more
    bits than their sets do in keys.
    """
    marks = np.zeros(n_rows * MARK_WORDS, dtype=np.uint64)
    bits = mixed(keys) % np.uint64(64 * MARK_WORDS)
    np.bitwise_xor.at(marks, rows.astype(np.int64) * MARK_WORDS + (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    return marks.reshape(n_rows, MARK_WORDS).view(np.int64)


def _outlines(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.StructArray:
    """Size and marks of every row's set."""
    marks = marks_of(keys, rows, n_rows)
    lists = pa.ListArray.from_arrays(np.arange(0, marks.size + 1, MARK_WORDS, dtype=np.int32), marks.ravel())
    return pa.StructArray.from_arrays([pa.array(np.bincount(rows, minlength=n_rows)), lists], ["size", "marks"])


def _can_be_similar(one: Column, other: Column, similarity: float) -> Column:
    """Whether the marks of two sets leave room for so much similarity."""
    bits = [F.bit_count(one["marks"][i].bitwiseXOR(other["marks"][i])) for i in range(MARK_WORDS)]
    # Sets with a Jaccard similarity s differ in (1 - s) / (1 + s) of the sum of their sizes.
    return sum(bits[1:], bits[0]) <= (one["size"] + other["size"]) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its id, a digest of the text, its band keys (null if it has no words) and the outline of its shingle set."""
    for part in slices(batches, size=1 << 20):
        text = text_of(part.column("text"))
        words = words_of(text)
        keys, rows, counts = distinct_in_rows(*shingles_of(words)[:2])
        bands = _band_keys(prob_min_hash(keys, 2 - 1 / counts, rows, part.num_rows))
        digests = [hashlib.blake2b((x.as_py() or "").encode(), digest_size=16).digest() for x in part.column("text")]
        empty = np.diff(words.first) == 0
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel(), mask=pa.array(empty))
        columns = [part.column("doc_id"), pa.array(digests, pa.binary()), lists, _outlines(keys, rows, part.num_rows)]
        yield pa.record_batch(columns, ["doc_id", "digest", "bands", "outline"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from rows sorted by band key: each row with the one before it and with the first of its key."""
    last_key = last_id = first_id = None
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        ids = batch.column(2).to_numpy()
        if not len(ids):
            continue
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        new[0] = last_key is None or (keys[:, 0] != last_key).any()
        before = np.concatenate([ids[:1] if new[0] else [last_id], ids[:-1]])
        leader_at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
        leaders = np.where(leader_at >= 0, ids[leader_at], first_id if first_id is not None else 0)
        last_key, last_id, first_id = keys[:, -1], ids[-1], leaders[-1]
        a, b = np.concatenate([ids[~new], ids[~new]]), np.concatenate([before[~new], leaders[~new]])
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        keys, rows, _ = distinct_in_rows(*shingles_of(words_of(text_of(part.column("text"))))[:2])
        ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
        sets = [keys[ends[i] : ends[i + 1]].tobytes() for i in range(part.num_rows)]
        yield pa.record_batch([part.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def jaccard(one: bytes, other: bytes) -> float:
    """Share of common elements of two sorted sets of 64-bit keys."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return common / max(len(both) - common, 1)


def _linked_pairs(docs: DataFrame, pairs: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are at least so similar, stored below ``folder``."""
    pairs = stored(pairs, f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    # Few ids go to the texts; only beyond the bound do the texts move to them.
    wanted = F.broadcast(wanted) if is_small(pairs, BROADCAST_PAIRS) else wanted
    sets = docs.join(wanted, docs["doc_id"] == wanted["id"], "left_semi").mapInArrow(_shingle_sets, "id long, shingles binary")
    sets = sets.groupBy("id").agg(F.max("shingles").alias("shingles"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [jaccard(x.as_py(), y.as_py()) >= similarity for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    links = (
        pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "of_a"}), "a")
        .join(sets.withColumnsRenamed({"id": "b", "shingles": "of_b"}), "b")
        .select("a", "b", "of_a", "of_b").mapInArrow(linked, "a long, b long")
    )
    return stored(links, f"{folder}/links")


def _group_members(places: DataFrame) -> DataFrame:
    """(id, central, outline, group) of all texts that share a band; ``central`` grows with the sizes of all groups of a text."""
    grouped = places.select("id", "outline", F.xxhash64("band", "key").alias("group"))
    sizes = grouped.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    texts = grouped.join(sizes, "group").groupBy("id")
    texts = texts.agg(F.sum(F.log("n")).alias("central"), F.first("outline").alias("outline"), F.collect_list("group").alias("groups"))
    return texts.select("id", "central", "outline", F.explode("groups").alias("group"))


def rare_shingles(keys: np.ndarray, rows: np.ndarray, common: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Entries of each row's rarest shingles, and whether each is among its row's very rarest.

    Of two sets that are at least so similar, one of the very rarest shingles of the smaller
    is among the rarest of the larger, whatever order ``common``, from rare to common, gives.
    """
    place = np.zeros(len(keys), dtype=np.int64)
    if len(common):
        by_key = np.argsort(common)
        at = np.minimum(np.searchsorted(common[by_key], keys), len(common) - 1)
        place = np.where(common[by_key[at]] == keys, by_key[at] + 1, 0)
    order = np.lexsort((keys, place, rows))
    sizes = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    nth = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    n = sizes[rows]
    # A little less than the exact bounds, so that rounding loses no link.
    rare = nth <= n - np.ceil(similarity * n - 1e-6)
    rarest = nth <= n - np.ceil(2 * similarity / (1 + similarity) * n - 1e-6)
    return order[rare], rarest[rare]


def _sharing_rare_shingles(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of all ``texts`` (id, class) of different classes that can be so similar."""
    own = docs.join(texts, docs["doc_id"] == texts["id"]).select("doc_id", "text", "class")

    def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys = distinct_in_rows(*shingles_of(words_of(text_of(part.column("text"))))[:2])[0]
            yield pa.record_batch([pa.array(keys.view(np.int64))], ["shingle"])

    share = min(1.0, COUNTED_TEXTS / max(texts.count(), 1))
    counted = own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).mapInArrow(all_shingles, "shingle long")
    counted = counted.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 2").toPandas()
    common = counted.sort_values(["n", "shingle"])["shingle"].to_numpy(np.uint64)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, rows, _ = distinct_in_rows(*shingles_of(words_of(text_of(part.column("text"))))[:2])
            chosen, rarest = rare_shingles(keys, rows, common, similarity)
            of = pa.array(rows[chosen])
            outlines = _outlines(keys, rows, part.num_rows).take(of)
            columns = [pa.array(keys[chosen].view(np.int64)), part.column("doc_id").take(of), part.column("class").take(of), outlines, pa.array(rarest)]
            yield pa.record_batch(columns, ["shingle", "id", "class", "outline", "rarest"])

    holders = own.mapInArrow(rare, f"shingle long, id long, class long, outline {OUTLINE}, rarest boolean")
    lists = holders.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"), F.max("rarest").alias("any"))
    lists = lists.where("low <> high and any").select("shingle", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    # The holders of a common shingle meet block by block, so that no task pairs them all.
    held = holders.join(lists, "shingle").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    larger = held.select("shingle", F.col("block").alias("row"), every.alias("column"), F.struct("outline.size", "id", "class", "outline").alias("x"))
    smaller = held.where("rarest").select("shingle", every.alias("row"), F.col("block").alias("column"), F.struct("outline.size", "id", "class", "outline").alias("y"))
    met = larger.join(smaller, ["shingle", "row", "column"]).where("x.class <> y.class and x > y")
    met = met.where(F.col("y.size") >= F.col("x.size") * similarity - 1e-6)
    met = met.where(_can_be_similar(F.col("x.outline"), F.col("y.outline"), similarity))
    return met.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): every document's class of near duplicates, named by its smallest id.

    Two texts are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``; linked texts share a class. Equal texts
    always share one, also empty and null ones (these equal each other). A text
    of one to four words is one shingle. Rows
    without an id are left out; rows that repeat an id give one row, in the class
    of the id's smallest text digest.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    sketches = docs.mapInArrow(_sketches, f"doc_id long, digest binary, bands array<long>, outline {OUTLINE}")
    least = [F.min_by(c, "digest").alias(c) for c in ("bands", "outline")]
    sketches = sketches.groupBy("doc_id").agg(*least, F.min("digest").alias("digest"))
    sketches = stored(sketches, f"{folder}/sketches")
    copies = sketches.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("outline").alias("outline"))
    copies = stored(copies, f"{folder}/copies")
    members = sketches.select("doc_id", "digest")

    places = copies.where("bands is not null").select("id", "bands", "outline", F.posexplode("bands").alias("band", "key"))
    nth = lambda step: F.col("bands")[(F.col("band") + step) % BANDS]
    keyed = places.select("band", "key", nth(1).alias("second"), nth(2).alias("third"), "id")
    order = ["band", "key", "second", "third", "id"]
    pairs = (
        keyed.repartitionByRange(*order).sortWithinPartitions(*order)
        .select(F.col("band").cast("long"), "key", "id").mapInArrow(_neighbours, "a long, b long").distinct()
    )
    classes = components(_linked_pairs(docs, pairs, similarity, f"{folder}/0"), f"{folder}/0/classes")
    groups = stored(_group_members(places), f"{folder}/0/groups")
    for number in count(1):
        release_finished(spark)
        own = f"{folder}/{number}"
        grouped = groups.join(classes, "id", "left").select("id", "central", "outline", "group", F.coalesce("class_id", "id").alias("class"))
        # The most central text of each of a few random parts of a group leads it in this round.
        parts = grouped.groupBy("group", F.pmod(F.xxhash64("id"), F.lit(LEADERS)).alias("part"))
        parts = parts.agg(F.max(F.struct("central", "id", "class", "outline")).alias("leader"), F.min("class").alias("low"), F.max("class").alias("high"))
        leaders = parts.groupBy("group").agg(F.collect_list("leader").alias("leaders"), F.min("low").alias("low"), F.max("high").alias("high"))
        leaders = leaders.where("low <> high").select("group", "leaders")
        grouped = stored(grouped.join(leaders, "group"), f"{own}/groups")
        others = F.filter("leaders", lambda leader: leader["class"] != F.col("class"))
        pairs = grouped.select("id", "outline", F.explode(others).alias("leader"))
        pairs = pairs.where(_can_be_similar(F.col("outline"), F.col("leader.outline"), similarity))
        pairs = pairs.select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b"))
        # Leaders have met all members of other classes, so what follows can do without them.
        groups = grouped.where(~F.array_contains("leaders.id", F.col("id"))).select("id", "central", "outline", "group")
        more = _linked_pairs(docs, pairs.distinct(), similarity, own)
        met, linked = grouped.agg(F.coalesce(F.sum(F.size(others)), F.lit(0))).first()[0], more.count()
        if linked:
            classes = components(classes.select(F.col("id").alias("a"), F.col("class_id").alias("b")).union(more), f"{own}/classes")
        if linked <= WORTHWHILE * met:
            break
        remove_dir(spark, f"{folder}/{number - 1}")

    rest = groups.join(classes, "id", "left").select("id", "group", F.coalesce("class_id", "id").alias("class"))
    mixed_groups = rest.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    texts = stored(rest.join(mixed_groups, "group", "left_semi").select("id", "class").distinct(), f"{folder}/rest/texts")
    if not texts.isEmpty():
        more = _linked_pairs(docs, _sharing_rare_shingles(docs, texts, similarity), similarity, f"{folder}/rest")
        classes = components(classes.select(F.col("id").alias("a"), F.col("class_id").alias("b")).union(more), f"{folder}/rest/classes")
    return (
        members.join(copies.select("digest", "id"), "digest").join(classes, "id", "left")
        .select("doc_id", F.coalesce("class_id", "id").alias("class_id"))
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each class of near duplicates, the document with the smallest id stays."""
    extra = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("id_of_copy"))
    return docs.join(extra, docs["doc_id"] == extra["id_of_copy"], "left_anti")
