"""The tree of shared beginnings of conversations, with what reusing them would save.

Equal conversations are collapsed first: each distinct sequence of turns carries its
number of conversations, the smallest of their ids and a digest of all of them.
Everything else is worked out on these weighted sequences. Their prefixes are the
tree's nodes; sequences that are no proper prefix of another, found by an anti-join,
are its leaves. Sums over subtrees come from the sequences as well: each node
belongs to the sequence of its smallest conversation, so a sequence adds the values
of its own nodes to all their ancestors, which lie on its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyshop.session import fresh_dir

_BLOCK_BITS = 16


@F.pandas_udf(T.ArrayType(T.StringType()))
def _prefix_keys(turns: pd.Series) -> pd.Series:
    """A key for each prefix of a list of turn digests, the empty prefix first."""

    def keys(own):
        out = [""]
        for turn in own:
            out.append(hashlib.blake2b((out[-1] + turn).encode(), digest_size=16).hexdigest())
        return out

    return turns.map(keys)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sums_to_end(values: pd.Series) -> pd.Series:
    """For each place of a list, the sum from there to the end."""
    return values.map(lambda own: np.cumsum(own[::-1])[::-1])


def _id_digests(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's comma-joined ids, from sorted blocks of them; the ids are never held together."""
    now, digest = None, hashlib.sha256()
    for block in blocks:
        done = []
        for sequence, ids in zip(block.column("sequence").to_pylist(), block.column("ids"), strict=True):
            if sequence == now:
                digest.update(b",")
            else:
                done.append((now, digest.hexdigest()))
                now, digest = sequence, hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*done, strict=True)] or [pa.array([], pa.string())] * 2, ["sequence", "ends_sha256"])
    yield pa.record_batch([pa.array([now], pa.string()), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])


def weighted_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, n, ends_sha256, path): each distinct sequence of turns, with the conversations that consist of it.

    ``path`` has a struct (node, parent, size) for each prefix, from the empty one
    on; ``size`` is the length of its last text in bytes.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(" ", F.length(role), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    own = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    own = own.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"))
    own = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct().join(own, "conv_id", "left")
    own = own.withColumn("sequence", F.md5(F.array_join("digests", "").cast("binary"))).na.fill("", ["sequence"])
    folder = fresh_dir(spark, "conversations")
    own.write.parquet(folder)
    own = spark.read.parquet(folder)

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = own.groupBy("sequence", F.shiftright("conv_id", _BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    blocks = blocks.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids")
    ends = blocks.mapInArrow(_id_digests, "sequence string, ends_sha256 string").where("sequence is not null")
    counted = own.groupBy("sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).join(ends, "sequence")
    once = own.drop("sequence").join(counted, "conv_id")
    once = once.withColumn("keys", _prefix_keys(F.coalesce("digests", F.array().cast("array<string>"))))
    step = lambda key, i: F.struct(key.alias("node"), F.get("keys", i - 1).alias("parent"), F.coalesce(F.get("sizes", i - 1), F.lit(0)).alias("size"))
    return once.select("conv_id", "n", "ends_sha256", F.transform("keys", step).alias("path"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations: a node of their tree.

    ``turns`` has (conv_id, turn, role, text); ``conversations`` has the ``conv_id``
    of all conversations, as some may have no turn. A node is named by the smallest
    conversation that starts with it and its ``depth`` in turns; the root is the
    empty beginning. ``n_convs`` conversations start with it, ``ends_sha256`` is the
    digest of the ids of those that end there. ``n_leaves`` and ``saved_tokens`` cover
    its subtree: longest sequences, and bytes of text that need not be read again if
    every node is read once.

    Turns follow their numbers, null first; turns with the same number follow a digest
    of role and text. Null roles and texts count as empty, rows without ``conv_id``
    are left out and repeated rows are turns of their own. Without conversations
    there are no rows. A conversation's turns, as digests, must fit into one task.
    """
    spark, folder = turns.sparkSession, fresh_dir(turns.sparkSession, "conversation-tree")
    weighted_sequences(turns, conversations).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")

    prefixes = sequences.select("conv_id", "n", "ends_sha256", F.size("path").alias("length"), F.posexplode("path").alias("depth", "at"))
    inner = F.col("depth") + 1 < F.col("length")
    nodes = prefixes.groupBy("at.node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.max(inner).alias("inner"), F.max(F.when(~inner, F.col("ends_sha256"))).alias("ends_sha256"),
        F.min("depth").cast("long").alias("depth"), F.min("at.parent").alias("parent"), F.min("at.size").alias("size"),
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    last = sequences.select("conv_id", F.element_at("path", -1)["node"].alias("node"))
    leaves = last.join(nodes.where("inner"), "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A sequence's own nodes are its deepest ones, without a gap.
    own = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))).alias("own"))
    adding = sequences.select("conv_id", "path.node").join(own, "conv_id").join(leaves, "conv_id", "left")
    adding = adding.select("node", "leaf", F.col("own")[0]["depth"].alias("first"), _sums_to_end("own.saved").alias("sums"))
    step = lambda node, i: F.struct(
        node.alias("node"),
        F.get("sums", F.greatest(i - F.col("first"), F.lit(0)).cast("int")).alias("saved"),
        ((i + 1 >= F.col("first")) & (i + 1 < F.size("node"))).cast("long").alias("children"),
    )
    sums = adding.select("leaf", F.explode(F.transform("node", step)).alias("at")).groupBy("at.node").agg(
        F.sum("at.children").alias("n_children"), F.count("leaf").alias("n_leaves"), F.sum("at.saved").alias("saved_tokens")
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
