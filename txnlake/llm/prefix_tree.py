"""The tree of beginnings that conversations share.

Every distinct sequence of first turns is a node. A node tells how many
conversations start with it and how many words a cache of shared beginnings
saves below it.

1. Equal conversations collapse into one weighted sequence with the list of its
   members, which is hashed piece by piece and never held as a whole.
2. Sequences that are proper prefixes of others drop out by an anti join; the
   rest are the leaves.
3. The prefixes of all weighted sequences are added up by node. A node is named
   after its smallest member, so along one sequence the nodes of its own name are
   the last ones; sums over distinct nodes need only know where these begin.

Conversations without an id take no part. One without turns ends at the root. A
null role or text counts as empty. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.hot_keys import join_hot
from txnlake.session import new_run_dir

PIECE = 4_096  # ids of an end list that are put together at once

PATH = "struct<keys:array<binary>,words:array<long>>"
SEQUENCE = f"conv_id long, weight long, ends_sha256 string, path {PATH}"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: pa.Array) -> pa.Array:
    """For each conversation, a digest of every prefix and the words up to there."""
    rows = []
    for conversation in turns.to_pylist():
        keys, words = [b""], [0]
        for turn in conversation or ():
            role, text = ((turn[c] or "").encode("utf-8", "surrogatepass") for c in ("role", "text"))
            keys.append(hashlib.blake2b(b"%b%d:%b%b" % (keys[-1], len(role), role, text), digest_size=16).digest())
            words.append(words[-1] + len(text.split()))
        rows.append({"keys": keys, "words": words})
    return pa.array(rows, pa.struct({"keys": pa.list_(pa.binary()), "words": pa.list_(pa.int64())}))


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from the pieces of its end list, which come in order."""
    schema = pa.schema({"conv_id": pa.int64(), "weight": pa.int64(), "ends_sha256": pa.string(), "path": pa.struct({"keys": pa.list_(pa.binary()), "words": pa.list_(pa.int64())})})
    last, digest, row = None, None, None
    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            listed = ",".join(map(str, piece["ids"])).encode()
            if piece["key"] == last:
                digest.update(b"," + listed)
                row["weight"] += len(piece["ids"])
                continue
            if row:
                done.append(row | {"ends_sha256": digest.hexdigest()})
            last, digest = piece["key"], hashlib.sha256(listed)
            row = {"conv_id": piece["ids"][0], "weight": len(piece["ids"]), "path": piece["path"]}
        yield pa.RecordBatch.from_pylist(done, schema)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest()}], schema)


def weighted_sequences(chats: DataFrame) -> DataFrame:
    """Equal conversations as one row: the smallest ``conv_id``, their number
    ``weight``, the digest of their ids and the path of their prefixes."""
    paths = chats.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.arrow_udf(_paths, PATH)("turns").alias("path"))
    pieces = paths.groupBy(F.element_at("path.keys", -1).alias("key"), F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids"), F.any_value("path").alias("path")
    )
    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(_join_pieces, SEQUENCE)


def _parents(nodes: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and the parent's name of every node but the root."""
    own = nodes.where("depth > top").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"))
    tops = nodes.where("depth = top and depth > 0").select("conv_id", "depth", "parent")
    children = tops.groupBy("parent").agg(F.count("*").alias("n"))
    named = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")).join(children, "parent")
    return own.union(join_hot(tops, named, "parent", "n").select("conv_id", "depth", "parent_conv_id"))


def prefix_tree(chats: DataFrame) -> DataFrame:
    """The nodes over ``chats`` (one row per ``conv_id``, ``turns`` with role and
    text): smallest member, depth, parent's smallest member, numbers of members,
    children and leaves below, words saved below, and a digest of the ids that
    end there."""
    spark = chats.sparkSession
    folder = new_run_dir(spark, "prefix-tree")
    weighted_sequences(chats).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences").select("conv_id", "weight", "ends_sha256", "path.*").withColumn("end", F.element_at("keys", -1))

    proper = sequences.select(F.explode(F.slice("keys", F.lit(1), F.size("keys") - 1)).alias("end")).distinct()
    leaves = sequences.join(proper, "end", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    named = sequences.select("conv_id", F.posexplode("keys").alias("depth", "key")).groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"))
    tops = named.groupBy("conv_id").agg(F.min("depth").alias("top"))

    length, total = F.size("keys") - 1, F.element_at("words", -1)

    def words_from(depth):
        return total - F.coalesce(F.get("words", depth - 1), F.lit(0))

    steps = F.transform("keys", lambda key, d: F.struct(
        d.alias("depth"), key.alias("key"), F.get("keys", d - 1).alias("parent"),
        (F.col("weight") * words_from(d)).alias("read"),
        F.when(F.col("top").isNull(), 0).otherwise(words_from(F.greatest(d, "top"))).alias("stored"),
        F.when(d == length, F.col("ends_sha256")).alias("ends_sha256"),
    ))
    prefixes = sequences.join(tops, "conv_id", "left").join(leaves, "conv_id", "left").select("conv_id", "weight", "leaf", "top", F.inline(steps))
    prefixes.groupBy("key").agg(
        F.min(F.struct("conv_id", "top")).alias("first"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        (F.sum("read") - F.sum("stored")).alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"),
    ).select("key", "first.*", "depth", "parent", "n_convs", "n_leaves", "saved_tokens", "ends_sha256").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    return nodes.join(children, "key", "left").join(_parents(nodes), ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens", "ends_sha256",
    )
