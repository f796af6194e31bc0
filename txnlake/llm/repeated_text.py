"""Removal of long passages that occur more than once, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts at another
place, in the same document or another one.

1. ``anchors`` cuts every text into stretches around equal anchors. A stretch that
   occurs twice as a whole is settled.
2. Stretches with equal anchors but different bytes are compared, each content
   once. They are dealt into shards by anchor; each shard sorts the suffixes of its
   texts and takes common prefixes of ``LENGTH`` bytes.
3. Where one anchor has more contents than a shard holds, they are spread over
   several. These shards hand over their different windows in sorted runs, and a
   merge finds by binary search which of them other shards have too.

All strings are judged on the texts as given. A null text counts as empty. Rows that
repeat a document, id included, are copies like any others. Offsets count UTF-8
bytes, and what is left may end inside a character.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.anchors import LENGTH, stretches
from txnlake.llm.hot_keys import join_hot
from txnlake.llm.suffix_array import repeated
from txnlake.session import new_run_dir, read_table

SHARD = 2_000_000  # bytes of text compared in one task, about
MERGE = 500_000  # windows merged in one task, about
TEXTS = 8_000_000  # bytes of text cut at once

STRETCHES = "array<struct<key:long,content:binary,start:long,length:long>>"


def _utf8(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def _stretches(texts: pa.Array) -> pa.Array:
    parts, counts, held, size = [], [np.zeros(1, np.int64)], [], 0
    for i, text in enumerate(texts):
        held.append(_utf8(text))
        size += len(held[-1])
        if size >= TEXTS or i == len(texts) - 1:
            key, content, at, start, length = stretches(held)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(key, pa.int64()), pa.array(content, pa.binary()), pa.array(start, pa.int64()), pa.array(length, pa.int64())],
                names=["key", "content", "start", "length"],
            ))
            counts.append(np.bincount(at, minlength=len(held)))
            held, size = [], 0
    if not parts:
        return pa.array([], pa.list_(pa.struct({"key": pa.int64(), "content": pa.binary(), "start": pa.int64(), "length": pa.int64()})))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.concat_arrays(parts))


def _cut_out(texts: pa.Array, places: pa.Array) -> pa.Array:
    rows = []
    for text, wanted in zip(texts, places.to_pylist(), strict=True):
        data = _utf8(text)
        rows.append([data[p["start"] : p["start"] + p["length"]] for p in wanted])
    return pa.array(rows, pa.list_(pa.binary()))


SPANS = "row binary, start long, length long"
_SPANS = pa.schema({"row": pa.binary(), "start": pa.int64(), "length": pa.int64()})
_RUN = pa.schema({"run": pa.int64(), "windows": pa.binary(), "rows": pa.list_(pa.binary()), "starts": pa.list_(pa.int64())})
FOUND = f"{SPANS}, run long, windows binary, rows array<binary>, starts array<long>"


def _compare(shard: pa.Table) -> pa.Table:
    """Spans that a shard's texts share. Of anchors that other shards hold too,
    also sorted runs of the different windows, each with its place if that is not
    settled yet."""
    texts = shard["text"].to_pylist()
    # Zero separates the texts, which have none after this, so no window reaches into the next one.
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    order, again, first = repeated(data, LENGTH)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    owner = np.searchsorted(starts, order, side="right") - 1
    inside = order + LENGTH < starts[owner + 1]
    order, again, first, owner = order[inside], again[inside], first[inside], owner[inside]
    once, runs = shard["n"].to_numpy() == 1, shard["runs"].to_numpy()
    rows, at = shard["row"].to_pylist(), shard["start"].to_numpy() - starts[:-1]

    hits = np.sort(order[again & once[owner]])
    cuts = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
    begin, end = hits[cuts], hits[np.append(cuts[1:] - 1, len(hits) - 1)] if len(hits) else hits
    who = np.searchsorted(starts, begin, side="right") - 1
    spans = pa.table({"row": pa.array([rows[w] for w in who], pa.binary()), "start": begin + at[who], "length": end - begin + LENGTH}, _SPANS)

    shared = np.flatnonzero(first & (runs[owner] > 0))
    view, settled, who, order = memoryview(data), (again | ~once[owner])[shared], owner[shared], order[shared]
    windows = np.array([hashlib.blake2b(view[p : p + LENGTH], digest_size=16).digest() for p in order.tolist()], "S16")
    by = np.argsort(windows)
    run = windows[by].view(">u4")[::4].astype(np.int64) * int(runs.max(initial=0)) >> 32 if len(by) else np.zeros(0, np.int64)
    handed = [
        {"run": r, "windows": windows[part].tobytes(), "rows": [None if settled[i] else rows[who[i]] for i in part], "starts": (order + at[who])[part]}
        for r, part in ((int(r), by[run == r]) for r in np.unique(run))
    ]
    return pa.concat_tables([spans, pa.Table.from_pylist(handed, _RUN)], promote_options="default")


def _merge(runs: pa.Table) -> pa.Table:
    """The windows of one range that more than one shard handed over."""
    windows = np.frombuffer(b"".join(runs["windows"].to_pylist()), "S16")
    merged = np.sort(windows)
    shared = np.searchsorted(merged, windows, side="right") - np.searchsorted(merged, windows, side="left") > 1
    found = pa.table({"row": pc.list_flatten(runs["rows"]), "start": pc.list_flatten(runs["starts"]), "length": np.full(len(windows), LENGTH)}, _SPANS)
    return found.filter(pc.and_(pa.array(shared), pc.is_valid(found["row"])))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row`` (see ``row_id``), ``start`` and ``length`` of spans that cover all
    bytes to remove; they may overlap."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-text")
    texts = docs.select(row_id().alias("row"), "text")
    texts.select("row", F.inline(F.arrow_udf(_stretches, STRETCHES)("text"))).write.parquet(f"{folder}/stretches")
    cut = spark.read.parquet(f"{folder}/stretches")

    cut.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "length")).alias("at")).select("key", "content", "n", "at.*").write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    whole = join_hot(cut.select("content", "row", "start", "length"), contents.where("n > 1").groupBy("content").agg(F.sum("n").alias("n")), "content", "n")

    keys = contents.groupBy("key").agg(F.count("*").alias("contents"), F.sum("length").alias("bytes")).where("contents > 1")
    shards = int((keys.agg(F.sum("bytes")).first()[0] or 0) // (SHARD // 2)) + 1
    parts = F.ceil(F.col("bytes") / (SHARD // 4))
    different = join_hot(contents, keys, "key", "contents").withColumn("parts", parts)
    shard = F.pmod(F.xxhash64("key", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("content"), "parts"))), F.lit(shards))
    spread = keys.where(parts > 1).agg(F.sum("bytes")).first()[0] or 0
    runs = F.when(F.col("parts") > 1, spread // MERGE + 1).otherwise(0)
    fields = ("start", "length", "n", "runs", "shard")
    places = different.withColumn("shard", shard).withColumn("runs", runs).groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("places"))
    wanted = texts.join(places, "row").select("row", "places", F.arrow_udf(_cut_out, "array<binary>")("text", "places").alias("texts"))
    laid = wanted.select("row", F.inline(F.arrays_zip("places", "texts"))).select("row", *(f"places.{f}" for f in fields), F.col("texts").alias("text"))
    laid.groupBy("shard").applyInArrow(_compare, FOUND).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    merged = found.where("run is not null").groupBy("run").applyInArrow(_merge, SPANS)
    columns = ("row", "start", "length")
    return whole.select(*columns).union(found.where("run is null").select(*columns)).union(merged)


def row_id() -> Column:
    """Names a row of documents by its id and text."""
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    return F.substring(F.unhex(F.md5(named.cast("binary"))), 1, 12)


KEPT = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"


def _keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cut in zip(texts, spans, strict=True):
        data = _utf8(text)
        kept, at, n = [], 0, 0
        for span in sorted((s["start"], s["start"] + s["length"]) for s in cut.as_py() or ()):
            if span[0] > at or not n:
                kept.append(data[at : span[0]])
                n += 1
            at = max(at, span[1])
        kept = b"".join([*kept, data[at:]])
        rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n, "kept": kept})
    return pa.array(rows, pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept`` (the other bytes) for every row."""
    spans = repeated_spans(docs).groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    cut = docs.select("doc_id", "text", row_id().alias("row")).join(spans, "row", "left")
    return cut.select("doc_id", F.arrow_udf(_keep, KEPT)("text", "spans").alias("k")).select("doc_id", "k.*")


def repeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of the rest."""
    found = remove_repeated(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
