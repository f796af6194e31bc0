"""Sharding along a Hilbert curve.

Each document's size, language and source are quantised to a grid, languages and
sources by their rank among all rows in alphabetical order; documents are ordered by where the curve visits their cell and the order is cut into runs of
equal length. Neighbours on the curve are neighbours in every dimension, so each
shard covers small ranges of all of them and readers can skip whole files by the
smallest and largest value that a file states.

Nulls have a place on the grid of their own, below all values. Rows of one cell
are ordered by a hash of the text, so equal texts lie together; repeated rows are
placed like any others.
"""

from __future__ import annotations

from collections.abc import Callable
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import new_run_dir, read_table

SHARDS = 16
BITS = 6  # of each dimension


def curve_index(points: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Where the Hilbert curve visits each grid point. ``points`` has an array
    for each dimension, of whole numbers from 0 to ``2**bits - 1``; the method
    is Skilling's (2004)."""
    x = [np.array(p, dtype=np.int64) for p in points]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ flip) >> bit) & 1
    return index


def _value(name: str, skip: int = 0) -> Column:
    """Seven bytes of a string after the first ``skip``, as a number in the same order."""
    part = F.substring(F.col(name).cast("string").cast("binary"), skip + 1, 7)
    return F.conv(F.hex(F.rpad(part, F.lit(7), F.lit(b"\0"))), 16, 10).cast("long")


def value_bounds(docs: DataFrame, names: list[str]) -> dict[str, tuple[Column, list[int]]]:
    """For each string column, its values as numbers and the bounds that cut them into
    ranges of about equally many rows. Bytes that all values begin with are skipped."""
    texts = [F.col(n).cast("string").cast("binary") for n in names]
    ends = docs.agg(*[f(t) for t in texts for f in (F.min, F.max)]).first()
    shared = [commonprefix([bytes(v or b"") for v in ends[2 * i : 2 * i + 2]]) for i in range(len(names))]
    values = [_value(n, 0 if ends[2 * i] == ends[2 * i + 1] else len(shared[i])) for i, n in enumerate(names)]
    cuts = [k / ((1 << BITS) - 1) for k in range(1, (1 << BITS) - 1)]
    found = docs.agg(*[F.percentile_approx(v, cuts) for v in values]).first()
    return {n: (v, list(f or [])) for n, v, f in zip(names, values, found)}


def _curve_over(bounds: list[list[int]]) -> Callable[[pa.Array, pa.Array, pa.Array], pa.Array]:
    def curve(size: pa.Array, *values: pa.Array) -> pa.Array:
        places = [np.where(v.is_null(), 0, 1 + np.searchsorted(b, v.fill_null(0))) for v, b in zip(values, bounds)]
        return pa.array(curve_index([size.to_numpy(zero_copy_only=False), *places]), pa.int64())

    return curve


def cut_order(ordered: DataFrame, total: int, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with their ``position`` (a long) in an
    order of ``total`` rows."""
    first = f"(bigint(shard) * {total} + {shards - 1}) div {shards}"  # the first position that falls into the shard
    return ordered.withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)})")).withColumn("slot", F.expr(f"position - {first}"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and one more), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, for every row. Shards
    differ by one row at most.

    The order is cut by position, which needs no task to see more than one
    range of it: ranges are sorted and written, then counted.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'shards')}/ordered"
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + 1
    octave = F.least(F.floor(F.log2(size) * 3), F.lit((1 << BITS) - 1)).cast("int")
    (lang, lang_bounds), (source, source_bounds) = value_bounds(docs, ["lang", "source"]).values()
    curve = F.arrow_udf(_curve_over([lang_bounds, source_bounds]), "long")(octave, lang, source)
    placed = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), curve.alias("curve"))
    order = ["curve", "text_crc32", "size", "doc_id"]
    ranges = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)

    ordered = spark.read.parquet(path).withColumn("range", F.shiftright("row", 33))
    counts = {r["range"]: r["count"] for r in ordered.groupBy("range").count().collect()}
    before, total = [], 0
    for k in sorted(counts):
        before.append((k, total))
        total += counts[k]
    offsets = spark.createDataFrame(before, "range long, before long")
    position = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)
    placed = ordered.join(offsets, "range").withColumn("position", position)
    return cut_order(placed, total, shards).select("doc_id", "size", "text_crc32", "shard", "slot", "curve")


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, for files that prune by size,
    language and source together."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
