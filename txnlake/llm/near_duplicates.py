"""Near-duplicate documents by SetSketch registers.

Two documents are linked if their five-word shingle sets (``sketches``) have a
Jaccard similarity of 0.85 or more; linked documents form components.

1. One pass sketches every text. Documents with equal sets become one class.
2. Bands of registers put similar classes into common buckets: 24 bands of 6
   registers miss a pair at the threshold with a chance of about 1 in 80,000.
   Buckets with the same members in several bands count once.
3. Each bucket is compared where it lies. The likelihood of the registers rules
   pairs out, the full sets confirm the others, and pairs that are already
   connected are skipped, so a bucket returns fewer links than it has members.
   Buckets over ``BLOCK`` members are compared block against block.
4. Components are joined across buckets.

Texts without words are linked with nothing. Rows without a doc_id take no part:
they are kept and have no component. Rows that repeat a doc_id share its fate.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.components import connected_components
from txnlake.llm.sketches import REGISTERS, at_least, registers, shingles
from txnlake.session import new_run_dir, read_table

PERCENT = 85
ROWS = 6  # registers in a band
MARGIN = 0.15  # five standard errors of the estimate
BLOCK = 1_000


SKETCH = "struct<n_shingles:long,set_id:binary,registers:binary>"


def _sketch(texts: pa.Array) -> pa.Array:
    sets = map(shingles, (t.as_py() for t in texts))
    rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), registers(s).tobytes()) for s in sets]
    n, ids, regs = zip(*rows, strict=True) if rows else ((), (), ())
    columns = [pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(regs, pa.binary())]
    return pa.StructArray.from_arrays(columns, names=["n_shingles", "set_id", "registers"])


def _full_set(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py()).tobytes() for t in texts], pa.binary())


def link_bucket(ids: list[int], sketches: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect whatever is linked within a bucket."""
    n, links = len(ids), []
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    own, group = np.zeros(flat.max() + 1, dtype=bool), np.arange(n)
    for i in range(n - 1):
        other = np.flatnonzero(group != group[i])
        other = other[(other > i) & (100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i]))]
        other = other[at_least(percent / 100 - MARGIN, sketches[other], sketches[i], sizes[other], sizes[i])]
        if not len(other):
            continue
        mine = flat[starts[i] : starts[i] + sizes[i]]
        own[mine] = True
        shared = np.array([np.count_nonzero(own[flat[starts[j] : starts[j] + sizes[j]]]) for j in other.tolist()])
        own[mine] = False
        for j in other[100 * shared >= percent * (sizes[other] + sizes[i] - shared)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((ids[i], ids[j]))
    return links


def _link_buckets(bucket: pa.Table) -> pa.Table:
    bucket = bucket.sort_by("id")
    sketches = np.frombuffer(b"".join(bucket["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in bucket["full_set"].to_pylist()]
    links = link_bucket(bucket["id"].to_pylist(), sketches, sets)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable
    over links) and ``kept`` (whether the document is that one), for every row."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.arrow_udf(_sketch, SKETCH)("text").alias("s")).select("doc_id", "s.*").write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")

    classes = (
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.min("registers").alias("registers"))
    )
    width = 2 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // ROWS - 1)), lambda b: F.xxhash64(b, F.substring("registers", b * width + 1, F.lit(width))))
    banded = classes.select("id", F.explode(bands).alias("band"))
    member = F.xxhash64("id").cast("decimal(38,0)")
    buckets = (
        banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(member).alias("members"))
        .where("n > 1").groupBy("n", "members").agg(F.min("band").alias("band"))
    )
    banded.join(buckets, "band").select("id", "band", "n").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Joined alike at every size: a broadcast of the ids would only suit small corpora.
    wanted = members.select("id").distinct().hint("merge")
    sets = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi").select("id", F.arrow_udf(_full_set, "binary")("text").alias("full_set"))
    full = sets.dropDuplicates(["id"]).join(classes.select("id", "registers"), "id")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.hash("id"), blocks)
    laid = members.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    laid = laid.select("id", "band", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    links = laid.join(full, "id").groupBy("band", "i", "j").applyInArrow(_link_buckets, "a long, b long")
    found = connected_components(links, f"{folder}/links")

    named = classes.select("set_id", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("set_id", F.coalesce("component", "id").alias("component_id"))
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketched.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
        .select("doc_id", "n_shingles", alone.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without the near copies of others: one stays of each
    component, the one with the smallest doc_id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component and survivor of every document, to train on each text once."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
