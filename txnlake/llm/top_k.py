"""Exact nearest vectors by inner product, with a pivot table.

Distances from every vector to a set of pivots are computed once. By the triangle
inequality, the largest difference between a query's and a candidate's distance to
a pivot bounds how near they can be, and so bounds their inner product from above.
Candidates are evaluated in order of that bound until it falls below the k-th best
product found; what is left cannot enter the result.

Components are compared as ``floor(256 * x)``, so products are whole numbers.
Vectors that are null, empty, or hold a null or non-finite component take no part,
nor do pairs of different lengths. A query is never its own result; other rows
with an equal vector are. Ties go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.session import read_table

K = 5
PIVOTS = 32
QUERIES = 512  # in a block
CANDIDATES = 4_096  # in a block
STEP = 64  # candidates evaluated first; then twice as many each time
BLOCK = "dim int, ids binary, vectors binary"
HITS = "query_id long, vec_id long, score long"


def _pack(size: int):
    """Blocks of up to ``size`` vectors of one length, in the order they come."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, bytes]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            rows = waiting.pop(dim)
            ids = np.array([i for i, _ in rows], dtype=np.int64).tobytes()
            columns = [pa.array([dim], pa.int32()), pa.array([ids], pa.binary()), pa.array([b"".join(v for _, v in rows)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["dim", "ids", "vectors"])

        for batch in batches:
            for vec_id, x in zip(batch["vec_id"].to_pylist(), batch["x"], strict=True):
                x = np.floor(256 * x.values.to_numpy(zero_copy_only=False))
                waiting.setdefault(len(x), []).append((vec_id, x.tobytes()))
                if len(waiting[len(x)]) == size:
                    yield block(len(x))
        for dim in list(waiting):
            yield block(dim)

    return pack


def search_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int = K) -> Iterator[tuple[int, int, int]]:
    """The best ``k`` candidates of each query within one block."""
    spread = np.linspace(0, len(c) - 1, min(PIVOTS, len(c))).astype(int)
    pivots = c[spread]

    def to_pivots(x: np.ndarray) -> np.ndarray:
        squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    table, own = np.ascontiguousarray(to_pivots(c).T), to_pivots(q)
    norms = (c * c).sum(axis=1)
    for i, query in enumerate(q):
        nearest = np.abs(table - own[i][:, None]).max(axis=0)
        bound = (norms + query @ query - nearest * nearest) / 2 + 1e-3
        order = np.argsort(-bound)
        best = np.zeros((0, 2), dtype=np.int64)  # score, id
        at, step = 0, STEP
        while at < len(order) and (len(best) < k or bound[order[at]] >= best[-1, 0]):
            now = order[at : at + step]
            at, step = at + step, 2 * step
            now = now[c_ids[now] != q_ids[i]]
            scores = np.rint(c[now] @ query).astype(np.int64)
            if len(best) == k:
                now, scores = now[scores >= best[-1, 0]], scores[scores >= best[-1, 0]]
            best = np.concatenate([best, np.stack([scores, c_ids[now]], axis=1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        for score, vec_id in best.tolist():
            yield int(q_ids[i]), vec_id, score


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, q_ids, q, c_ids, c = (batch[n][row].as_py() for n in ("dim", "q_ids", "q", "ids", "vectors"))
                sets = [np.frombuffer(x, dtype=np.float64).reshape(-1, dim) for x in (q, c)]
                found = list(search_block(np.frombuffer(q_ids, dtype=np.int64), sets[0], np.frombuffer(c_ids, dtype=np.int64), sets[1], k))
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest
    inner products of each query row of ``vectors`` (vec_id, embedding) with
    all other rows.

    Queries and candidates are packed into blocks where they lie. Each query
    block goes to every lane, each candidate block to one, so the pairs of
    blocks spread over the cluster and no task holds more than two blocks.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"), is_query.alias("is_query"))
    lanes = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    candidates = usable.select("vec_id", "x").mapInArrow(_pack(CANDIDATES), BLOCK).withColumn("lane", F.pmod(F.hash("ids"), F.lit(lanes)))
    queries = usable.where("is_query").select("vec_id", "x").mapInArrow(_pack(QUERIES), BLOCK)
    queries = queries.select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    hits = candidates.join(queries, ["dim", "lane"]).drop("lane").mapInArrow(_search(k), HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, as ground truth
    for approximate indexes."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
