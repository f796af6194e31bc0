import numpy as np
from pyspark.sql import functions as F

from txnlake.llm.top_k import nearest_vectors_job, search_block, top_k


def brute(rows, is_query, k=5):
    sets = {i: np.floor(256 * np.array(x, dtype=np.float32).astype(np.float64)) for i, x in rows if x and None not in x and np.isfinite(x).all()}
    out = {}
    for q in filter(is_query, sets):
        scores = sorted((-int(sets[q] @ v), i) for i, v in sets.items() if i != q and len(v) == len(sets[q]))
        out |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def found(df):
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in df.collect()}


def test_all_neighbours(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert found(nearest_vectors_job(spark, sf001)) == brute(rows, lambda i: i % 50 == 0)


def test_odd_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(0, 10.0 ** rng.integers(-2, 2), 4).tolist()) for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.0, 0.0]) for i in range(150, 170)] + [(170, None), (171, []), (172, [1.0, None]), (173, [float("nan")] * 4), (174, [float("inf")] * 4)]
    rows += [(180, [1.0, 2.0]), (181, [2.0, 1.0]), (190, [0.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as x", "3 as lane")
    assert found(top_k(df, F.col("vec_id") % 10 == 0)) == brute(rows, lambda i: i % 10 == 0)
    assert top_k(df.limit(0), F.lit(True)).count() == 0
    assert top_k(df.limit(1), F.lit(True)).count() == 0


def test_bounds_end_the_search_early():
    rng = np.random.default_rng(1)
    centers = rng.normal(0, 200, (40, 8))
    c = np.floor(centers[np.arange(4_000) % 40] + rng.normal(0, 2, (4_000, 8)))

    class Counting(np.ndarray):
        rows = 0

        def __getitem__(self, at):
            Counting.rows += len(at) if isinstance(at, np.ndarray) and at.ndim == 1 else 0
            return np.asarray(self)[at]

    list(search_block(np.arange(10), c[:10], np.arange(4_000), c.view(Counting)))
    assert 0 < Counting.rows < 10 * 2_000
