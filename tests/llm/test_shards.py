import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from txnlake.llm.shards import assign_shards, curve_index, cut_order, shards_job


def test_the_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.indices((1 << bits,) * dims).reshape(dims, -1)
        index = curve_index(list(grid), bits)
        assert sorted(index) == list(range(len(index)))
        path = grid[:, np.argsort(index)]
        assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def check(rows, texts, shards=16):
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    for s, n in sizes.items():
        assert 0 <= s < shards and sorted(r.slot for r in rows if r.shard == s) == list(range(n))


def test_every_document_has_a_place(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = shards_job(spark, sf001).collect()
    check(rows, texts)
    assert all(r["size"] == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows)


def test_shards_prune(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    langs = assign_shards(docs).join(docs, "doc_id").groupBy("shard").agg({"lang": "approx_count_distinct"}).collect()
    assert sum(r[1] for r in langs) / len(langs) < 3


def test_smallest_and_largest_language_rule_out_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang IS NOT NULL")
    shards = [set(r.langs) for r in assign_shards(docs).join(docs, "doc_id").groupBy("shard").agg(F.collect_set("lang").alias("langs")).collect()]
    lacking = [(lang, s) for lang in set().union(*shards) for s in shards if lang not in s]
    ruled_out = sum(not min(s) <= lang <= max(s) for lang, s in lacking)
    assert lacking and ruled_out > 0.5 * len(lacking)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "en", None), *[(i, "same text", "en", "s") for i in range(40)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as shard", "2 as size")
    check(assign_shards(docs).collect(), rows)
    check(assign_shards(docs.limit(3)).collect(), rows[:3])
    assert assign_shards(docs.limit(0)).count() == 0


def test_places_in_very_long_orders(spark):
    for total in (150_000_000, 2**31 - 1, 10**10):
        ends = [total * s // 16 + (total * s % 16 > 0) for s in range(17)]
        rows = spark.createDataFrame([(p,) for a, b in zip(ends, ends[1:]) for p in (a, b - 1)], "position long")
        want = [(s, slot) for s, (a, b) in enumerate(zip(ends, ends[1:])) for slot in (0, b - 1 - a)]
        assert [(r.shard, r.slot) for r in cut_order(rows, total, 16).collect()] == want
