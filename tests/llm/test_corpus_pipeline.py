from importlib import import_module

from pyspark.sql import functions as F

corpus_pipeline = import_module("corpus_pipeline")


def test_stages_drop_what_they_find_and_keep_the_rest(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    long = docs.where("lang = 'en'").orderBy(F.desc("n_chars")).first()
    # Made-up rows: no language, a near copy, a benchmark item, nulls.
    odd = [(-1, None, "en", None, None), (-2, "12 34 --", None, "s", 3), (10**9, long.text + " one more word", "en", None, None), (10**9 + 1, item, "en", "s", 1)]
    docs.union(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")

    before = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, scratch)
        assert after.schema == before.schema and after.exceptAll(before).count() == 0
    out = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids.isdisjoint({-1, -2, 10**9, 10**9 + 1}) and len(ids) > 0.8 * docs.count()
    assert out.where("size(token_ids) <> n_tokens").count() == 0
