from txnlake.llm.language_id import fit_languages, identify, keep_identified, language_job


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language_job(spark, sf001).collect() if r.held_out]
    assert len(rows) > 200 and sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.99 * len(rows)
    assert not any(r.rejected for r in rows) and all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs, per_language=50)
    texts = [None, "", "123 !?", "漢字仮名交じり文の例です", "THE AND OF", "the and of " * 30_000]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, found int")
    got = [r.x for r in rows.select(identify(spark, model, "text").alias("x")).collect()]
    assert [g.lang for g in got[:3]] == ["und"] * 3 and all(g.rejected and g.score == 0 for g in got[:3])
    assert got[3].rejected and [g.lang for g in got[4:]] == ["en", "en"] and not got[5].rejected


def test_filter_keeps_rows_unchanged(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(1).selectExpr("-5L as doc_id", "'12 34' as text", "lang", "source", "n_chars")
    kept = keep_identified(docs.union(odd))
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == docs.exceptAll(kept).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert keep_identified(docs).count() == 0 == keep_identified(docs.limit(0)).count()


def test_languages_not_learned_are_rejected(spark, sf001):
    """Even if they are written in Latin letters, and some samples are odd."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([("Von.", "de"), ("x", "en"), ("zq " * 50, "es")], "text string, lang string")
    model = fit_languages(docs.select("text", "lang").union(odd))
    unknown = [
        "La città si trova lungo il fiume e conserva molte chiese antiche, costruite nel corso dei secoli dagli abitanti della regione. "
        "Ogni anno migliaia di viaggiatori arrivano per vedere i palazzi, i giardini e il mercato che si tiene nella piazza principale.",
        "De stad ligt aan de rivier en heeft veel oude kerken, die in de loop van de eeuwen door de inwoners van de streek zijn gebouwd. "
        "Elk jaar komen duizenden reizigers om de paleizen, de tuinen en de markt op het grote plein te bekijken.",
    ]
    known = [
        "The town lies on the river and has many old churches, which were built over the centuries by the people of the region.",
        "Die Stadt liegt am Fluss und hat viele alte Kirchen, die im Laufe der Jahrhunderte gebaut wurden.",
        "The town and the river.",
        "Von.",
    ]
    assert [model.predict(t)[2] for t in unknown + known] == [True] * 2 + [False] * 4
    starts = [r.text[:n] for r in docs.where("text is not null").limit(300).collect() for n in (40, 100, 300)]
    assert sum(model.predict(t)[2] for t in starts) <= 0.005 * len(starts)
