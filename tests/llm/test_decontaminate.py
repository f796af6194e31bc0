import random
import re

import pytest

from txnlake.llm import decontaminate
from txnlake.llm.decontaminate import cut_contamination, drop_contaminated, find_contamination


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(13, len(item))
        grams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                found |= {str(item_id)} - {"None"}
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def compare(spark, docs, items):
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.contamination for r in find_contamination(table, benchmark).collect()}
    want = {i: brute(d, items) for i, d in enumerate(docs)}
    assert {i: (c.n_words, c.n_hit, c["items"], c.contaminated) for i, c in got.items()} == want
    kept = {r.doc_id for r in drop_contaminated(table, benchmark).collect()}
    assert kept == {i for i, w in want.items() if not w[3]}


@pytest.mark.parametrize("block_words", [500_000, 60])
def test_random_texts_over_few_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rng = random.Random(5)

    def text(n, kinds):
        return " ".join(rng.choice("ABcdefgéñ"[:kinds]) for _ in range(n))

    items = [(i, text(rng.choice([0, 1, 3, 8, 13, 14, 20, 40]), rng.choice([2, 9]))) for i in range(40)] + [(40, "a-b.A"), (41, "a b a"), (42, None)]
    docs = [text(rng.randrange(60), rng.choice([2, 9])) for _ in range(150)]
    docs += [f"{text(5, 9)} {items[k][1]}! {text(300, 9)}" for k in range(40)] + [None, "", "...", "zz " * 20_000]
    compare(spark, docs, items)


def test_without_items_all_is_clean(spark):
    compare(spark, ["one two", None], [])


def test_planted_passages_of_the_corpus(spark, sf001):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    compare(spark, [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()], items)


def test_passages_are_cut_out_of_long_documents(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)
    passage = " ".join(f"Wörd{i}," for i in range(30))
    rest = "é other text. " * 500
    docs = spark.createDataFrame([(1, f"{rest}({passage}) end"), (2, "clean\n text "), (3, None), (4, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, passage.upper().replace("Ö", "ö")), (3, "two words")], "item_id long, text string")
    got = cut_contamination(docs, benchmark)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"{rest}(,) end", 2: "clean\n text ", 3: None, 4: ","}


def test_items_without_an_id_still_hit(spark):
    quoted = " ".join(f"w{i}" for i in range(20))
    compare(spark, [quoted, "before " + quoted, "w1 w2", "short one"], [(None, quoted), (None, "short one"), (None, None), (7, "w1 w2")])
