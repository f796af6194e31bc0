import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnlake.llm import near_duplicates as nd
from txnlake.llm.components import connected_components
from txnlake.llm.sketches import at_least, registers, shingles


def word_sets(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: word_sets(t) for i, t in rows}
    holders, root = defaultdict(list), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_of_the_corpus(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert found(nd.near_duplicates_job(spark, sf001)) == brute(rows)


@pytest.mark.parametrize("block", [1_000, 20])
def test_chains_of_copies_and_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(2)
    base = [f"w{rng.randrange(10_000)}" for _ in range(300)]
    texts = []
    for _ in range(60):  # each copy changes a little of some earlier one
        words = (rng.choice(texts).split() if texts and rng.random() < 0.7 else base)[:]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = f"w{rng.randrange(10_000)}"
        texts.append("  ".join(words).title())
    texts += [None, "", " \t", "one", "ONE", "one two", "one\x0btwo", "\xa0", "x " * 30_000, "x " * 4, " ".join(base[:4])]
    rows = [(3 * i + 7, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "'a' as set_id")
    want = brute(rows)
    assert found(nd.near_duplicates(docs)) == want
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_rows_without_or_with_the_same_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (2, "A  b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == [(2, 2, True), (5, 2, False), (5, 2, False), (None, None, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_likelihood_tells_similar_sets_apart():
    rng = np.random.default_rng(0)
    for share, expected in ((0.95, True), (0.45, False)):
        pool = rng.integers(0, 2**63, 2_000, dtype=np.uint64)
        a, b = pool[:1_000], pool[round(1_000 * (1 - share)) :][:1_000]
        assert at_least(0.7, registers(a)[None], registers(b), np.array([1_000]), np.array([1_000]))[0] == expected


def test_registers_merge():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 500), dtype=np.uint64)
    assert (np.maximum(registers(a), registers(b)) == registers(np.union1d(a, b))).all()
    assert len(shingles(None)) == 0 and not registers(shingles(" ")).any()


def test_long_chain_of_links(spark, scratch):
    nodes = list(range(40))
    random.Random(4).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (100, 101), (7, 7)], "a long, b long")
    got = {(r.node, r.component) for r in connected_components(links, f"{scratch}/links").collect()}
    assert got == {(i, 0) for i in range(1, 40)} | {(101, 100)}
