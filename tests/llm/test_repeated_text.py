import random
from collections import Counter

import numpy as np
import pytest

from txnlake.llm import hot_keys
from txnlake.llm import repeated_text as R
from txnlake.llm.anchors import LENGTH
from txnlake.llm.suffix_array import common_prefixes, suffix_array


def want(texts):
    """Bytes removed, runs and the rest, by counting every string of ``LENGTH`` bytes."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "'x' as start", "2 as key")
    return sorted(((r.doc_id or 0), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeated(df).collect())


def documents():
    draw = random.Random(7)

    def text(n):
        return "".join(draw.choice("abcdé \n") for _ in range(n))

    passages = [text(n) for n in (399, 350, 400, 420, 900, 3_000)]
    texts = [text(draw.randrange(900)) + draw.choice(passages) + text(draw.randrange(500)) for _ in range(120)]
    texts += [p + text(50) for p in passages] + [text(50) + p for p in passages] + [passages[3]] * 3 + [texts[0]]
    texts += ["a" * 1_000, "ab" * 300, "é" * 200, "x" * 399, "", None, None, text(400) + "z" * 600 + text(10), "\0" * 500, "\0" * 450 + "b"]
    return [(i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
def test_against_every_string(spark, monkeypatch, small):
    if small:  # anchors spread over shards, several merges, and no key looked up apart
        monkeypatch.setattr(R, "MERGE", 1_000)
        monkeypatch.setattr(R, "SHARD", 8_000)
        monkeypatch.setattr(hot_keys, "SHARE", 1)
    rows = documents()
    assert found(spark, rows) == [(i, *w) for (i, _), w in zip(rows, want([t for _, t in rows]), strict=True)]


def test_rows_that_repeat(spark):
    long = "".join(random.Random(1).choice("abcd") for _ in range(700))
    rows = [(1, long), (1, long), (1, "other " + long[:200]), (None, "y" + long[100:600]), (2, "alone")]
    wanted = sorted(((i or 0), *w) for (i, _), w in zip(rows, want([t for _, t in rows]), strict=True))
    assert found(spark, rows) == wanted
    assert found(spark, []) == []


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(0)
    for n, kinds in [(1, 1), (2, 1), (700, 1), (700, 2), (3_000, 4)]:
        text = draw.integers(1, kinds + 1, n).astype(np.uint8)
        text[n // 2 : n // 2 + n // 4] = text[: n // 4]
        data, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        got = common_prefixes(text, order, 40)
        for k in range(1, n):
            a, b = data[order[k - 1] :][:40], data[order[k] :][:40]
            assert got[k] == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
