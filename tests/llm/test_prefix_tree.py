import hashlib
import random

from txnlake.llm import hot_keys
from txnlake.llm import prefix_tree as P

SCHEMA = "conv_id long, turns array<struct<turn:long,role:string,text:string>>, depth int, weight string"


def want(chats):
    """Every node by going through all conversations for each of them."""
    chats = {c: [(r or "", t or "") for _, r, t in turns or ()] for c, turns in chats if c is not None}
    nodes = {tuple(t[:d]) for t in chats.values() for d in range(len(t) + 1)}
    members = {n: [c for c, t in chats.items() if tuple(t[: len(n)]) == n] for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:-1] == n] for n in nodes}
    out = set()
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode().split()) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in members[n] if len(chats[c]) == len(n))))
        out.add((
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
            sum(not children[m] for m in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def found(spark, chats):
    rows = P.prefix_tree(spark.createDataFrame([(*c, 7, "x") for c in chats], SCHEMA)).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_against_all_conversations_for_each_node(spark, monkeypatch):
    monkeypatch.setattr(P, "PIECE", 7)
    draw = random.Random(5)
    # Invented turns; few different ones, so that beginnings repeat.
    turns = [("user", "a b"), ("user", "a  b"), ("assistant", "c\xa0d e"), (None, None), ("", "x" * 50_000), ("usera", " b")]
    chats = [(c, [(None, *draw.choice(turns[: draw.choice((1, 2, 6))])) for _ in range(draw.randrange(6))]) for c in range(0, 240, 2)]
    chats += [(1001, None), (1003, []), (None, [(1, "user", "a b")]), (-4, [(1, "user", "a b")]), (5, [(t, "user", "again") for t in range(300)])]
    for share in (1, 1_000):  # no parent looked up apart, and all of them
        monkeypatch.setattr(hot_keys, "SHARE", share)
        assert found(spark, chats) == want(chats)


def test_without_conversations(spark):
    assert found(spark, []) == set()
    assert found(spark, [(None, [])]) == set()
