import hashlib
import itertools
import random
import re

from txnlake.llm.conversations import gather_turns
from txnlake.llm.turn_repair import cheapest_edits, repair_conversations, repair_digests, repaired_turns

KINDS = [("s", ""), ("u", ""), ("a", ""), ("", ""), ("u", "truncated"), ("a", "truncated"), ("u", "blank"), ("s", "duplicate")]


def tried(kinds):
    """The best of all edits, by carrying every audit forward turn by turn."""

    def put_in(ways):
        for _ in range(2):
            ways = ways | {(cost + 2, audit + "I", roles + ("a" if roles.endswith("u") else "u")) for cost, audit, roles in ways}
        return ways

    ways = {(0, "", "")}
    for role, fault in kinds:
        after = set()
        for cost, audit, roles in put_in(ways):
            after.add((cost + 3, audit + "D", roles))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                after.add((cost + extra, audit + "K", roles + (role or "?")))
                after |= {(cost + 2 + extra, audit + "R", roles + r) for r in "ua"}
        ways = {w for w in after if re.fullmatch("(s?(ua)*u?)?", w[2])}
    return min((cost, audit) for cost, audit, roles in put_in(ways) if re.fullmatch("(s?(ua)+)?", roles))


def test_against_all_edits():
    draw = random.Random(3)
    cases = [c for n in range(3) for c in itertools.product(KINDS, repeat=n)]
    cases += [tuple(draw.choices(KINDS, k=draw.randrange(3, 6))) for _ in range(200)]
    cases += [(k,) * n for k in KINDS for n in (3, 5)]
    for kinds in cases:
        assert cheapest_edits(list(kinds)) == tried(kinds), kinds


def test_long_runs():
    for kind in KINDS:
        cost, audit = cheapest_edits([kind] * 100_001 + [("a", "")])
        roles = [t["role"] or "x" for t in repaired_turns([kind] * 100_001 + [("a", "")], audit)]
        assert len(audit) - audit.count("I") == 100_002 and len(roles) == len(audit) - audit.count("D")
        assert cost == 3 * audit.count("D") + 2 * (audit.count("I") + audit.count("R")) + (kind[1] == "truncated") * (100_001 - audit.count("D"))


def test_faults_and_texts(spark):
    # Invented turns with faults put in on purpose.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "No end"), (1, None, "tool", " \n"),
        (2, 0, "assistant", "Yes! "), (2, 1, None, "a?\n"), (3, None, None, None), (None, 3, "system", "s."), (4, 1, "user", "x." * 100_000),
        (5, 0, "user", "A no-break space is no white space.\xa0"), (5, 1, "assistant", "b."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns", "2 as cost")
    got = {r.conv_id: r for r in repair_conversations(gather_turns(turns)).collect()}
    facts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert facts == {
        1: (2, 1, 1, 1, 2, 7, "DKDK"),
        2: (0, 0, 0, 0, 1, *tried([("a", ""), ("", "")])),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
        5: (0, 0, 0, 1, 0, 1, "KK"),
    }
    assert [(t.role, t.text) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "No end")]
    assert [(t.role, t.text) for t in got[4].repaired] == [("user", "x." * 100_000), ("assistant", "")]


def test_digests(spark):
    chats = spark.createDataFrame([(1, []), (2, [(0, "user", "a.")])], "conv_id long, turns array<struct<turn:long,role:string,text:string>>")
    got = {r.conv_id: (r.audit, r.repaired_sha256) for r in repair_digests(chats).collect()}
    assert got == {1: ("", hashlib.sha256(b"").hexdigest()), 2: ("KI", hashlib.sha256(b"user:a.\nassistant:").hexdigest())}
    assert repair_digests(chats.limit(0)).count() == 0
