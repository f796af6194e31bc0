"""Repair of conversations whose turns lost their order.

A repaired conversation is an optional system turn, then user and assistant in
turns. Blank and repeated turns go. The cheapest edits are found over runs of
like turns: each kind of turn has a table of costs from state to state, its
binary powers are kept, and a run of any length is crossed in a few steps. The
edits are then read off block by block; among equally cheap ones the audit that
sorts first wins.

A turn is blank without a character beside white space, a duplicate if its role
and text came before, truncated if its last such character is none of ``.!?``;
the first that holds counts. Roles other than system, user and assistant, told by
their first letter, have to change. A null role or text counts as empty. A
conversation without turns stays without.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
NEVER = 1 << 60

#: The last role so far: none, system, user, assistant; and whose turn it is then.
STATES = "-sua"
NEXT = (2, 2, 3, 2)
NAMES = (None, None, "user", "assistant")
#: Cost of ending after each state: an answer, or a question and an answer, is put in.
END = (0, 2 * INSERT, INSERT, 0)

SPACE = " \t\n\v\f\r"

Kind = tuple[str, str]  # first letter of the role, fault


def _kept(kind: Kind, state: int) -> int | None:
    """The state after keeping such a turn, if it may stand there."""
    to = STATES.find(kind[0], 1) if kind[0] else -1
    return to if to == NEXT[state] or (to == 1 and state == 0) else None


def _choices(kind: Kind, state: int) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of all that can be done with a turn."""
    found = [("D", DELETE, state)]
    if kind[1] not in ("blank", "duplicate"):
        extra = TRUNCATED if kind[1] == "truncated" else 0
        if (to := _kept(kind, state)) is not None:
            found.append(("K", extra, to))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=4_096)
def power(kind: Kind, k: int) -> tuple[tuple[int, ...], ...]:
    """Least costs from state to state over 2**k such turns."""
    if k:
        half = power(kind, k - 1)
        return tuple(tuple(min(a + half[via][to] for via, a in enumerate(row)) for to in range(4)) for row in half)
    table = [[NEVER] * 4 for _ in STATES]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):  # none, one or two turns put in before this one
            for _, cost, to in _choices(kind, state):
                table[start][to] = min(table[start][to], spent + cost)
            state, spent = NEXT[state], spent + INSERT
    return tuple(map(tuple, table))


def before(kind: Kind, turns: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to go ahead of so many such turns, from the costs to go after them."""
    k = 0
    while turns >> k:
        if turns >> k & 1:
            after = tuple(min(cost + to for cost, to in zip(row, after, strict=True)) for row in power(kind, k))
        k += 1
    return after


@lru_cache(maxsize=4_096)
def unroll(kind: Kind, k: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of 2**k such turns and the state they lead to."""
    if k:
        first, middle = unroll(kind, k - 1, state, _from_zero(before(kind, 1 << k - 1, after)))
        second, last = unroll(kind, k - 1, middle, after)
        return first + second, last
    ahead, edits = before(kind, 1, after), ""
    while True:
        ways = [(edit, to) for edit, cost, to in _choices(kind, state) if cost + after[to] == ahead[state]]
        if INSERT + ahead[NEXT[state]] == ahead[state]:
            ways.append(("I", NEXT[state]))
        edit, state = min(ways)
        edits += edit
        if edit != "I":
            return edits, state


def _from_zero(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Only differences matter for a choice; this way, like cases are kept once."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(kinds: list[Kind]) -> tuple[int, str]:
    """Cost and audit (Delete, Insert, Keep, Rerole) of the best repair."""
    runs = [(kind, len(list(run))) for kind, run in groupby(kinds)]
    ahead = [END]
    for kind, turns in reversed(runs):
        ahead.append(before(kind, turns, ahead[-1]))
    cost, state, audit = ahead.pop()[0], 0, []
    for kind, turns in runs:
        after = ahead.pop()
        while turns:
            k = turns.bit_length() - 1
            turns -= 1 << k
            edits, state = unroll(kind, k, state, _from_zero(before(kind, turns, after)))
            audit.append(edits)
    return cost, "".join(audit) + "I" * (END[state] // INSERT)


def repaired_turns(kinds: list[Kind], audit: str) -> list[dict]:
    """What the edits leave: the place of each old turn, and its new role if any."""
    at, state, out = 0, 0, []
    for edit in audit:
        if edit in "IR":
            state = NEXT[state]
            out.append({"at": None if edit == "I" else at, "role": NAMES[state]})
        elif edit == "K":
            state = _kept(kinds[at], state)
            out.append({"at": at, "role": None})
        at += edit != "I"
    return out


REPAIR = "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,turns:array<struct<at:int,role:string>>>"


def _repair(looks: pa.Array) -> pa.Array:
    rows = []
    for turns in looks.to_pylist():
        seen, kinds = set(), []
        for turn in turns:
            fault = "blank" if turn["last"] == "" else "duplicate" if turn["said"] in seen else "" if turn["last"] in ".!?" else "truncated"
            seen.add(turn["said"])
            kinds.append((turn["initial"], fault))
        cost, audit = cheapest_edits([(role if role in "sua" else "", fault) for role, fault in kinds])
        faults, roles = [f for _, f in kinds], [r for r, _ in kinds]
        rows.append({
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "turns": repaired_turns(kinds, audit),
        })
    kind = pa.struct({**dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()), "audit": pa.string(), "turns": pa.list_(pa.struct({"at": pa.int32(), "role": pa.string()}))})
    return pa.array(rows, kind)


def _look(turn: Column) -> Column:
    """What a repair needs to know of a turn, without its text."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.struct(
        F.left(role, F.lit(1)).alias("initial"),
        F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1)).alias("last"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256).alias("said"),
    )


def repair_conversations(chats: DataFrame) -> DataFrame:
    """For each row of ``chats`` (``conv_id``, ``turns`` in order with turn, role
    and text): missing turn numbers, faults, cost and audit of the cheapest
    repair, and the ``repaired`` turns."""
    numbers = F.filter(F.array_distinct(F.transform("turns", lambda t: t["turn"])), lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    found = chats.select("conv_id", "turns", gaps.cast("long").alias("gaps"), F.arrow_udf(_repair, REPAIR)(F.transform("turns", _look)).alias("r"))

    def turn(step: Column) -> Column:
        old = F.get("turns", step["at"])
        return F.struct(F.coalesce(step["role"], old["role"], F.lit("")).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return found.select(
        "conv_id", "gaps", "r.blank", "r.duplicate", "r.truncated", "r.illegal", "r.cost", "r.audit", F.transform("r.turns", turn).alias("repaired")
    )


def repair_digests(chats: DataFrame) -> DataFrame:
    """The repair of each conversation with a digest in place of its turns."""
    said = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(chats).withColumn("repaired_sha256", F.sha2(said.cast("binary"), 256)).drop("repaired")
