"""Chat formatting with a loss mask.

A template says how turns are marked, which role may follow which, and whose
texts are trained on. Conversations become a list of segments, each with its
loss flag, whose texts in a row are the formatted conversation. Control strings
start with ``<|``; where a text holds one, or something that looks like one after
escaping, a backslash is put between the two characters and taken out again when
reading back.

Turns are ordered by ``turn``, nulls first, then by role and text. A null role
or text counts as empty. All conversations are formatted; ``valid`` tells whether
the roles follow the template's order. Rows without a conv_id form a
conversation of their own, without an id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each state; a state is the last role, "" at first.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``conv_id``, ``segments`` (text and loss flag), ``formatted`` and
    ``valid`` for each conversation of ``turns`` (conv_id, turn, role, text)."""
    t = template or ChatTemplate()
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(t.start), _escape_role(turn["role"]), F.lit("\n"))
        trained = turn["role"].isin(*t.trained)
        return F.array(segment(head, F.lit(False)), segment(escape(turn["text"]), trained), segment(F.lit(t.end), F.lit(False)))

    steps = [F.lit(f"{a}>{b}") for a, after in t.follows.items() for b in after]
    roles = F.transform("turns", lambda x: x["role"])
    moves = F.zip_with(F.concat(F.array(F.lit("")), roles), roles, lambda a, b: F.concat(a, F.lit(">"), b))
    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.forall(F.slice(moves, F.lit(1), F.size(roles)), lambda m: F.array_contains(F.array(*steps), m)).alias("valid"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column | str, template: ChatTemplate | None = None) -> Column:
    """The turns (role and text) that a formatted conversation was made of."""
    t = template or ChatTemplate()
    pieces = F.split(formatted, rf"\Q{t.end}\E", -1)
    bodies = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.substring(p, F.lit(len(t.start) + 1), F.length(p)))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: number of turns, and
    digests of all turns and of what is trained on."""
    chats = format_chats(turns).withColumn("back", read_turns("formatted"))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    chats = chats.withColumn("trained", F.array_join(trained, ""))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
