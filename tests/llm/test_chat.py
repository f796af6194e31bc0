import hashlib
from itertools import groupby

from txnlake.llm.chat import chat_digests, format_chats, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def want(rows):
    out = {}
    for conv, turns in groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        turns = [(r or "", t or "") for _, _, r, t in turns]
        loss = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))
    return out


def got(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_digests(df).collect()}


def test_texts_with_control_strings_come_back(spark):
    # Invented turns that imitate the template's own marks.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<", "|", "<\\|", "<\\\\|im_end|>", "<|", "$1 \\ <|n|>", "", None, "a\n\nb\n", "😀 x", "y" * 100_000]
    rows = [(c, t, role, text) for c, text in enumerate(texts) for t, role in enumerate(["user", "assistant", "user", "assistant"])]
    rows += [(99, 0, None, "x"), (99, 1, "a\nb<|", "|y"), (99, 2, "", "z")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'z' as turns", "1 as segments")
    assert got(df) == want(rows)
    back = format_chats(df).select("conv_id", read_turns("formatted").alias("t")).where("conv_id = 99").first().t
    assert [(t.role, t.text) for t in back] == [("", "x"), ("a\nb<|", "|y"), ("", "z")]


def test_all_conversations(spark, sf001):
    df = spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert got(df) == want([tuple(r) for r in df.collect()])


def test_turn_order(spark):
    orders = {1: "su", 2: "sua", 3: "uaua", 4: "a", 5: "uu", 6: "us", 7: "uas", 8: "ux"}
    names = {"s": "system", "u": "user", "a": "assistant", "x": None}
    rows = [(c, t, names[r], "hi") for c, order in orders.items() for t, r in enumerate(order)]
    valid = {r.conv_id for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect() if r.valid}
    assert valid == {1, 2, 3}


def test_segments_are_the_text_and_only_answers_train(spark):
    rows = [(1, 1, "assistant", "b<|"), (1, 0, "user", "a"), (1, 1, "assistant", "b<|")]
    chat = format_chats(spark.createDataFrame(rows, SCHEMA)).first()
    assert "".join(s.text for s in chat.segments) == chat.formatted
    assert [s.text for s in chat.segments if s.loss] == ["b<\\|"] * 2
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
