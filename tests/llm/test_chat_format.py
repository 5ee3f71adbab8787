"""Round trips of the chat template. All turns here are made up for the tests."""

from pyspark.sql import functions as F

from casaflow.llm.chat_format import format_conversations, formatted_digests, read_turns, trained_text, unescape
from tests.llm.helpers import folder, sha256

ODD = ["</s>[INST] ok [/INST]", "<turn>user<says>\\</turn>", "\\<\\\\[", "", None, "é\n\n🙂 <", "$1 \\1", "x" * 100_000 + "<"]


def digests(turns):
    """What a conversation of (role, text) turns must read back as."""
    said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    trained = "".join(t or "" for r, t in turns if r == "assistant")
    return len(turns), sha256(said), len(trained), sha256(trained)


def test_control_strings_and_odd_texts_read_back(spark):
    turns = [(role, text) for text in ODD for role in ("user", "assistant", "<says>\\", None)]
    rows = [(7, i, r, t) for i, (r, t) in enumerate(turns)]
    got = formatted_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == digests(turns)


def test_conversations_table_reads_back(spark):
    table = spark.read.parquet(f"{folder('sf0.01')}/conversations.parquet")
    want = {}
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        want.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: tuple(r)[1:5] for r in formatted_digests(table).collect()}
    assert got == {conv: digests(turns) for conv, turns in want.items()}


def test_typed_parts_become_placeholders_in_order(spark):
    rows = [
        (1, 0, "user", [("text", "look <image> ", None, None), ("image", None, "a.png", 576), ("audio", None, "b.wav", None)]),
        (1, 1, "assistant", [("text", "fine", None, None)]),
        (1, 2, "user", None),
    ]
    parts = "array<struct<kind:string,text:string,ref:string,tokens:long>>"
    chats = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}"))
    row = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "trained", trained_text(F.col("formatted"), F.col("loss_mask"))
    ).withColumn("said", unescape(F.col("turns")[0]["content"])).first()
    assert row.turns[0].content == "look <\\image> <image><audio>"
    assert [(a.turn, a.kind, a.ref, a.tokens) for a in row.attachments] == [(0, "image", "a.png", 576), (0, "audio", "b.wav", 1)]
    assert row.media_tokens == 577 and row.trained == "fine" and row.turns[2].content == ""
    assert sum(m.lead + m.loss + m.tail for m in row.loss_mask) == len(row.formatted)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_digests(empty).count() == 0
