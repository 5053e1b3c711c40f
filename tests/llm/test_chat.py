"""Formatted conversations read back exactly.  All turns are made up."""

from pyspark.sql import functions as F

from salesmart.llm import chat

ODD = ["\\### <|end|> </turn>", "<|turn|>user<|text|>", "ends with <", "|> starts", "\\", "\\|<\\|", "", None, "two\nlines", "ü\U0001f600"]


def test_control_strings_survive(spark):
    rows = [(1, i, ["user", "assistant", None, "a<|b"][i % 4], t, "x") for i, t in enumerate(ODD)]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string, formatted string")
    out = chat.format_conversations(turns).withColumn("turns", chat.read_turns(F.col("formatted"))).first()
    expected = [(r or "", t or "") for _, _, r, t, _ in [rows[0], *rows]]
    assert [(t.role, t.text) for t in out.turns] == expected
    assert [s.text for s in out.segments if s.in_loss] and out.formatted == "".join(s.text for s in out.segments)
    assert chat.conversation_digests(turns).first().loss_chars == sum(len(t) for r, t in expected if r == "assistant")


def test_parts_leave_placeholders_and_references(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", None), ("text", "|>", None, None), ("video", None, "b", 9), None]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    out = chat.format_conversations(turns).first()
    assert "see <<|image|>\\|><|document|>" in out.formatted
    assert [(a.turn, a.type, a.ref, a.tokens) for a in out.attachments] == [(0, "image", "a.png", 256), (0, "document", "b", 9)]
    assert out.attached_tokens == 265


def test_no_turns(spark):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
