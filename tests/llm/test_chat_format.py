"""Chat formatting.  All chat turns here are made up for the test."""

from pyspark.sql import functions as F

from rasterlake.llm import chat_format as chat

TRICKY = ["<|end|>", "<\\|end|>", "a <\\\\|turn|> <", "|x", "</s>[INST] ok [/INST]", "", None, "é\n<|", "$1 \\1 <\\", "🙂<|part|>"]


def _with_text(spark, rows, schema="conv_id bigint, turn bigint, role string, text string, content string"):
    frame = spark.createDataFrame(rows, schema)
    return frame.withColumn("parts", chat.text_part(F.col("text")))


def test_turns_and_learnt_texts_come_back_exactly(spark):
    rows = [(c, t, "assistant" if (c + t) % 2 else "user<|body|>", TRICKY[(c * 3 + t) % len(TRICKY)], "clash")
            for c in range(6) for t in range(9)]
    out = chat.format_chats(_with_text(spark, rows), content_col="parts").select(
        "conv_id",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    got = {r.conv_id: r for r in out.collect()}
    assert len(got) == 6
    for c in range(6):
        wanted = [(r[2], r[3] or "") for r in rows if r[0] == c]
        assert [(t.role, t.text) for t in got[c].turns] == wanted
        assert got[c].learnt == "".join(t for r, t in wanted if r == "assistant")


def test_parts_become_ordered_placeholders(spark):
    schema = f"conv_id bigint, turn int, role string, content array<{chat.PART_TYPE}>"
    image = ("image", None, "a.png", 57, 28, None, None)
    rows = [
        (1, 2, "assistant", [("text", "see", None, None, None, None, None), ("document", None, "d.pdf", None, None, None, 3)]),
        (1, 1, "user", [image, ("text", "what?", None, None, None, None, None), ("audio", None, "s.wav", None, None, 1.5, None)]),
        (2, 1, None, None),
        (None, None, "user", []),
    ]
    out = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].formatted == (
        "<|turn|>user<|body|><|image:1|><|part|>what?<|part|><|audio:2|><|end|>"
        "<|turn|>assistant<|body|>see<|part|><|document:3|><|end|>"
    )
    assert [tuple(a) for a in out[1].attachments] == [
        (1, "image", "a.png", 3), (2, "audio", "s.wav", 38), (3, "document", "d.pdf", 1536)
    ]
    assert [out[1].formatted[s.start : s.start + s.length] for s in out[1].loss_spans] == ["see"]
    assert out[2].formatted == "<|turn|><|body|><|end|>"
    assert out[None].formatted == "<|turn|>user<|body|><|end|>"


def test_repeated_rows_and_empty_table(spark):
    twice = _with_text(spark, [(1, 1, "user", "a", "")] * 2)
    assert chat.format_chats(twice, content_col="parts").first().formatted.count("<|turn|>") == 2
    assert chat.format_chats(twice.limit(0), content_col="parts").count() == 0
