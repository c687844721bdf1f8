"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from storeatlas.llm import chat
from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in chat.PART_FIELDS.items())
FRAGMENTS = [
    *"<[\\|/s>]\n👩$",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "INST",
    "<|content|>",
    "<\\/s>",
]


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(count)]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def formatted_parts(spark, turns, visitor=chat.PartVisitor()):
    schema = (
        f"conv_id long, turn long, role string, parts array<struct<{PARTS_SCHEMA}>>"
    )
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], schema
    )
    return chat.format_conversations(turns_df, visitor).first()


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in generate_adversarial_texts(2000)], "text string"
    )
    escaped_col = chat.escape(F.col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not re.search(r"<\||</?s>|\[/?INST\]", escaped)


def test_attachments_render_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "👩 is <|image|>"},
        {"type": "image", "uri": "a.png", "width": 280, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        None,
        {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "audio"},
        {"type": "map"},
    ]
    row = formatted_parts(
        spark, [("user", user_parts), ("assistant", assistant_parts), (None, None)]
    )
    assert row.formatted == (
        "<s>user<|content|>👩 is <\\|image|>\n<|image|>\n<|audio|>\n\n<|image|></s>"
        "<s>assistant<|content|><|document|>\n<|audio|>\n<|attachment|></s><s><|content|></s>"
    )
    assert [attachment[:3] for attachment in row.attachments] == [
        ("image", "a.png", 30),
        ("audio", "b.wav", 51),
        ("image", None, 4096),
        ("document", "c.pdf", 768),
        ("audio", None, 1),
        ("map", None, 1),
    ]
    placeholders = re.finditer(r"<\|(?!content)", row.formatted)
    assert [attachment.start for attachment in row.attachments] == [
        match.start() for match in placeholders
    ]
    ((start, end),) = row.loss_spans
    assert row.formatted[start:end] == "<|document|>\n<|audio|>\n<|attachment|>"


def test_custom_visitor_supports_new_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part, part["seconds"] * 100)

    row = formatted_parts(
        spark, [("user", [{"type": "video", "seconds": 2.0}])], VideoPartVisitor()
    )
    assert "<|video|>" in row.formatted and row.attachments[0].tokens == 200


def test_edge_case_and_long_conversations_round_trip(spark):
    texts = generate_adversarial_texts(900)
    rows = [
        (1, n - 5, ["user", "assistant", texts[-n]][n % 3], t)
        for n, t in enumerate(texts)
    ]
    rows += [(2, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3, 0, None, "b"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    rows += [(3, None, "assistant", "z"), (None, 0, "user", "nobody's")]
    turns_df = spark.createDataFrame(rows[::-1], TURNS_SCHEMA).repartition(5)
    conflicting_cols = dict.fromkeys(
        ["segment", "content", "start", "parts"], F.lit("extra")
    )
    segments_df = chat.format_conversations(
        chat.with_text_parts(turns_df.withColumns(conflicting_cols))
    )
    assert segments_df.where("conv_id = 1").count() == 5

    audit_df = chat.audit_conversations(segments_df)
    actual = {row.conv_id: row[1:5] for row in audit_df.collect()}
    for conv_id in (1, 2, 3, None):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert actual.pop(conv_id) == (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    assert not actual and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(audit_df)
    )


def test_handles_empty_input(spark):
    segments_df = chat.format_conversations(
        chat.with_text_parts(spark.createDataFrame([], TURNS_SCHEMA))
    )
    assert chat.audit_conversations(segments_df).collect() == []
