"""Tests for chat formatting. All conversations, including the adversarial ones, are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, struct

from packflow.llm.chat_layouts import (
    LAYOUTS,
    FieldTurnRule,
    ChatLayout,
    normalise_turns,
    group_conversation_turns,
)
from packflow.llm.chat_template import ChatTemplate, conversation_digests, format_chats
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "prompt": "q",
            "messages": [{"role": "user", "content": [{"text": "q"}, {"text": "r"}]}],
        },
        [("user", "qr")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        EXCHANGE,
    ),
    ({"turns": [{"role": None, "text": None}]}, [("", "")]),
    ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
    (
        {"instruction": "q", "input": "r", "output": "a"},
        [("user", "q\n\nr"), EXCHANGE[1]],
    ),
    ({"system": "s", "prompt": "q", "completion": "a"}, [("system", "s"), *EXCHANGE]),
    ({"system": None, "prompt": "q", "response": "a", "meta": {"tags": [1]}}, EXCHANGE),
    ({"question": "q", "answer": 42}, [EXCHANGE[0], ("assistant", "42")]),
    ({"messages": []}, []),
    ({"prompt": "q"}, None),
    ([1, 2], None),
]


def make_records_df(spark, records: list):
    return spark.createDataFrame(
        [(json.dumps(record),) for record in records], "record string"
    )


def test_detects_layout_from_field_paths(spark):
    rows = normalise_turns(
        make_records_df(spark, [record for record, _ in RECORDS])
    ).collect()
    assert [row.turns for row in rows] == [turns for _, turns in RECORDS]
    assert rows[0].field_paths == ["messages", "messages[].content", "messages[].role"]
    assert rows[7].field_paths == ["meta", "meta.tags", "prompt", "response", "system"]
    assert (
        rows[4].schema_fingerprint
        == rows[5].schema_fingerprint
        != rows[6].schema_fingerprint
    )


def test_supports_custom_layouts(spark):
    layout = ChatLayout(
        "ticket",
        (
            FieldTurnRule("user", "ticket.body"),
            FieldTurnRule("assistant", "ticket.reply"),
        ),
    )
    df = spark.createDataFrame(
        [(("q", "a"),)], "ticket struct<body: string, reply: string>"
    )
    df = df.select(struct("ticket").alias("record"))
    assert normalise_turns(df).first().layout is None
    assert normalise_turns(df, layouts=(*LAYOUTS, layout)).first().turns == EXCHANGE


def test_produces_expected_text_and_loss_mask(spark):
    row = format_chats(
        make_records_df(spark, [{"prompt": "😀<|end|>", "completion": "</s>\\"}])
    ).first()
    assert row.formatted == (
        r"<|turn|>user<|text|>😀<\|end|><|end|>"
        + r"<|turn|>assistant<|text|><\/s>\\<|end|>"
    )
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "<\\/s>\\\\"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, "\\", "<", "<|", "|>", "[", "\n", "$1", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS[1:], random_text(1, 300_000)]
    turns = [(rng.choice(["user", "assistant", text[:20]]), text) for text in texts]
    chats = [turns[start : start + 5] for start in range(0, len(turns), 5)]
    records = [
        {"turns": [{"role": role, "text": text} for role, text in chat]}
        for chat in chats
    ]
    formatted = col("formatted")
    result_df = format_chats(make_records_df(spark, records), template=template).select(
        formatted,
        template.parse(formatted),
        template.masked_text(formatted, col("loss_spans")),
    )
    markers = template.start, template.middle, template.end
    for chat, (text, parsed, masked) in zip(chats, result_df.collect(), strict=True):
        assert parsed == chat
        assert masked == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert all(
            text.count(token) == len(chat) * (token in markers)
            for token in template.controls
        )


def test_groups_turns_in_deterministic_order(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    turns = spark.createDataFrame(
        [*turns, turns[2], (None, 0, "user", "lost")],
        "conv_id long, turn long, role string, text string",
    )
    (chat,) = format_chats(
        group_conversation_turns(with_conflicting_columns(turns, "record", "content"))
    ).collect()
    assert [turn.text for turn in chat.turns] == ["", "a", "a", "b", "last"]
    assert format_chats(group_conversation_turns(turns.limit(0))).collect() == []


def test_long_conversation_parts_concatenate_to_full_text(either_spark):
    turns_df = either_spark.range(50).selectExpr(
        "1 conv_id", "-id turn", "'user' role", "string(id) text"
    )
    parts = (
        format_chats(group_conversation_turns(turns_df, max_turns=8))
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [8] * 6 + [2]
    expected = "".join(
        f"<|turn|>user<|text|>{number}<|end|>" for number in reversed(range(50))
    )
    assert "".join(part.formatted for part in parts) == expected


def test_preserves_malformed_records_and_uses_no_python_udfs(spark):
    records_df = spark.sql(
        "select * from values ('{broken'), (null), (null) as t(record)"
    )
    formatted_df = format_chats(
        with_conflicting_columns(records_df, "turns", "formatted", "paths")
    )
    assert [
        (row.formatted, row.loss_spans, row.paths) for row in formatted_df.collect()
    ] == [(None, None, "mine")] * 3
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(middle="\n")


def test_supports_deeply_nested_layouts(spark):
    layout = ChatLayout(
        "deep",
        (
            FieldTurnRule("user", "a.b.c.d.e.q"),
            FieldTurnRule("assistant", "a.b.c.d.e.r"),
        ),
    )
    record = {"a": {"b": {"c": {"d": {"e": {"q": "q", "r": "a"}}}}}}
    assert (
        normalise_turns(make_records_df(spark, [record]), layouts=(layout,))
        .first()
        .turns
        == EXCHANGE
    )


def test_preserves_order_of_very_long_fields_within_turn(spark):
    long_text = '😀 "quoted" \\ \n' * 90_000
    long_digits = "7" * 1_100_000
    record = {
        "instruction": long_text,
        "note": long_digits,
        "input": long_digits,
        "output": "0",
    }
    turns = normalise_turns(make_records_df(spark, [record])).first().turns
    assert turns == [("user", f"{long_text}\n\n{long_digits}"), ("assistant", "0")]


def test_turn_exceeding_json_parser_limit_round_trips(spark):
    turns_df = spark.range(2).selectExpr(
        "1 conv_id",
        "id turn",
        "if(id = 0, 'user', 'assistant') role",
        "repeat('ab ', 7e6 * id) text",
    )
    text = "ab " * 7_000_000
    serialised = f"user\n\nassistant\n{text}\n"
    turns_digest, loss_digest = (
        sha256(value.encode()).hexdigest() for value in (serialised, text)
    )
    row = conversation_digests(format_chats(group_conversation_turns(turns_df))).first()
    assert row[:5] == (1, 2, turns_digest, len(text), loss_digest)
