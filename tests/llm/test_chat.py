"""Tests for chat layouts and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import json
import random
import time

import pytest
from pyspark.sql.functions import col

from cardtally.llm.chat_layouts import (
    FixedRoleTurn,
    Layout,
    MessageTurns,
    normalise_turns,
    detect_layout,
)
from cardtally.llm.chat_template import ChatTemplate, format_chats
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_final_plan, frame

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def load_as_jsonl(spark, tmp_path, records):
    (tmp_path / "chats.json").write_text(
        "\n".join(
            json.dumps({"conv_id": i, **record}) for i, record in enumerate(records)
        )
    )
    return with_conflicting_columns(spark.read.json(str(tmp_path / "chats.json")))


def group_turns_by_conversation(turns) -> dict:
    grouped = {}
    for row in turns.orderBy("conv_id", "position", "step").collect():
        grouped.setdefault((row.conv_id, row.layout), []).append((row.role, row.text))
    return grouped


def formatted(spark, rows, **options):
    records = with_conflicting_columns(frame(spark, TURN_SCHEMA, rows).repartition(3))
    return format_chats(
        with_conflicting_columns(normalise_turns(records, order_column="turn")),
        **options,
    )


def test_detects_layout_per_record_in_mixed_table(spark, tmp_path):
    records = load_as_jsonl(
        spark,
        tmp_path,
        [
            {
                "messages": [
                    {"role": "user", "content": "q"},
                    {"role": "assistant"},
                    None,
                ]
            },
            {
                "system": "s",
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ],
            },
            {"instruction": "add", "input": "1 2", "output": "3"},
            {"instruction": "greet", "input": "", "output": ""},
            {"prompt": "q", "response": "a"},
            {"context": "c", "question": "q"},
            {"role": "tool", "text": "t"},
            {"prompt": "q", "answer": "of another layout"},
            {"messages": []},
            {},
        ],
    )
    assert group_turns_by_conversation(normalise_turns(records)) == {
        (0, "messages"): [("user", "q"), ("assistant", ""), ("", "")],
        (1, "dialogue"): [("system", "s"), ("user", "q"), ("assistant", "a")],
        (2, "instruction"): [("user", "add\n\n1 2"), ("assistant", "3")],
        (3, "instruction"): [("user", "greet"), ("assistant", "")],
        (4, "prompt"): [("user", "q"), ("assistant", "a")],
        (5, "question"): [("user", "c\n\nq")],
        (6, "turn"): [("tool", "t")],
        (9, "turn"): [("", "")],
    }
    tagged = detect_layout(records).orderBy("conv_id").collect()
    assert [row.conv_id for row in tagged if row.layout is None] == [7]
    assert tagged[2].fingerprint == tagged[3].fingerprint != tagged[4].fingerprint


def test_supports_custom_nested_layout(spark, tmp_path):
    layout = Layout(
        "ticket",
        [
            FixedRoleTurn("system", ["meta.brief"]),
            MessageTurns("log.posts[].by.kind", "log.posts[].body"),
        ],
    )
    record = {
        "meta": {"brief": "s"},
        "log": {"posts": [{"by": {"kind": "user"}, "body": "q"}]},
    }
    turns = normalise_turns(load_as_jsonl(spark, tmp_path, [record]), layouts=[layout])
    assert group_turns_by_conversation(turns) == {
        (0, "ticket"): [("system", "s"), ("user", "q")]
    }


def test_formatting_matches_hand_computed_example(spark):
    chats = formatted(
        spark, [(1, 1, "assistant", "é\\ ### </turn>"), (1, 0, "user", "😀")]
    )
    (chat,) = chats.collect()
    assert chat.formatted == "### user\n😀</turn>\n### assistant\né\\b \\o\\c</turn>\n"
    assert chat.loss_spans == [(32, 8, 35, 9)]
    assert "Python" not in get_final_plan(chats)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>")]
)
def test_text_containing_delimiters_round_trips(cluster_like, template):
    rng = random.Random(1)
    fragments = [
        *"\\bocn\n#<|> é😀",
        template.opening,
        template.closing,
        template.closing[:3],
        "assistant",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    rows = [
        (
            turn % 40,
            turn,
            rng.choice(["user", "assistant", generate_random_text()]),
            generate_random_text(),
        )
        for turn in range(600)
    ]
    rows += [
        (40, turn, "assistant", generate_text(turn, 20)) for turn in range(300)
    ] + [(41, 0, "assistant", generate_text(1, 50_000))]
    text_col = col("formatted")
    spans_col = col("loss_spans")
    parsed_cols = {
        "turns": template.read_turns(text_col),
        "loss": template.read_loss_texts(text_col, spans_col),
    }
    chats = (
        formatted(cluster_like, rows, template=template)
        .withColumns(parsed_cols)
        .collect()
    )
    assert len(chats) == 42
    for chat in chats:
        expected = [row[2:] for row in rows if row[0] == chat.conv_id]
        assert chat.turns == expected and chat.loss == [
            text for role, text in expected if role == "assistant"
        ]
        assert (
            chat.formatted.count(template.opening)
            == chat.formatted.count(template.closing)
            == len(expected)
        )
        for start, length, byte_start, byte_length in chat.loss_spans:
            assert (
                chat.formatted[start:][:length].encode()
                == chat.formatted.encode()[byte_start:][:byte_length]
            )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    chats = formatted(spark, [*rows, (1, 1, None, None), (None, 0, "user", None)])
    assert dict(
        chats.select("conv_id", ChatTemplate().read_turns(col("formatted"))).collect()
    ) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "")],
    }
    assert formatted(spark, []).isEmpty()


def test_read_loss_texts_scales_to_many_turns(spark):
    turns = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "lpad(id, 100) AS text"
    )
    chats = format_chats(normalise_turns(turns, order_column="turn"))
    start_time = time.monotonic()
    (texts,) = chats.select(
        ChatTemplate().read_loss_texts(col("formatted"), col("loss_spans"))
    ).first()
    assert time.monotonic() - start_time < 30
    assert texts == [f"{turn:100}" for turn in range(60_000)]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(25)]
    parts = formatted(spark, rows, positions_per_part=10).orderBy("part").collect()
    assert [len(part.loss_spans) for part in parts] == [10, 10, 5]
    assert (
        "".join(part.formatted for part in parts)
        == formatted(spark, rows).first().formatted
    )
