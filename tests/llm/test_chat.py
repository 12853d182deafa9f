"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, get_physical_plan, generate_text
from tracktally.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    opening="<|start|>", separator="\n", closing="<|end|>", gap="", escape="%"
)


def test_segments_and_loss_flags_follow_the_template(spark):
    turns = create_df(
        spark, [(1, 1, "assistant", "a </turn>"), (1, 0, "user", "q\\")], TURNS_SCHEMA
    )
    formatted = format_conversations(turns)
    row = formatted.first()
    assert row.text == "### User: q\\0</turn>\n### Assistant: a \\2</turn>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["a \\2"]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(formatted))

    row = format_conversations(
        turns, replace(ANGLE_BRACKET_TEMPLATE, loss_on_closing=True)
    ).first()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a </turn>",
        "<|end|>",
    ]


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_state_machine_accepts_only_valid_role_sequences(spark, part_turns):
    sequences = ["".join(seq) for n in range(1, 6) for seq in product(ROLES, repeat=n)]
    rows = [
        (i, n, ROLES[role], "")
        for i, seq in enumerate(sequences)
        for n, role in enumerate(seq)
    ]

    def is_complete(seq):
        return bool(re.fullmatch("s?ua(ua|t+a)*", seq))

    def is_valid_prefix(seq):
        return any(is_complete(seq + suffix) for suffix in ("", "a", "ua"))

    formatted = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), part_turns=part_turns
    ).collect()
    assert {row.conv_id for row in formatted} == set(range(len(sequences)))
    for row in formatted:
        seq = sequences[row.conv_id]
        first_invalid = next(
            (n for n in range(len(seq)) if not is_valid_prefix(seq[: n + 1])), None
        )
        assert (row.valid, row.complete) == (is_valid_prefix(seq), is_complete(seq))
        assert (row.rejected_at, row.n_parts) == (
            first_invalid,
            -(-len(seq) // part_turns),
        )


@pytest.mark.parametrize("template", [ChatTemplate(), ANGLE_BRACKET_TEMPLATE])
def test_text_with_control_strings_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\%012#< :\n?😀",
        "### ",
        "Assistant: ",
        "</turn>",
        "</turn",
        "<|end|>",
        "<|start|>",
    ]
    roles = ["user", "assistant", "assistant", "User", "a: b</turn>"]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 12)))
        for n in range(2000)
    ]
    turns = create_df(
        spark, [(n // 5, n % 5, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    result = format_conversations(turns, template).select(
        "conv_id",
        "text",
        parse_turns(F.col("text"), template),
        extract_loss_text(F.col("segments"), template),
    )
    for conv_id, text, parsed_turns, loss_text in result.collect():
        expected = messages[5 * conv_id : 5 * conv_id + 5]
        assert parsed_turns == expected
        assert loss_text == "".join(
            content for role, content in expected if role == "assistant"
        )
        assert text.count(template.closing) == text.count(template.opening) == 5


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        *[(1, 0, "user", None), (1, 1, "assistant", long_text)],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, None, None, "first"),
        ],
        *[(None, -3, "user", ""), (None, 4, "assistant", "ok")],
    ]
    turns = create_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit(9), "segments": F.lit("x")}
    )
    result = format_conversations(turns).select(
        "conv_id", "valid", parse_turns(F.col("text"))
    )
    assert result.orderBy("conv_id").collect() == [
        (None, True, [("user", ""), ("assistant", "ok")]),
        (1, True, [("user", ""), ("assistant", long_text)]),
        (2, False, [("", "first"), ("user", "a"), ("user", "a"), ("user", "b")]),
    ]
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_long_conversation_is_split_without_losing_turns(spark):
    rows = [(1, n, ["user", "assistant"][n % 2], str(n)) for n in range(5000)]
    parts = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).orderBy("part")
    parts = parts.select("complete", parse_turns(F.col("text")).alias("said")).collect()
    assert [len(part.said) for part in parts] == [1024] * 4 + [904] and parts[
        0
    ].complete
    assert [turn for part in parts for turn in part.said] == [row[2:] for row in rows]


def test_splits_conversations_with_null_or_duplicate_turn_numbers(spark, tiny_limits):
    texts = sorted([*map(str, range(10)), *["same"] * 15])
    rows = [(key, key, "user", text) for key in (None, 7) for text in reversed(texts)]
    parts = format_conversations(
        create_df(spark, [*rows, (8, 99, "user", "")], TURNS_SCHEMA), part_turns=10
    )
    parts = parts.withColumn("said", parse_turns(F.col("text"))).collect()
    for key in (None, 7):
        conv_parts = sorted(
            (row for row in parts if row.conv_id == key), key=lambda row: row.part
        )
        assert [len(row.said) for row in conv_parts] == [10, 10, 5]
        assert [turn.text for row in conv_parts for turn in row.said] == texts
        assert {(row.n_parts, row.rejected_at) for row in conv_parts} == {(3, 1)}
    assert [row.part for row in parts if row.conv_id == 8] == [0]


@pytest.mark.parametrize(
    "flaw",
    [
        {"closing": "\n\n"},
        {"closing": "0end"},
        {"escape": "#"},
        {"final_states": ("nowhere",)},
        {"labels": {"user": "Same", "assistant": "Same"}},
    ],
)
def test_invalid_template_is_rejected(flaw):
    with pytest.raises(ValueError):
        ChatTemplate(**flaw)
