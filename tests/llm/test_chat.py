"""Tests for chat formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tests.plans import get_physical_plan
from tripcast.llm import chat
from tripcast.llm.chat_template import CONTROL_STRINGS, Turn, parse, render, unescape

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

FRAGMENTS = [
    *CONTROL_STRINGS,
    *[s[1:] for s in CONTROL_STRINGS],
    *"<[\\ \n😀",
    "ok",
    "</",
    "[/",
]
CONTENT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLE_STRATEGY = (
    st.sampled_from(["system", "user", "assistant", "assistant", "tool"])
    | CONTENT_STRATEGY
)


def expected_audit_values(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


def test_only_turns_with_control_strings_are_escaped():
    turns = [
        Turn("system", "Be brief"),
        Turn("user", r"C:\new [1]"),
        Turn("assistant", "a</s>b"),
    ]
    text, (span,), escaped_turns = render(turns)
    assert (
        text == "<s><<SYS>>\nBe brief\n<</SYS>>[INST] C:\\new [1] [/INST] a<\\/s>b</s>"
    )
    assert (text[slice(*span)], escaped_turns) == ("a<\\/s>b", 1)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.builds(Turn, ROLE_STRATEGY, CONTENT_STRATEGY), max_size=5))
def test_turns_round_trip_and_spans_contain_no_control_strings(turns):
    text, spans, _ = render(turns)
    bodies = [text[start:end] for start, end in spans]
    assert parse(text) == turns
    assert list(map(unescape, bodies)) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]
    assert not any(marker in body for marker in CONTROL_STRINGS for body in bodies)


@pytest.mark.parametrize(
    "text", ["", "<s>hello", "<s>[INST] open", "<s> a[INST] b [/INST]</s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        parse(text)


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    conversations = {
        1: [(0, "user", None), (1, None, "who"), (2, "assistant", "é</s>" * 50_000)],
        2: [(5, "assistant", "b")] * 2 + [(5, "user", "a"), (None, "assistant", "z")],
        None: [(-3, "tool", ""), (2**62, "assistant", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    audit_df = chat.audit_conversations(chat.format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    expected = [
        (
            conv_id,
            *expected_audit_values(
                [(role or "", text or "") for _, role, text in conv_turns]
            ),
        )
        for conv_id, conv_turns in conversations.items()
    ]
    assert_same_rows(audit_df.collect(), expected)
    assert_same_rows(
        chat.format_and_audit(turns_df).drop("formatted_chars").collect(), expected
    )


def test_large_conversation_is_split_into_bounded_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n} [INST]") for n in range(3000)]
    turns_df = spark.createDataFrame(
        [(7, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    formatted_df = chat.format_conversations(
        turns_df, part_turns=500, part_chars=20_000
    )
    parts = formatted_df.collect()
    assert (
        len({row.block for row in parts}) == 6
        and max(len(row.text) for row in parts) < 20_000
    )
    total_chars = sum(len(row.text) for row in parts)
    assert chat.audit_conversations(formatted_df).collect() == [
        (7, *expected_audit_values(turns), total_chars)
    ]


@pytest.mark.parametrize("part_turns, shuffles", [(100, 1), (10, 3)])
def test_only_split_conversations_need_extra_shuffles(spark, part_turns, shuffles):
    rows = [
        (conv_id or None, n, ("user", "assistant")[n % 2], f"turn {n} </s>")
        for conv_id in range(30)
        for n in range(30 - conv_id)
    ]
    turns_df = spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    expected_df = chat.audit_conversations(
        chat.format_conversations(turns_df, part_turns, part_chars=300)
    )
    audit_df = chat.format_and_audit(turns_df, part_turns, part_chars=300)
    assert_same_rows(audit_df.collect(), expected_df.collect())
    assert get_physical_plan(audit_df).count("Exchange hashpartitioning") == shuffles


def test_handles_empty_input(spark):
    turns_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert chat.audit_conversations(chat.format_conversations(turns_df)).collect() == []
    assert chat.format_and_audit(turns_df).collect() == []
