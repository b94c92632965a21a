"""Tests for chat formatting. All chat turns are synthetic test data."""

import hashlib
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    random_text,
    count_executed_shuffles,
    read_input_rows,
)
from tiltyard.llm.chat import (
    ChatTemplate,
    GrammarError,
    Turn,
    audit_conversations,
    format_conversations,
)

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("### ", ": ", "</s>", "\n\n"),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>", escape="~"),
]
FRAGMENTS = [
    "<turn>",
    "</turn",
    ">",
    "\\",
    "\n",
    "#",
    " ",
    ":",
    "</s>",
    "<|im_end|>",
    "~",
    "a",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def table(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in ("block", "part", "loss_spans")}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows):
    for conv_id, group in groupby(sorted(rows), lambda row: row[0]):
        turns = [row[2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), sha256(loss_text)


@settings(max_examples=1000, deadline=None)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3),
)
def test_turns_round_trip_without_marker_injection(template, turns):
    rendered_turns = [template.render(turn) for turn in turns]
    assert template.parse("".join(text for text, _, _ in rendered_turns)) == turns
    for turn, (text, start, end) in zip(turns, rendered_turns):
        assert template.unescape(text[start:end]) == turn.text
        assert (
            template.turn_end not in text[start:end]
            and template.turn_start not in text[start:end]
        )


@pytest.mark.parametrize(
    "text, spelling",
    [
        (r"C:\temp > x", r"C:\temp > x"),
        (r"C:\temp </turn>", r"C:\temp </turn\>"),
        (r"a\\b <turn>", r"a\\\\b <turn\>"),
    ],
)
def test_render_applies_minimal_escaping(text, spelling):
    assert (
        ChatTemplate().render(Turn("user", text))[0]
        == f"<turn>user\n{spelling}</turn>\n"
    )


@pytest.mark.parametrize(
    "text",
    [
        "hello",
        "<turn>user\nopen",
        "<turn>user\na<turn>b</turn>\n",
        "<turn>user\na</turn>",
    ],
)
def test_parser_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(text)


def test_rejects_self_overlapping_marker():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(role_end=":", turn_end="\n\n")


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        *[(1, 1, "assistant", "é")] * 2,
        (1, 0, None, None),
    ]
    formatted_rows = format_conversations(
        table(spark, [*rows, (None, 5, "assistant", "")])
    ).collect()
    assert {
        (row.conv_id, row.block): (row.text, list(map(tuple, row.loss_spans)))
        for row in formatted_rows
    } == {
        (1, 0): (
            "<turn>\n</turn>\n"
            + "<turn>assistant\né</turn>\n" * 2
            + "<turn>user\nb</turn>\n",
            [(31, 32), (56, 57)],
        ),
        (1, None): ("<turn>user\nlast</turn>\n", []),
        (None, 0): ("<turn>assistant\n</turn>\n", [(16, 16)]),
    }


def test_long_conversation_is_split_and_round_trips(spark):
    turns = [
        (("user", "assistant")[index % 2], random_text(index, 9) + "</turn>\\")
        for index in range(200)
    ]
    turns.append(("assistant", random_text("long", 30_000)))
    rows = [
        (3, index if index < 200 else None, *turn) for index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        table(spark, rows), block_turns=16, part_chars=500
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)

    part_lengths = [len(row.text) for row in formatted_df.collect()]
    assert sorted(part_lengths)[-2] <= 500
    assert to_multiset(audit_conversations(formatted_df).collect()) == to_multiset(
        [
            (
                3,
                201,
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                sum(part_lengths),
            )
        ]
    )


def test_is_whole_is_set_only_on_rows_with_a_complete_conversation(spark):
    turns_by_conv = {
        1: [0, 1, 3],
        2: [0, 4],
        3: [8, 9],
        4: [-1, 0],
        5: [0, 1, 2, 3, 3, 3],
    }
    rows = [
        (conv_id, turn, "assistant", f"say {turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    formatted_df = format_conversations(
        table(spark, rows), block_turns=4, part_chars=100
    )
    assert [row.conv_id for row in formatted_df.collect() if row.is_whole] == [1]
    repartitioned_df = formatted_df.repartition(5)
    assert to_multiset(
        audit_conversations(repartitioned_df).drop("formatted_chars").collect()
    ) == to_multiset(reference_digests(rows))


def test_typical_conversations_are_shuffled_once_and_round_trip(spark, small_tables):
    formatted_df = format_conversations(
        spark.read.parquet(f"{small_tables}/conversations.parquet")
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        formatted_df._jdf.queryExecution(), "formatted"
    )
    audit_df = audit_conversations(formatted_df).drop("formatted_chars")
    assert (
        len(re.findall(r"Exchange\nInput .*\btext#", plan)) == 1
        and count_executed_shuffles(audit_df) == 0
    )
    rows = read_input_rows(
        small_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    assert to_multiset(audit_df.collect()) == to_multiset(reference_digests(rows))


def test_invalid_utf8_becomes_replacement_character(spark):
    corrupted_df = table(spark, [(1, 0, "user", "")]).withColumn(
        "text", F.lit(b"caf\xe9").cast("string")
    )
    assert (
        format_conversations(corrupted_df).first().text
        == "<turn>user\ncaf\ufffd</turn>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(format_conversations(table(spark, []))).collect() == []
