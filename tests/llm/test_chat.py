"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from standpipe.llm.chat import ChatTemplate, format_conversations
from standpipe.llm.chat_audit import compute_conversation_digests
from tests.llm.support import (
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows


def turns(spark, rows):
    return add_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def trained(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_turns_in_order_with_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "Sí 😀"),
        (1, 0, "user", "¿Hay agua?"),
        (1, 2, "assistant", None),
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "b"),
        (2, 5, None, "a"),
        (2, 5, None, "a"),
    ]
    rows += [(None, 0, "assistant", r"\### user: </turn>")]
    formatted = collect_records(format_conversations(turns(spark, rows)))
    actual = {
        row["conv_id"]: (row["text"].split("</turn>\n"), trained(row))
        for row in formatted
    }
    assert actual == {
        1: (
            ["### user: ¿Hay agua?", "### assistant: Sí 😀", "### assistant: ", ""],
            ["Sí 😀", ""],
        ),
        2: (["### : a", "### : a", "### : b", "### user: last", ""], []),
        None: (
            [r"### assistant: \\#\## user: <\/turn>", ""],
            [r"\\#\## user: <\/turn>"],
        ),
    }


def test_loss_spans_can_cover_other_roles_and_closing_marker(spark):
    turns_df = turns(
        spark, [(1, 0, "user", "a"), (1, 1, "tool", "b"), (1, 2, "assistant", "c")]
    )
    (row,) = collect_records(
        format_conversations(turns_df, trained_roles=["tool"], train_on_closing=True)
    )
    assert trained(row) == ["b</turn>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", ">\n", "<|énd|>")]
)
def test_adversarial_text_and_long_conversations_round_trip(spark, template):
    rng = random.Random(2)
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *"".join(markers), "\\", "\n", "$0", "é😀", "assistant"]

    def adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", adversarial_text()]), adversarial_text())
            for _ in range(size)
        ]
        for conv_id, size in enumerate([1, 2, 7, 8, 150, *[5] * 40])
    }
    conversations[0] = [("assistant", generate_text(1, 100_000))]
    rows = [
        (c, 10 * n, *turn)
        for c, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    rng.shuffle(rows)
    parts = format_conversations(turns(spark, rows), template, max_turns=7)
    assert max(row["n_turns"] for row in collect_records(parts)) == 7

    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_rows(
        compute_conversation_digests(parts, template).drop("formatted_chars"), expected
    )


@pytest.mark.parametrize("closing", ["\n", "##", "a\\b", "<end<"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(closing=closing)


def test_handles_empty_input(spark):
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).count()
        == 0
    )
