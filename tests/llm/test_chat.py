"""Test chat examples against a reference formatter and for exact round trips, on synthetic turns."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from deedflow.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    expand_replies,
    extract_loss_text,
)
from deedflow.llm.chat_audit import audit_examples
from deedflow.llm.queries import audit_chat_examples
from tests.llm.support import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_turns(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|turn|>{role}<|text|>{text}</s>" for role, text in turns)


def collect_examples(spark, rows, **options) -> dict:
    """Return each example's full text and loss text, keyed by ``(conv_id, example)``."""
    extra_cols = {
        name: lit(1) for name in ("end", "first", "targets", "count", "part", "example")
    }
    parts = expand_replies(
        table(spark, rows, TURNS_SCHEMA).withColumns(extra_cols), **options
    ).collect()
    examples = {}
    for row in sorted(parts, key=lambda row: row.part):
        text, loss_text = examples.get((row.conv_id, row.example), ("", ""))
        assert text.count("<|turn|>") == row.part * options.get("turns_per_part", 0)
        assert not loss_text
        examples[row.conv_id, row.example] = (
            text + row.text,
            row.text[row.loss_start : row.loss_end],
        )
    return examples


def test_each_example_includes_prior_turns_with_loss_on_reply_only(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n} 😀") for n in range(41)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "anyone?")]
    random.Random(0).shuffle(rows)
    assert collect_examples(spark, rows, examples_per_task=3) == {
        (1, n): (format_turns(turns[: 2 * n + 2]), turns[2 * n + 1][1])
        for n in range(20)
    }


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_long_conversation_is_split_into_bounded_parts_without_data_loss(
    spark, keep_unanswered
):
    rng = random.Random(2)
    roles = ["user"] * 9 + rng.choices(["user", "assistant"], k=70) + ["user"] * 11
    turns = [(role, f"turn {n} é") for n, role in enumerate(roles)]
    rows = [(1, n * n - 50, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "assistant", "hi")
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    options = {
        "keep_unanswered": keep_unanswered,
        "turns_per_part": 4,
        "examples_per_task": 3,
    }

    reply_indices = [n for n, role in enumerate(roles) if role == "assistant"]
    expected = [(format_turns(turns[: n + 1]), turns[n][1]) for n in reply_indices]
    expected += [(format_turns(turns), "")] * keep_unanswered
    assert collect_examples(session, rng.sample(rows, len(rows)), **options) == {
        **{(1, n): example for n, example in enumerate(expected)},
        (2, 0): (format_turns([("assistant", "hi")]), "hi"),
    }


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_edge_case_turns_are_preserved_in_deterministic_order(spark, turns_per_part):
    long_text = "é" * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", None),
        (None, 0, None, "first"),
        (2, 0, "user", "unanswered"),
        (3, 0, "assistant", long_text),
    ]
    ordered_turns = [
        ("", "first"),
        ("assistant", ""),
        *[("assistant", "b")] * 2,
        ("user", "last"),
    ]
    assert collect_examples(
        spark, rows, keep_unanswered=True, turns_per_part=turns_per_part
    ) == {
        **{
            (None, n): (format_turns(ordered_turns[: n + 2]), t)
            for n, t in enumerate(["", "b", "b", ""])
        },
        (2, 0): (format_turns([("user", "unanswered")]), ""),
        (3, 0): (format_turns([("assistant", long_text)]), long_text),
    }
    assert collect_examples(spark, []) == {}


def test_control_strings_are_escaped_and_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.control_strings,
        *"<[\\\n|>$",
        "/s>",
        "INST]",
        "|turn|>",
        "x",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        n: [(make_fuzz_text(), make_fuzz_text()), ("assistant", make_fuzz_text())]
        for n in range(300)
    }
    rows = [
        (n, i, *turn)
        for n, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    examples_df = expand_replies(table(spark, rows, TURNS_SCHEMA))
    parsed_df = examples_df.select(
        "conv_id", "text", DEFAULT_TEMPLATE.parse(col("text")), extract_loss_text()
    )
    results = parsed_df.collect()
    assert len(results) == len(conversations)
    for conv_id, text, turns, loss_text in results:
        assert (turns, loss_text) == (
            conversations[conv_id],
            conversations[conv_id][1][1],
        )
        assert [text.count(m) for m in DEFAULT_TEMPLATE.control_strings] == [
            2,
            2,
            2,
            0,
            0,
            0,
            0,
            0,
        ]


def test_audit_reconstructs_turns_and_replies(spark):
    turns = [("user", "hi"), ("assistant", "</s>"), ("assistant", "é"), ("user", "bye")]
    turns_df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, "</s>é")]
    (audit,) = audit_chat_examples(turns_df).collect()
    total_chars = sum(len(format_turns(turns[:n])) + len("\\") for n in (2, 3, 4))
    assert audit == (1, 4, digests[0], 5, digests[1], total_chars, 3)
    parts_df = expand_replies(turns_df, keep_unanswered=True, turns_per_part=1)
    assert audit_examples(parts_df).collect() == [audit]
    assert audit_chat_examples(table(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("markers", [{"opening": "###"}, {"closing": "<|turn|>"}])
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
