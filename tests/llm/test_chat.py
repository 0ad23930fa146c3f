"""Exact round-trip tests for chat examples. All turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from fleetmeter.llm.chat import audit_examples, expand_examples, parse_turns
from tests.compare import values
from tests.llm.corpus import table

FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<role>",
    "</role>",
    "<",
    "\\",
    "/turn>",
    "turn>",
    "\n",
    "😀",
    "$1",
    "ok",
    "assistant",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_expands_each_reply_with_context_and_reply_only_loss_span(spark):
    turns = zip(
        ["system", "user", "assistant", "user", "assistant", "user"],
        ["a<b", "Hi", "Hé", "</turn>", "No", "?"],
    )
    examples_df = expand_examples(
        table(
            spark,
            "conversations",
            [(1, i, *turn) for i, turn in enumerate(turns)][::-1],
        )
    )
    first, second = examples_df.orderBy("example").collect()
    assert first.text == (
        "<turn><role>system</role>a<b</turn>\n<turn><role>user</role>Hi</turn>\n<turn><role>assistant</role>Hé</turn>\n"
    )
    expected_suffix = "<turn><role>user</role><\\/turn></turn>\n<turn><role>assistant</role>No</turn>\n"
    assert (second.text, first.n_turns, second.n_turns) == (
        first.text + expected_suffix,
        3,
        5,
    )
    assert [row.text[row.loss_start : row.loss_stop] for row in (first, second)] == [
        "Hé",
        "No",
    ]


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(0)

    def generate_random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(length)
        ]
        for length in [*range(1, 8)] * 10 + [90]
    ] + [[("user", "long " * 100_000), ("assistant", "<" + "\\" * 50_000 + "turn>")]]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    examples_df = expand_examples(
        table(spark, "conversations", rows), keep_unanswered=True
    )

    for row in examples_df.withColumn("turns", parse_turns(F.col("text"))).collect():
        assert list(map(tuple, row.turns)) == conversations[row.conv_id][: row.n_turns]
    expected = []
    for conv_id, turns in enumerate(conversations):
        replies = "".join(text for role, text in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        expected.append((conv_id, len(turns), digest, len(replies), sha256(replies)))
    assert (
        values(
            audit_examples(examples_df),
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
        )
        == expected
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    examples_df = expand_examples(
        table(spark, "conversations", [*rows, rows[1], (2, 0, "user", "unanswered")])
    )
    (turns,) = values(
        examples_df.select(parse_turns(F.col("text")).alias("turns")), "turns"
    )
    assert list(map(tuple, turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("assistant", "last"),
    ]
