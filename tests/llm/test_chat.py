from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql.functions import col, lit

from railgauge.llm.chat import format_conversations, masked_texts, parse_turns
from tests.inspection import get_physical_plan
from tests.llm.corpus import table, tuples

# All conversations in these tests are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chat(formatted):
    text = col("text")
    return formatted.withColumns(
        {"turns": parse_turns(text), "loss": masked_texts(text, col("loss_spans"))}
    )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 9, "assistant", "</turn>"),
        (1, 2, "user", "b"),
        (1, 1, "user", "😀"),
        (1, 5, "assistant", "yes"),
    ]
    formatted = format_conversations(table(spark, rows, TURNS_SCHEMA))
    text = "<turn>user<text>😀<text>b</turn>\n<turn>assistant<text>yes<text><\\/turn></turn>\n"
    assert tuples(formatted) == [(1, 4, 2, text, [(53, 3), (62, 8)])]
    plan = get_physical_plan(formatted)
    assert "Python" not in plan and plan.count(") Exchange") == 1


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "</turn>\n",
        "<text>",
        "\ufeff",
        "😀",
        "$1",
    ]
    roles = ["assistant", "assistant", "user", "<text>assistant", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(20_000 if conv_id == 0 else rng.randint(1, 12))
        ]
        for conv_id in range(150)
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    results = parse_formatted_chat(
        format_conversations(table(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert len(results) == len(conversations)
    for row in results:
        turns = conversations[row.conv_id]
        assert row.turns == turns
        assert row.loss == [text for role, text in turns if role == "assistant"]
        n_messages = len(list(groupby(role for role, _ in turns)))
        assert (
            row.n_messages
            == n_messages
            == row.text.count("<turn>")
            == row.text.count("</turn>")
        )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, "assistant", None),
        (None, 0, None, "first"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        {"turns": lit(1), "messages": lit(2)}
    )
    (row,) = parse_formatted_chat(format_conversations(turns)).collect()
    assert [text for _, text in row.turns] == ["first", "", "a", "a", "b", "last"]
    assert (row.conv_id, row.turns[0].role, row.loss) == (None, "", ["", "last"])
    assert format_conversations(turns.limit(0)).collect() == []


def test_splits_long_conversation_into_segments(spark):
    turns = table(spark, [(1, n, "user", str(n)) for n in range(5)], TURNS_SCHEMA)
    formatted = parse_formatted_chat(
        format_conversations(turns, ["user"], turns_per_segment=2)
    )
    assert tuples(formatted.select("segment", "loss")) == [
        (0, ["0", "1"]),
        (1, ["2", "3"]),
        (2, ["4"]),
    ]


def test_very_long_text_round_trips(spark):
    text = "so </turn> é " * 200_000
    formatted = format_conversations(
        table(spark, [(1, 0, "assistant", text)], TURNS_SCHEMA)
    )
    assert parse_formatted_chat(formatted).first().loss == [text]
