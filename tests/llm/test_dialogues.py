"""Conversation repair against a version that tries every edit."""

import random
from collections import defaultdict

import pytest

from plain_repair import report
from riskframe.llm.dialogues import repair_conversations
from riskframe.llm.queries import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, signature string, number int"


def made_rows():
    """Conversations made up for the test, with every kind of fault."""
    rng = random.Random(5)
    rows = []
    for conversation in range(300):
        turn = rng.choice([0, -3, 10])
        for _ in range(rng.choice([1, 2, 3, 5, 8])):
            turn += rng.choice([0, 1, 1, 1, 2])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", "", "umpire"])
            text = rng.choice(["One.", "Two!", "three", "Why? \n", " \t", "", None, "É.", "x" * 9 + "."]) or ""
            rows.append((conversation, rng.choice([turn, turn, turn, None]), role, text or None))
    rows += [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_made_conversations(spark, parts):
    rows = made_rows()
    own = defaultdict(list)
    for conversation, *row in rows:
        own[conversation].append(row)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(parts)
    got = {r.conv_id: r.asDict() for r in repair_report(table).collect()}
    assert got == {c: {"conv_id": c} | report(r) for c, r in own.items()}


def test_long_conversation_and_repaired_rows(spark):
    # More rows than one Arrow batch holds, made up for the test; every tenth text repeats.
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", "Again." if t % 10 == 9 else f"Text {t}.") for t in range(30_000)]
    repairs, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = repairs.first()
    assert (found.duplicate, found.truncated, found.cost) == (2_999, 0, 2 * 2_999 + 3 * 2_999)
    turns = [r for r in repaired.collect() if r.number is not None]
    assert [r.number for r in turns] == list(range(30_000))
    assert [r.role for r in turns] == ["user", "assistant"] * 15_000
    assert sum(r.text == "" and r.edit == "I" for r in turns) == 2_999


def test_empty_table(spark):
    repairs, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (repairs.count(), repaired.count()) == (0, 0)
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
