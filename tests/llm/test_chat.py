"""Formatted conversations are read back turn by turn."""

import hashlib
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from riskframe.llm.chat import CONTROL, format_conversations, joined, learned_text, read_turns
from riskframe.llm.queries import formatting_report

SCHEMA = "conv_id long, turn long, role string, text string, segments int, turns int"


def plain(rows):
    """(turns, text to learn) of (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows), key=lambda r: (*r[:2], r[2].encode(), r[3].encode()))
    return [(r, x) for _, _, r, x in rows], "".join(x for _, _, r, x in rows if r == "assistant")


def test_hostile_texts_come_back(spark):
    # Conversations made up for the test from control strings, pieces of them and backslashes.
    rng = random.Random(3)
    parts = [*CONTROL, "\\", "\\\\", "<", "[", "|im_end|>", "/s>", "INST]", "$1", "\n", "é", "a", "<\\/s>", "𝒳"]
    rows = []
    for conversation in range(200):
        for turn in range(rng.choice([1, 2, 5, 9])):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "<|im_sep|>", "a\\"])
            text = rng.choice([None, "".join(rng.choices(parts, k=rng.choice([0, 1, 3, 8])))])
            rows.append((conversation, rng.choice([turn, turn, None]), role, text))
    rows += [(None, 0, "user", "no id"), (None, 0, "user", "no id")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    formatted = format_conversations(table).withColumn("all", joined(F.col("segments")))
    found = formatted.select("conversation", "all", read_turns(F.col("all")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    own = {}
    for conversation, *row in rows:
        own.setdefault(conversation, []).append(row)
    got = found.collect()
    assert len(got) == len(own)
    for r in got:
        turns, learned = plain(own[r.conversation])
        assert ([tuple(t) for t in r.turns], r.learned) == (turns, learned)
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert r["all"].count("<|im_start|>") == r["all"].count("<|im_end|>") == blocks
        assert not any(c in r["all"] for c in CONTROL[3:])


def test_stored_conversations(spark):
    for name in ("sf0.01", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], name)
        table = pd.read_parquet(f"{root}/conversations.parquet").astype(object)
        table = table.where(table.notna(), None)
        got = {r.conv_id: r for r in formatting_report(spark.read.parquet(f"{root}/conversations.parquet")).collect()}
        groups = dict(list(table.groupby("conv_id")))
        assert got.keys() == groups.keys()
        for conversation, group in groups.items():
            turns, learned = plain(group[["turn", "role", "text"]].itertuples(index=False))
            r = got[conversation]
            digest = hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
            assert (r.n_turns, r.turns_sha256) == (len(turns), digest)
            assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_long_and_empty_conversations(spark):
    rows = [(1, t, "user" if t % 3 else "assistant", f"text {t} ") for t in range(40_000)] + [(2, 0, "assistant", "y" * 3_000_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatting_report(table).collect()}
    assert (got[1].n_turns, got[2].loss_chars) == (40_000, 3_000_000)
    assert formatting_report(table.limit(0)).count() == 0
