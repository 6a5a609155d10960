"""Formats conversations as chat-markup text for training, with Spark expressions only.

The turns of a conversation are collected and sorted, neighbouring turns of one role
become one block, and the blocks are joined::

    <|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi.<|im_sep|>How are you?<|im_end|>

Control strings inside texts are broken by a backslash, so a text can't open or close
a turn, and :func:`read_turns` gets every turn back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that mean something to chat models: those of this markup, and common ones of others.
# None of them may begin inside another.
CONTROL = (START, BETWEEN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

OPENERS = "[" + "".join(re.escape(c) for c in sorted({c[0] for c in CONTROL})) + "]"
RESTS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escaped(text: Column) -> Column:
    """``text`` with backslashes doubled and one put after the first character of each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({OPENERS})(?={RESTS})", r"$1\\")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    # Doubled backslashes never stand alone, so a single one marks a control string.
    return F.replace(F.regexp_replace(text, rf"({OPENERS})\\(?={RESTS})", "$1"), F.lit("\\\\"), F.lit("\\"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is computed once however often the body's lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merged(turns: Column) -> Column:
    """An array of (role, texts) blocks: neighbouring (role, text) turns of one role together."""

    def blocks(turns: Column) -> Column:
        def opens(at: Column) -> Column:
            return (at == 1) | (F.get(turns, at - 1)["role"] != F.get(turns, at - 2)["role"])

        def block(starts: Column, at: Column, n: Column) -> Column:
            end = F.coalesce(F.get(starts, n + 1), F.size(turns) + 1)
            texts = F.transform(F.slice(turns, at, end - at), lambda x: x["text"])
            return F.struct(F.get(turns, at - 1)["role"].alias("role"), texts.alias("texts"))

        starts = F.filter(F.sequence(F.lit(1), F.size(turns)), opens)
        return let(starts, lambda starts: F.transform(starts, lambda at, n: block(starts, at, n)))

    return let(turns, blocks)


def segments_of(blocks: Column, learned: str) -> Column:
    """An array of (text, loss) segments that make up the formatted conversation."""

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_block(block: Column) -> Column:
        head = F.concat(F.lit(START), escaped(block["role"]), F.lit(BETWEEN))
        mark = F.lit(False)
        turns = F.transform(
            block["texts"],
            lambda text, n: F.array(
                segment(F.when(n == 0, head).otherwise(BETWEEN), mark), segment(escaped(text), block["role"] == learned)
            ),
        )
        return F.concat(F.flatten(turns), F.array(segment(F.lit(END), mark)))

    return F.flatten(F.transform(blocks, of_block))


def joined(segments: Column) -> Column:
    """The text that ``segments`` make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_conversations(
    rows: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned: str = "assistant",
) -> DataFrame:
    """(conversation, segments): each conversation as an array of (text, loss) segments.

    The segments joined are the formatted text (:func:`joined`); ``loss`` is true for the
    texts of the role ``learned`` and nothing else.  Turns are sorted by number, missing
    ones first, then by role and text.  A missing role or text is empty; repeated rows
    are repeated turns; rows without a conversation form one.  Other columns are
    ignored.  A formatted conversation is one value, so its size is bounded by what a row can
    hold (2 GB).
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    turns = rows.groupBy(F.col(conversation_col).alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conversation", segments_of(merged(F.col("turns")), learned).alias("segments"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before."""

    def of_block(parts: Column) -> Column:
        role = unescaped(F.get(parts, F.lit(0)))
        texts = F.slice(parts, F.lit(2), F.size(parts) - 1)
        return let(role, lambda role: F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text"))))

    blocks = F.filter(F.split(text, re.escape(END)), lambda b: b != "")
    inside = F.transform(blocks, lambda b: F.split(F.substring(b, len(START) + 1, 2**31 - 1), re.escape(BETWEEN)))
    return F.flatten(F.transform(inside, of_block))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
