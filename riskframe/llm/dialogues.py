"""Repairs the turn structure of damaged conversations at the least cost.

Every conversation is reduced to a signature with one symbol per row: its role and
whether it is whole, cut off or must go.  Signatures are sorted from their ends, so
that equal endings of all conversations share the nodes of one automaton.  Each node
holds, for each state of the role grammar, what the rest of the conversation costs
and the first edit of the best way through it.

A conversation is read row by row in order; none is held in memory as a whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskframe.llm.common import stored
from riskframe.session import ship_package

BLANKS = " \t\n\r\x0b\x0c"
CLOSING = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")

# Costs of the edits; keeping a row is free.
DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1

# Grammar: maybe a system turn, then user and assistant in turns; nothing at all is fine too.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the turn that may come next, unless a system turn opens the conversation.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What the end of a conversation costs in each state, and the first edit there.
END = ((0, 2 * INSERT, INSERT, 0), ("", "I", "I", ""))

SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
# Rows in one Arrow batch that a step hands on.
BATCH = 5_000


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = BATCH) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches; a batch closes early when its strings take 16 MB."""
    held: list[tuple] = []
    weight = 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == size or weight > 16_000_000:
            yield batch()
            held, weight = [], 0
    yield batch()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, a few at a time as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))


def in_order() -> list[Column]:
    """The order of a conversation's rows: by turn, missing ones first; rows of one turn by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def plain_rows(rows: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conversation, turn, role, text), a missing role or text being one space."""
    return rows.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"),
        F.coalesce(text_col, F.lit(" ")).alias("text"),
    )


def signatures(rows: DataFrame) -> DataFrame:
    """Counts of faults and the signature of each conversation in ``rows``, from its last row to its first.

    Symbols: ``d`` for a row that must go, else the role's initial (``x`` for one that the
    grammar lacks), as a capital if the text is cut off.
    """
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conversation").orderBy(*in_order())
    initial = F.substring("role", 1, 1)
    before = F.lag("initial").over(order)
    marked = (
        # All windows and the last step share this one shuffle.
        rows.repartition("conversation")
        .withColumn("copy", F.row_number().over(earlier) > 1)
        .withColumn("initial", initial)
        .withColumn("illegal", before.isNotNull() & ~F.concat(before, "initial").isin(*LEGAL_PAIRS))
        .withColumn("number", F.row_number().over(order))
        .withColumn("role_symbol", F.when(F.col("initial").isin(*STATE_OF), F.col("initial")).otherwise("x"))
        .select(
            "conversation",
            "number",
            "turn",
            "illegal",
            "role_symbol",
            F.when(last == "", "blank").when(F.col("copy"), "duplicate").when(~last.isin(*CLOSING), "truncated").alias("fault"),
        )
        .sortWithinPartitions("conversation", "number")
    )
    key = rows.schema["conversation"].dataType

    def summary(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            symbols, faults, illegal = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0
            first = last = None
            distinct = 0
            for _, _, turn, wrong, role, fault in own:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += wrong
                if fault:
                    faults[fault] += 1
                symbol = "d" if fault in ("blank", "duplicate") else role.upper() if fault else role
                symbols += symbol.encode()
            symbols.reverse()
            gaps = 0 if first is None else last - first + 1 - distinct
            yield (conversation, gaps, *faults.values(), illegal, symbols.decode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long, text = pa.int64(), pa.string()
        types = [to_arrow_type(key), long, long, long, long, long, text]
        names = ["conversation", *(x.split()[0] for x in SUMMARY.split(", "))]
        yield from batches_of(summary(rows_of(batches)), pa.schema(list(zip(names, types))))

    return marked.mapInArrow(run, f"conversation {key.simpleString()}, {SUMMARY}")


@cache
def node(symbol: str, ahead: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[str, ...]]:
    """(added cost, costs, edits) by state of a row that is followed by what costs ``ahead``.

    Costs are given above the least of them, so few different nodes exist.  Of equally
    cheap edits the one with the least initial wins; no two options share an initial, so
    this picks the least sequence of initials as well.
    """
    options = []
    for state in range(4):
        own = [(DELETE + ahead[state], "D")]
        if symbol != "d":
            cut = CUT_OFF * symbol.isupper()
            own.append((REROLE + cut + ahead[FOLLOWING[state]], "R"))
            to = STATE_OF.get(symbol.lower())
            if to == FOLLOWING[state] or (to == SYSTEM and state == START):
                own.append((cut + ahead[to], "K"))
        options.append(own)
    costs = [min(own)[0] for own in options]
    for _ in range(2):  # at most two turns are missing in one place
        costs = [min(c, INSERT + costs[FOLLOWING[s]]) for s, c in enumerate(costs)]
    edits = tuple(min([*own, (INSERT + costs[FOLLOWING[s]], "I")])[1] for s, own in enumerate(options))
    least = min(costs)
    return least, tuple(c - least for c in costs), edits


class Endings:
    """The automaton's path for one signature; the next one in order reuses the nodes of their common ending."""

    def __init__(self) -> None:
        self.signature = ""
        self.kinds: list[tuple[tuple[int, ...], tuple[str, ...]]] = [END]
        self.number = {END: 0}
        # Per node: which kind it is, and the least cost from there on.
        self.path, self.least = array("i", [0]), array("q", [0])

    def move_to(self, signature: str) -> None:
        shared = sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(self.signature, signature)))
        del self.path[shared + 1 :], self.least[shared + 1 :]
        for symbol in signature[shared:]:
            added, *kind = node(symbol, self.kinds[self.path[-1]][0])
            kind = tuple(kind)
            if kind not in self.number:
                self.number[kind] = len(self.kinds)
                self.kinds.append(kind)
            self.path.append(self.number[kind])
            self.least.append(self.least[-1] + added)
        self.signature = signature

    def cost(self) -> int:
        return self.least[-1] + self.kinds[self.path[-1]][0][START]

    def audit(self) -> str:
        at, state, edits = len(self.signature), START, bytearray()
        while edit := self.kinds[self.path[at]][1][state]:
            edits += edit.encode()
            if edit == "K" and self.signature[at - 1] in "sS":
                state = SYSTEM
            elif edit != "D":
                state = FOLLOWING[state]
            at -= edit != "I"
        return edits.decode()


def cheapest_repairs(summaries: DataFrame) -> DataFrame:
    """``summaries`` with ``cost`` and ``audit``: the initials of the cheapest edits, in order.

    ``K`` keeps a row, ``R`` gives it the role that fits, ``D`` deletes it and ``I`` inserts
    an empty turn.
    """
    spark = summaries.sparkSession
    ship_package(spark)
    # The conversation is part of the order, so a signature that most of them have is dealt to many tasks.
    dealt = summaries.repartitionByRange(F.col("signature"), F.xxhash64("conversation"))
    dealt = dealt.sortWithinPartitions("signature")
    at = summaries.columns.index("signature")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, cost, audit = Endings(), 0, ""
        for batch in batches:
            costs, audits = [], []
            for signature in batch.column(at).to_pylist():
                if signature != endings.signature:
                    endings.move_to(signature)
                    cost, audit = endings.cost(), endings.audit()
                costs.append(cost)
                audits.append(audit)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string())], [*batch.schema.names, "cost", "audit"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in summaries.schema)
    return dealt.mapInArrow(run, f"{fields}, cost long, audit string")


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conversation, number, edit, role, text): each edit of each conversation, with the row it leaves.

    ``number`` counts the turns of the repaired conversation from 0; it is null for
    deleted rows.  The edits of a conversation follow one another in one partition.
    """
    blank = F.lit(None)
    plans = repairs.select("conversation", blank.cast("long").alias("turn"), blank.cast("string").alias("role"), blank.cast("string").alias("text"), "audit")
    both = plans.unionByName(rows.withColumn("audit", blank.cast("string")))
    both = both.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *in_order())
    key = rows.schema["conversation"].dataType

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            state, number = START, 0
            for edit in next(own)[4]:
                _, _, role, text, _ = (None, None, None, "", None) if edit == "I" else next(own)
                if edit == "D":
                    yield conversation, None, edit, role, text
                    continue
                if edit == "K" and role[0] == "s":
                    state = SYSTEM
                else:
                    state = FOLLOWING[state]
                yield conversation, number, edit, role if edit == "K" else ROLES[state], text
                number += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(key), pa.int64(), pa.string(), pa.string(), pa.string()]
        schema = pa.schema(list(zip(["conversation", "number", "edit", "role", "text"], types)))
        yield from batches_of(edits(rows_of(batches)), schema)

    return both.mapInArrow(run, f"conversation {key.simpleString()}, number long, edit string, role string, text string")


def repair_conversations(
    rows: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair; and the repaired rows.

    The first table has one row per ``conversation``: ``gaps`` (turn numbers missing between
    the least and the greatest), rows that are ``blank``, ``duplicate`` or ``truncated`` (the
    first of these that fits; a text is truncated if it doesn't end with ``.``, ``!`` or
    ``?``), ``illegal`` pairs of neighbouring roles, and ``cost`` and ``audit`` of
    :func:`cheapest_repairs`.  The second is that of :func:`apply_repairs`.

    Blank and duplicate rows are always deleted.  Rows without a conversation form one of
    their own; a missing role or text is one space, so such a role fits nowhere and
    such a text is blank.  Rows of one turn go by role and text.  Other columns are ignored.
    """
    ship_package(rows.sparkSession)
    rows = plain_rows(rows, conversation_col, turn_col, role_col, text_col)
    # Stored, since dealing signatures by range reads them twice.
    summaries = stored(signatures(rows), "conversation-signatures")
    repairs = stored(cheapest_repairs(summaries), "conversation-repairs")
    return repairs, apply_repairs(rows, repairs)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conversation, digest): the SHA-256 of each repaired conversation's ``role:text`` turns, one per line.

    ``repaired`` comes straight from :func:`apply_repairs`, whose order the digest follows.
    """
    key = repaired.schema["conversation"].dataType

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda r: r[0]):
            state = hashlib.sha256()
            for _, number, role, text in own:
                if number is not None:
                    state.update(f"{chr(10) if number else ''}{role}:{text}".encode("utf-8", "replace"))
            yield conversation, state.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conversation", to_arrow_type(key)), ("digest", pa.string())])
        yield from batches_of(digests(rows_of(batches)), schema)

    kept = repaired.select("conversation", "number", "role", "text")
    return kept.mapInArrow(run, f"conversation {key.simpleString()}, digest string")
