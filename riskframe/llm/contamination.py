"""Finds passages of test questions and answers in documents.

One Aho-Corasick automaton holds every window of the test items' words.  It scans
each document's normalised words once; matches are mapped back to word numbers and
to offsets in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import map_columns

# ASCII letters and digits, and everything beyond ASCII, make up words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes of UTF-8 to their normal form: capitals lowered, what parts words to a space.
NORMAL = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
# Characters of test items for one automaton; longer lists of items are scanned in turns.
ITEM_CHARS = 20_000_000

# Automata that this Python worker has built.
_built: dict[str, ahocorasick.Automaton] = {}


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def spaced(words: list[bytes]) -> str:
    """The words with a space before and after each, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[object, str | None]], window: int) -> ahocorasick.Automaton:
    """Holds each window's number of words and the items that have it."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            windows.setdefault(spaced(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, merged (start, end) word ranges of all matches, and the items matched."""
    words = normal_words(text)
    matches = list(automaton.iter(spaced(words))) if words and len(automaton) else []
    if not matches:
        return len(words), [], set()
    # The space after word i stands at the sum of the lengths so far.
    after = np.cumsum([len(w) + 1 for w in words])
    ends = np.searchsorted(after, [at for at, _ in matches]) + 1
    items = set().union(*(own for _, (_, own) in matches))
    return len(words), merged([(int(e) - n, int(e)) for e, (_, (n, _)) in zip(ends, matches)]), items


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Code-point offsets in ``text`` of ranges of its words."""
    places = [m.span() for m in WORD.finditer(text)] if ranges else []
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A window is ``window`` consecutive words of an item, or a shorter item as a
    whole.  ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the ids of the items concerned as sorted strings, and ``spans`` the hit
    passages as code points, end exclusive.  Null and empty texts have no words, on
    either side.  An item with a null id is searched for but not listed; items that
    share an id are one item.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_col].dataType.simpleString()
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = total // ITEM_CHARS + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(turns))

    def search(turn: int) -> Callable[..., dict[str, list]]:
        name = uuid.uuid4().hex
        source = spark.sparkContext.broadcast([tuple(r) for r in items.where(part == turn).collect()])

        def run(ids: list, texts: list, ranges: list, items: list) -> dict[str, list]:
            if name not in _built:
                _built[name] = build_automaton(source.value, window)
            n_words = []
            for i, text in enumerate(texts):
                n, more, own = scan(_built[name], text)
                n_words.append(n)
                if more:
                    ranges[i] = merged([*map(tuple, ranges[i]), *more])
                    items[i] = sorted({*items[i], *own} - {None})
            if turn < turns - 1:
                return {"id": ids, "text": texts, "ranges": ranges, "items": items}
            return {
                id_col: ids,
                "n_words": n_words,
                "n_hit": [sum(b - a for a, b in x) for x in ranges],
                "items": items,
                "spans": [original_spans(t, x) if x else [] for t, x in zip(texts, ranges)],
            }

        return run

    rows = documents.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.array().cast("array<array<int>>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    for turn in range(turns - 1):
        rows = map_columns(rows, search(turn), f"id {kind}, text string, ranges array<array<int>>, items array<string>")
    return map_columns(
        rows,
        search(turns - 1),
        f"`{id_col}` {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>",
    )
