"""Removes word passages that also occur in an earlier document: seed and extend.

A passage counts when at least ``length`` words in a row are shared.

* Seeds.  Every run of ``length`` words has one winnowed anchor: its ``ANCHOR``-word
  sequence with the least hash.  Equal runs choose equal anchors, so a run can only
  repeat where two documents have an anchor in common.
* Extension.  Documents meet at the anchors they share, each with its own words on
  both sides.  A match grows from the anchor to the left and right over those words
  until it is ``length`` words long, and further while it holds.
* Matches that touch or overlap join into maximal repeats.

Hashes only decide where documents meet; what is removed was compared word by word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import map_columns
from riskframe.llm.words import Words, anchors, mixed, sequences
from riskframe.session import ship_package

ANCHOR = 4
# Anchors that this share of a sample of SAMPLE documents holds aren't counted: no
# task may take all their documents, and they are shared for certain.
FREQUENT, SAMPLE = 0.01, 2000
# Documents that may meet at one anchor.  Beyond it they meet run by run, by all its words.
MEETING = 20_000
# Bytes of text hashed at once; longer texts are cut between words.
BLOCK = 4 << 20

GAP = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists from about ``BLOCK`` bytes each."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + BLOCK)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def pieces(texts: list[str], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text number, first word, words joined by a space), about ``BLOCK`` bytes a list.

    A later piece of a long text repeats ``length - 1`` words, so that each run of
    ``length`` words lies in exactly one piece.
    """
    group, size = [], 0
    for number, text in enumerate(texts):
        first, tail = 0, []
        for words in word_blocks(text.encode("utf-8", "replace")):
            words = tail + words
            group.append((number, first, b" ".join(words)))
            size += len(group[-1][2])
            tail = words[1 - length :]
            first += len(words) - len(tail)
            if size >= BLOCK:
                yield group
                group, size = [], 0
    if group:
        yield group


class Runs:
    """Every run of ``length`` words in some pieces of text, with its anchor."""

    def __init__(self, group: list[tuple[int, int, bytes]], length: int) -> None:
        self.words = Words([piece for _, _, piece in group])
        self.hashes = self.words.hashes()
        grams = sequences(self.hashes, ANCHOR)
        at = anchors(grams, length - ANCHOR + 1)
        text = self.words.text
        self.start = np.flatnonzero(text[: len(at)] == text[length - 1 :][: len(at)])
        self.at = at[self.start]
        self.anchor = grams[self.at]
        piece = text[self.start]
        self.number = np.array([n for n, _, _ in group], np.int64)[piece]
        self.place = np.array([f for _, f, _ in group], np.int64)[piece] + self.start - self.words.first[piece]


def frequent_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Hashes of the anchors that many documents hold, from a bounded sample."""
    total = texts.count()
    part = max(1, total // SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("_id"), F.lit(part)) == 0).select("_text")

    def own(texts: list) -> dict[str, np.ndarray]:
        found = [np.zeros(0, np.uint64)]
        for group in pieces(texts, length):
            runs = Runs(group, length)
            order = np.lexsort((runs.anchor, runs.number))
            number, anchor = runs.number[order], runs.anchor[order]
            new = (np.diff(number, prepend=-1) != 0) | (np.diff(anchor, prepend=np.uint64(0)) != 0)
            found.append(anchor[new])
        return {"anchor": np.concatenate(found).view(np.int64)}

    counts = map_columns(sample, own, "anchor long").groupBy("anchor").count()
    found = counts.where(F.col("count") >= max(20, FREQUENT * total / part)).select("anchor").collect()
    return np.array([r[0] for r in found], np.int64).view(np.uint64)


def shared_anchors(texts: DataFrame, frequent: np.ndarray, length: int) -> DataFrame:
    """(_doc, few, many): a document's anchors that others have too, by how many do."""

    def seeds(ids: list, texts: list) -> dict[str, np.ndarray]:
        anchor, doc = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for group in pieces(texts, length):
            runs = Runs(group, length)
            new = np.flatnonzero((np.diff(runs.at, prepend=-1) != 0) & ~np.isin(runs.anchor, frequent))
            anchor.append(runs.anchor[new])
            doc.append(np.array(ids, np.int64)[runs.number[new]])
        return {"anchor": np.concatenate(anchor).view(np.int64), "doc": np.concatenate(doc)}

    holders = Window.partitionBy("anchor")
    met = map_columns(texts, seeds, "anchor long, doc long").select(
        "anchor",
        "doc",
        (F.min("doc").over(holders) < F.max("doc").over(holders)).alias("shared"),
        (F.count("doc").over(holders) > MEETING).alias("crowded"),
    )
    return (
        met.where("shared")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(
            F.collect_list(F.when(~F.col("crowded"), F.col("anchor"))).alias("few"),
            F.collect_list(F.when(F.col("crowded"), F.col("anchor"))).alias("many"),
        )
    )


def surroundings(texts: DataFrame, frequent: np.ndarray, length: int) -> DataFrame:
    """(meet, doc, mark, runs, places, words): the words around each shared anchor of a document.

    ``words`` holds ``runs`` runs and stands at each of ``places`` (32-bit word numbers).
    It is null where a smaller document of the same block has the same words: that
    match is known already.
    ``mark`` is a checksum of the text, which tells rows with one id apart.
    """

    def marked(number: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return mixed(anchor + mixed(number.astype(np.uint64) + np.uint64(1)))

    def owned(lists: list) -> np.ndarray:
        counts = [len(x or ()) for x in lists]
        flat = np.array([a for x in lists for a in x or ()], np.int64).view(np.uint64)
        return marked(np.repeat(np.arange(len(lists)), counts), flat)

    def around(ids: list, texts: list, few: list, many: list) -> dict[str, list]:
        out = {name: [] for name in ("meet", "doc", "mark", "runs", "places", "words")}
        marks = np.array([zlib.crc32(t.encode("utf-8", "replace")) for t in texts], np.uint32).view(np.int32)
        docs, few, many = np.array(ids, np.int64), owned(few), owned(many)
        for group in pieces(texts, length):
            runs = Runs(group, length)
            own = marked(runs.number, runs.anchor)
            alone = np.isin(own, many) | np.isin(runs.anchor, frequent)
            seed = np.flatnonzero(alone | np.isin(own, few))
            if not len(seed):
                continue
            begins = np.flatnonzero((np.diff(runs.at[seed], prepend=-1) != 0) | alone[seed])
            count = np.diff(np.append(begins, len(seed)))
            begins = seed[begins]
            order = np.lexsort((runs.number[begins], docs[runs.number[begins]]))
            begins, count = begins[order], count[order]
            number, word = runs.number[begins], runs.start[begins]

            data = runs.words.data.tobytes()
            seen, chosen, places, words = {}, [], [], []
            starts, ends = runs.words.starts[word], runs.words.ends[word + count + length - 2]
            edges = zip(docs[number].tolist(), number.tolist(), runs.place[begins].tolist(), starts.tolist(), ends.tolist())
            for i, (doc, text, place, a, b) in enumerate(edges):
                context = data[a:b]
                least, holder, row = seen.get(context, (doc, -1, 0))
                if holder != text:
                    row = len(chosen)
                    seen[context] = (least, text, row)
                    chosen.append(i)
                    places.append(bytearray())
                    words.append(None if least < doc else context)
                places[row] += place.to_bytes(4, "little")

            begins, number, word = begins[chosen], number[chosen], word[chosen]
            known = np.array([w is None for w in words])
            whole = sequences(runs.hashes, length)[word]
            meet = np.where(alone[begins], mixed(runs.anchor[begins] ^ whole), runs.anchor[begins])
            meet = np.where(known, mixed(docs[number].view(np.uint64) + mixed(whole)), meet)
            for name, column in zip(out, (meet.view(np.int64), docs[number], marks[number], count[chosen])):
                out[name] += column.tolist()
            out["places"] += places
            out["words"] += words
        return out

    found = texts.join(shared_anchors(texts, frequent, length), F.col("_id") == F.col("_doc"), "left")
    return map_columns(
        found.select("_id", "_text", "few", "many"),
        around,
        "meet long, doc long, mark int, runs int, places binary, words binary",
    )


def extended_matches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``meet`` and ``doc``: the matches with smaller documents, packed per document.

    A match around an anchor may have its missing words on either side, so each
    division between left and right is looked up among the words that smaller
    documents have there.  ``matches`` holds (mark, first word, end) as 32-bit numbers.
    """
    last, held = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        meet, doc, mark, runs = (batch.column(i).to_numpy() for i in range(4))
        places = batch.column(4).to_pylist()
        known = batch.column(5).is_null().to_numpy(zero_copy_only=False)
        here = np.flatnonzero(~known)
        contexts = batch.column(5).drop_null().to_pylist()
        data = b" ".join([*contexts, b""])
        gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        starts = np.concatenate(([0], gaps + 1))

        # The contexts follow one another word by word, so a run's words are numbered through.
        count = runs[here].astype(np.int64)
        row = np.repeat(here, count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        size = count + length - 1
        word = np.repeat(np.cumsum(size) - size, count) + step
        hit = []
        edges = zip(meet[row].tolist(), doc[row].tolist(), starts[word].tolist(), gaps[word + length - 1].tolist())
        for i, (m, d, a, b) in enumerate(edges):
            if m != last:
                last, held = m, {}
            if held.setdefault(data[a:b], d) < d:
                hit.append(i)

        hit = np.array(hit, np.int64)
        new = (np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(hit))[: len(begins)] - 1
        rows = np.concatenate([row[hit[begins]], np.flatnonzero(known)])
        start = np.concatenate([step[hit[begins]], np.zeros(known.sum(), np.int64)])
        end = np.concatenate([step[hit[ends]], runs[known] - 1]) + length

        # A match goes to every place where its document has these words.
        at = [np.frombuffer(places[r], "<i4") for r in rows]
        each = np.repeat(np.arange(len(rows)), [len(x) for x in at])
        at = np.concatenate([np.zeros(0, np.int64), *at])
        rows, start, end = rows[each], start[each] + at, end[each] + at
        order = np.argsort(doc[rows], kind="stable")
        docs = doc[rows][order]
        packed = np.stack([mark[rows], start, end], axis=1)[order].astype("<i4")
        cuts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))) if len(docs) else np.zeros(0, np.int64)
        parts = [x.tobytes() for x in np.split(packed, cuts[1:])] if len(docs) else []
        yield pa.RecordBatch.from_arrays([pa.array(docs[cuts], pa.int64()), pa.array(parts, pa.binary())], ["_doc", "matches"])


def maximal(matches: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) pairs joined where they touch or overlap, in order."""
    if not len(matches):
        return []
    matches = matches[np.argsort(matches[:, 0])]
    reach = np.maximum.accumulate(matches[:, 1])
    new = np.flatnonzero(np.concatenate(([True], matches[1:, 0] > reach[:-1])))
    return list(zip(matches[new, 0].tolist(), reach[np.append(new[1:], len(matches)) - 1].tolist()))


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The words of ``text`` outside ``spans`` joined by one space, and the number of all its words."""
    kept, n, left = [], 0, spans
    for words in word_blocks(text):
        total = n + len(words)
        within = [s for s in left if s[0] < total]
        left = [s for s in left if s[1] > total]
        for a, b in reversed(within):
            del words[max(a - n, 0) : b - n]
        if words:
            kept.append(b" ".join(words))
        n = total
    return b" ".join(kept), n


def drop_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13
) -> DataFrame:
    """One row per input row: id, kept text, ``n_words``, ``n_removed`` and ``repeats``.

    Words are separated by ASCII blanks.  A word goes when it lies in a run of
    ``length`` words that also starts in a document with a smaller id; the input
    decides, not what is left of it.  The kept words are joined by one space, and
    ``repeats`` lists the maximal removed passages as (start, end) word numbers.
    A null text has no words.  Rows with a null id are returned whole and don't
    count as earlier documents; rows that share an id don't repeat each other.
    Texts may be of any length: they are worked on in blocks.
    ``id_col`` must be an integer, ``length`` more than ``ANCHOR``.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be more than {ANCHOR}")
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    usable = F.col("_id").isNotNull() & F.col("_text").isNotNull()
    texts = rows.where(usable)
    met = surroundings(texts, frequent_anchors(texts, length), length)
    found = (
        met.repartition("meet")
        .sortWithinPartitions("meet", "doc")
        .mapInArrow(lambda batches: extended_matches(batches, length), "_doc long, matches binary")
        .groupBy("_doc")
        .agg(F.collect_list("matches").alias("_matches"))
    )

    def rebuild(ids: list, texts: list, matches: list) -> dict[str, list]:
        kept, n_words, n_removed, repeats = [], [], [], []
        for text, parts in zip(texts, matches):
            data, spans = (text or "").encode("utf-8", "replace"), []
            if parts:
                own = np.frombuffer(b"".join(parts), "<i4").reshape(-1, 3)
                mark = np.array([zlib.crc32(data)], np.uint32).view(np.int32)
                spans = maximal(own[own[:, 0] == mark][:, 1:])
            rest, n = without(data, spans)
            kept.append(rest.decode("utf-8", "replace"))
            n_words.append(n)
            n_removed.append(sum(b - a for a, b in spans))
            repeats.append([{"start": a, "end": b} for a, b in spans])
        return {id_col: ids, text_col: kept, "n_words": n_words, "n_removed": n_removed, "repeats": repeats}

    joined = texts.join(found, F.col("_id") == F.col("_doc"), "left").select("_id", "_text", "_matches")
    others = rows.where(~usable).withColumn("_matches", F.lit(None).cast("array<binary>"))
    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(
        joined.unionByName(others),
        rebuild,
        f"`{id_col}` {kind}, `{text_col}` string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>",
    )
