"""Packs tokenised documents into training sequences of one length.

Best-fit packing in rounds: each partition fills bins with its own pieces, and bins
that are nearly full are done.  The rest go on as items that can't be split, gathered
from several partitions into fewer tasks, and are best-fitted again.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.common import map_columns, stored
from riskframe.session import ship_package

# How a byte-level tokenizer of the GPT-2 family parts a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Closes each document.
END_ID = 0
# Tokens of room that a finished bin may have.
SLACK = 8
# Bins that one task of a later round takes.
BINS_PER_TASK = 50_000


def encoding(definition: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file of the ``tokenizers`` library.

    Token ids of such a file follow the order of its merges, so they are also the
    ranks by which this faster encoder merges.  Special tokens are recognised in texts.
    """
    data = json.loads(definition)
    # The file writes bytes that have no visible character as characters from 256 up.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Text to token ids: by the fast encoder, or by the file's own library where that one gives up."""

    def __init__(self, definition: str) -> None:
        self.definition, self.fast, self.own = definition, encoding(definition), None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern runs out of stack on about a million blanks in a row
            self.own = self.own or Tokenizer.from_str(self.definition)
            return np.array(self.own.encode(text, add_special_tokens=False).ids, np.uint32)


_encoders: dict[str, Encoder] = {}


def token_pieces(
    documents: DataFrame, tokenizer: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc, piece, start, length, ids_crc32): each document's ids and ``END_ID``, cut to ``size``.

    Of a longer document the first piece may be shorter than ``size``.  ``tokenizer``
    is the text of a tokenizer file.  A null text is empty: one piece, the end id.
    Every row is a document of its own, also if its id is null or repeated.
    """
    source = documents.sparkSession.sparkContext.broadcast(tokenizer)
    name = f"{zlib.crc32(tokenizer.encode())}-{len(tokenizer)}"

    def cut(ids: list, texts: list) -> dict[str, list]:
        if name not in _encoders:
            _encoders[name] = Encoder(source.value)
        encode = _encoders[name]
        out: dict[str, list] = {"doc": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        for i, text in zip(ids, texts):
            tokens = np.append(encode(text or ""), END_ID).astype("<u4")
            start, end = 0, len(tokens) % size or size
            while start < len(tokens):
                out["doc"].append(i)
                out["piece"].append((start + size - 1) // size)
                out["start"].append(start)
                out["length"].append(end - start)
                out["ids_crc32"].append(zlib.crc32(tokens[start:end]))
                start, end = end, end + size
        return out

    kind = documents.schema[id_col].dataType.simpleString()
    return map_columns(
        documents.select(id_col, text_col), cut, f"doc {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Positions of the lengths in each bin: longest first, each into the fullest bin it fits."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit n is set when a bin has room for exactly n
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = size, len(bins)
            bins.append([i])
        room -= lengths[i]
        if room:
            by_room.setdefault(room, []).append(b)
            rooms |= 1 << room
    return bins


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands, gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``size``; all its columns are returned.  Pieces
    are told apart by nothing, so null and repeated ids don't matter.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    piece = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in pieces.schema)
    schema = f"used int, members array<struct<{piece}, offset: long>>"

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: list[int] = []
        members: list[pa.Array] = []
        for batch in batches:
            used += batch.column(0).to_pylist()
            members.append(batch.column(1))
        if not used:
            return
        items = pa.concat_arrays(members)
        bins = best_fit(used, size)
        for start in range(0, len(bins), 10_000):
            part = bins[start : start + 10_000]
            taken = items.take(pa.array([i for b in part for i in b]))
            # Members keep their order; a bin's offsets go up by what stands before it.
            counts = np.diff(taken.offsets.to_numpy())
            flat = taken.flatten()
            before = [at for b in part for at in np.cumsum([0] + [used[i] for i in b[:-1]]).tolist()]
            columns = {f.name: c for f, c in zip(flat.type, flat.flatten())}
            columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(before, counts))
            ends = np.cumsum([len(b) for b in part])
            edges = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], ends))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([sum(used[i] for i in b) for b in part], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns))),
                ],
                ["used", "members"],
            )

    def bins_of(items: DataFrame) -> DataFrame:
        return stored(items.mapInArrow(fit, schema), "bins")

    single = F.array(F.struct(*[F.col(f"`{c}`") for c in pieces.columns], F.lit(0).cast("long").alias("offset")))
    bins = bins_of(pieces.select(F.col("length").cast("int").alias("used"), single.alias("members")))
    done, tasks, count = [], None, None
    while True:
        open_bins = bins.where(F.col("used") < size - SLACK)
        left, least = open_bins.agg(F.count("*"), F.min("used")).first()
        if left == count or tasks == 1 or left < 2:
            done.append(bins)
            break
        # Bins only grow, so one without room for the least filled never takes another.
        joins = (F.col("used") < size - SLACK) & (F.col("used") <= size - least)
        done.append(bins.where(~joins))
        tasks, count = -(-left // BINS_PER_TASK), left
        bins = bins_of(bins.where(joins).repartition(tasks))
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionAll(more)
    # Numbered first: a number given beside inline() would count pieces.
    packed = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    return packed.select("sequence_id", F.inline("members"))
