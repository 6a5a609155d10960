"""Groups near-duplicate documents by their SimHash fingerprints.

Fingerprints within a few bits of each other are found by joining a binary trie
with itself: pairs of nodes go down together, add up the bits in which they differ,
and are left as soon as the sum exceeds what is allowed at that depth.

The allowance grows with depth.  The 64 bits are cut into ``bits + 1`` blocks, and
the trie is built once for each block as the leading one.  If two fingerprints
differ in at most ``bits`` bits, then for some leading block the first n blocks
hold fewer than n differing bits, for every n.  So the leading block is equal, and
each of its values is a subtree that a task can join on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import ASCII_LOWER, map_columns, stored
from riskframe.session import ship_package

SEED = 42
# Node pairs that are expanded at once; more wait their turn.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the XXH64 hashes of word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip([0, *ends][:n], ends[min(shingle, len(words)) - 1 :])
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def blocks(bits: int) -> list[int]:
    """Widths of ``bits + 1`` blocks that make up 64 bits."""
    width, more = divmod(64, bits + 1)
    return [width + (i < more) for i in range(bits + 1)]


def trie_join(values: np.ndarray, widths: list[int]) -> Iterator[np.ndarray]:
    """Some at a time, pairs of positions in sorted, distinct ``values`` that differ in fewer bits than there are blocks.

    ``widths`` are the block widths from the top bit down; pairs that differ in the
    first n blocks by n bits or more are left to another leading block.
    """
    if not len(values):
        return
    allowed = np.repeat(np.arange(len(widths)), widths)
    top = values >> np.uint64(64 - widths[0])
    first = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    last = np.append(first[1:], len(values))
    # A node is a range of values; a pair holds two of them and the differing bits so far.
    root = np.stack([first, last, first, last, np.zeros_like(first)])
    waiting = [(widths[0], root[:, last - first > 1])]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            waiting += [(depth, pairs[:, i : i + FRONTIER]) for i in range(0, pairs.shape[1], FRONTIER)]
            continue
        a0, a1, b0, b1, errors = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(values[i] ^ values[j]) < len(widths)
            yield np.stack([i[near], j[near]])
            a0, a1, b0, b1, errors = pairs[:, ~single]
        if not len(a0) or depth == 64:
            continue
        bit = np.uint64(1 << (63 - depth))

        def middle(lo: np.ndarray, bit: np.uint64 = bit) -> np.ndarray:
            """Where the values with this bit set begin, for nodes that begin at ``lo``."""
            return np.searchsorted(values, (values[lo] & ~(bit | (bit - np.uint64(1)))) | bit)

        am, bm = np.minimum(middle(a0), a1), np.minimum(middle(b0), b1)
        same = a0 == b0
        children = [
            np.stack([a0, am, b0, bm, errors]),
            np.stack([am, a1, bm, b1, errors]),
            np.stack([a0, am, bm, b1, errors + 1]),
            np.stack([am, a1, b0, bm, errors + 1])[:, ~same],  # the mirror image of the one before
        ]
        down = np.concatenate(children, axis=1)
        lone = (down[0] == down[2]) & (down[1] - down[0] == 1)
        keep = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= allowed[depth]) & ~lone
        waiting.append((depth + 1, down[:, keep]))


def least_linked(n: int, found: Iterator[np.ndarray]) -> np.ndarray:
    """For each of ``n`` positions the least position that the pairs in ``found`` connect it with.

    Pairs are merged whenever about ``FRONTIER`` of them wait, however many there are in all.
    """
    label, waiting, size = np.arange(n), [], 0
    for pairs in found:
        waiting.append(pairs)
        size += pairs.shape[1]
        if size > FRONTIER:
            label, waiting, size = merged(label, waiting), [], 0
    return merged(label, waiting)


def merged(label: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The least position connected with each one, by ``label`` so far and more pairs."""
    pairs = np.concatenate([np.stack([np.arange(len(label)), label]), *found], axis=1)
    label = label.copy()
    while True:
        before = label.copy()
        least = np.minimum(label[pairs[0]], label[pairs[1]])
        np.minimum.at(label, pairs[0], least)
        np.minimum.at(label, pairs[1], least)
        np.minimum.at(label, before[pairs[0]], least)
        np.minimum.at(label, before[pairs[1]], least)
        label = label[label]
        if (label == before).all():
            return label


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """(a, b) links that connect all of the distinct ``print`` values within ``bits`` bits.

    Each task returns a tree over what it has found connected, not every pair.
    """
    widths = blocks(bits)
    shifts = [sum(widths[:i]) for i in range(len(widths))]
    turned = [
        F.struct(
            F.lit(i).alias("lead"),
            (F.shiftleft("print", s).bitwiseOR(F.shiftrightunsigned("print", 64 - s)) if s else F.col("print")).alias("value"),
        )
        for i, s in enumerate(shifts)
    ]
    rows = prints.select(F.explode(F.array(*turned)).alias("x")).select("x.lead", "x.value")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        lead = np.concatenate([x for x, _ in parts]) if parts else np.zeros(0, np.int32)
        value = np.concatenate([x for _, x in parts]).view(np.uint64) if parts else np.zeros(0, np.uint64)
        for i, shift in enumerate(shifts):
            own = np.sort(value[lead == i])
            label = least_linked(len(own), trie_join(own, widths[i:] + widths[:i]))
            other = np.flatnonzero(label != np.arange(len(own)))
            back = own if not shift else (own >> np.uint64(shift)) | (own << np.uint64(64 - shift))
            ends = [pa.array(back[x].view(np.int64)) for x in (other, label[other])]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    # Leading blocks may differ in width by a bit; the narrowest one's bits keep all equal blocks together.
    subtree = F.shiftrightunsigned("value", 64 - min(widths))
    return rows.repartition("lead", subtree).mapInArrow(join, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node: the least node it is connected with.

    Alternates two steps until nothing changes: each node hands its least neighbour
    to its larger neighbours, then to its smaller ones.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        small = small.union(least.select("u", "m")).where("a <> b").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.union(edges.select("b", "b").distinct())


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, bits: int = 4
) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id reachable over such links.  ASCII capitals
    count as small letters.  A text without words, or null, has fingerprint zero
    and is linked like any other.  A row with a null id keeps its place in the
    chain of links but is never a ``component_id`` unless no other id is there.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def prints(ids: list, texts: list) -> dict[str, list]:
        marks = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return {id_col: ids, "fingerprint": marks.view(np.int64)}

    marked = map_columns(documents.select(id_col, text_col), prints, f"`{id_col}` {kind}, fingerprint long")
    marked = stored(marked, "fingerprints")
    groups = stored(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("least")), "prints")
    joined = components(near_links(groups.select("print"), bits))
    linked = groups.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    ids = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(ids, "component").select("print", "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("print"), "left").select(
        id_col, "fingerprint", "component_id"
    )
