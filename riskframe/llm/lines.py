"""Removes lines that many documents repeat, keeping one copy of each.

Line keys live in a store of sorted runs.  Each batch of documents is reduced to
one entry per line key, loses the entries that the store already settles, and is
added as a run of its own; when a level has gathered ``FANOUT`` runs they are
merged into one run of the next level.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import ASCII_LOWER, map_columns, shared_folder, stored

BLANKS = b" \t\n\r\x0b\x0c"
FANOUT = 3


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks and ASCII capitals; None if it is short."""
    line = line.strip(BLANKS)
    if len(line) < min_chars or (not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line.translate(ASCII_LOWER))


def line_keys(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(doc, key) for the distinct long lines of each document that has an id."""

    def keys(ids: list, texts: list) -> dict[str, list]:
        out: dict[str, list] = {"doc": [], "key": []}
        for i, text in zip(ids, texts):
            own = {line_key(x, min_chars) for x in text.encode("utf-8", "replace").split(b"\n")} - {None}
            out["doc"] += [i] * len(own)
            out["key"] += own
        return out

    rows = documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    return map_columns(rows.select(F.col(id_col).cast("long"), text_col), keys, "doc long, key binary")


class LineRuns:
    """Levelled sorted runs of line keys: how many documents hold a key, and the largest id among them."""

    def __init__(self, spark: SparkSession, min_docs: int) -> None:
        self.spark, self.min_docs = spark, min_docs
        self.folder = shared_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def merged(self) -> DataFrame:
        """One entry per key over all runs."""
        return self._merge([path for level in self.levels for path in level])

    def _merge(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("key binary, holders long, keeper long").parquet(*paths)
        return runs.groupBy("key").agg(F.sum("holders").alias("holders"), F.max("keeper").alias("keeper"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/{self.written}"
        run.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (doc, key) rows; no document may be in two batches."""
        run = keys.groupBy("key").agg(F.count("*").alias("holders"), F.max("doc").alias("keeper"))
        if self.written:
            settled = self.merged().where(F.col("holders") >= self.min_docs)
            settled = settled.select(F.col("key").alias("known"), F.col("keeper").alias("last"))
            run = run.join(settled, (F.col("key") == F.col("known")) & (F.col("keeper") <= F.col("last")), "left_anti")
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            paths, self.levels[level] = self.levels[level], []
            self._write(self._merge(paths), level + 1)
            level += 1


def drop_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
    batches: int = 4,
) -> DataFrame:
    """``documents`` with repeated lines removed from ``text_col``, plus ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters (blanks at its ends and ASCII case
    ignored) that at least ``min_docs`` documents hold stays only in the document
    with the largest id.  Batches run from the largest ids down, so most keys are
    settled early.  A null text counts as one empty line and stays null.  Rows
    with a null id are neither counted nor changed; rows that share an id are one
    document.  ``id_col`` must be an integer.  Columns that already have the name of a
    count are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped")
    low, high = documents.agg(F.min(id_col), F.max(id_col)).first()
    runs = LineRuns(spark, min_docs)
    step = 1 if low is None else (high - low) // batches + 1
    for b in reversed(range(batches if low is not None else 0)):
        part = documents.where(F.col(id_col).between(low + b * step, low + (b + 1) * step - 1))
        runs.add(line_keys(part, id_col, text_col, min_chars).distinct())
    names = documents.columns
    at = names.index(text_col)
    numbered = documents.toDF(*[f"c{i}" for i in range(len(names))])  # no name can clash with the join's
    if runs.written:
        # Stored, so that nothing stands between the join and its shuffles: only then can
        # Spark split the documents that share one very common line.
        repeated = stored(runs.merged().where(F.col("holders") >= min_docs).select("key", "keeper"), "repeated-lines")
        drops = (
            line_keys(documents, id_col, text_col, min_chars)
            .join(repeated, "key")
            .where(F.col("doc") != F.col("keeper"))
            .groupBy(F.col("doc").alias("_doc"))
            .agg(F.collect_set("key").alias("_drop"))
        )
        rows = numbered.join(drops, F.col(f"c{names.index(id_col)}") == F.col("_doc"), "left").drop("_doc")
    else:
        rows = numbered.withColumn("_drop", F.lit(None).cast("array<binary>"))

    def rebuild(*columns: list) -> dict[str, list]:
        *kept, drop = columns
        texts, n_lines, n_dropped = [], [], []
        for text, gone in zip(kept[at], drop):
            if text is None or not gone:
                texts.append(text)
                n_lines.append(text.count("\n") + 1 if text else 1)
                n_dropped.append(0)
                continue
            gone, lines = set(gone), text.encode("utf-8", "replace").split(b"\n")
            stay = [x for x in lines if line_key(x, min_chars) not in gone]
            texts.append(b"\n".join(stay).decode("utf-8", "replace"))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        return dict(zip(names, kept)) | {text_col: texts, "n_lines": n_lines, "n_dropped": n_dropped}

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_columns(rows, rebuild, f"{fields}, n_lines long, n_dropped long")
