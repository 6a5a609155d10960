"""Keyed tables in hash buckets, changed together batch by batch.

A batch rewrites the buckets that its keys fall into and leaves the others alone.
An index file, written last, names the files that make up each table.  So readers
see all of a batch or nothing of it, one that failed half-way leaves the tables as
they were, and one that comes again is skipped.  Tables get more buckets as they
grow: the work for a batch follows its own size, not that of the table or the number
of earlier batches.  Replaced files stay on disk, so that a table read earlier
remains readable; nothing refers to them any more.  A store takes one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import materialize
from riskframe.sources.artifacts import list_dir, new_version, path_exists, read_text, write_whole
from riskframe.sources.sinks import BUCKET, bucket_of

BUCKET_ROWS = 1_000_000


class BucketStore:
    """The tables below ``folder`` as of the last finished batch.

    ``bucket_rows`` is the mean number of rows in a bucket at which a table gets four
    times as many buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_rows: int = BUCKET_ROWS):
        self.spark, self.folder, self.bucket_rows = spark, folder, bucket_rows
        self.version, self.applied, self.tables = 0, [], {}
        index = f"{folder}/index"
        names = [n for n, _ in list_dir(spark, index) if n.endswith(".json") and n[0] != "."] if path_exists(spark, index) else []
        if names:
            last = max(names)
            self.version = int(last.removesuffix(".json"))
            stored = json.loads(read_text(spark, f"{index}/{last}"))
            self.applied, self.tables = stored["applied"], stored["tables"]

    def read(self, name: str, buckets: Sequence[str] | None = None) -> DataFrame:
        """The table ``name``, or some of its buckets."""
        table = self.tables[name]
        files = table["files"] if buckets is None else {b: table["files"][b] for b in buckets}
        schema = T.StructType.fromJson(table["schema"])
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{name}/{f}" for f, _ in files.values()])

    def merge(
        self, name: str, rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Merge ``rows`` into the table ``name``; returns the buckets it rewrote.

        ``combine`` gets stored and new rows together and the columns to group them by
        (bucket and keys), which it must return with its result.  Nothing counts
        before :meth:`commit`.
        """
        rows = materialize(rows)
        table = self.tables.get(name, {"buckets": 1, "files": {}})
        n = table["buckets"]
        total = rows.count() + sum(count for _, count in table["files"].values())
        while total > n * self.bucket_rows:
            n *= 4
        if n == table["buckets"]:
            hit = {str(r[0]) for r in rows.select(bucket_of(keys, n)).distinct().collect()}
        else:
            hit = set(table["files"])
        old = sorted(hit & set(table["files"]))
        if old:
            rows = self.read(name, old).unionByName(rows, allowMissingColumns=True)
        # Grouping by bucket and keys needs no second shuffle after this one.
        new = combine(rows.withColumn(BUCKET, bucket_of(keys, n)).repartition(BUCKET), [BUCKET, *keys])
        version = new_version(f"{self.folder}/{name}")
        new.write.partitionBy(BUCKET).parquet(version)
        schema = new.drop(BUCKET).schema
        stored = self.spark.read.schema(T.StructType([*schema, T.StructField(BUCKET, T.IntegerType())])).parquet(version)
        folder = version.rpartition("/")[2]
        files = {
            str(r[0]): [f"{folder}/{BUCKET}={r[0]}", r["count"]] for r in stored.groupBy(BUCKET).count().collect()
        }
        kept = {b: f for b, f in table["files"].items() if b not in hit}
        self.tables[name] = {"buckets": n, "files": kept | files, "schema": schema.jsonValue()}
        return self.read(name, list(files))

    def commit(self, batch: int) -> None:
        """Make the merged tables current and note ``batch`` as applied."""
        self.applied, self.version = [*self.applied, batch], self.version + 1
        text = json.dumps({"applied": self.applied, "tables": self.tables})
        path = f"{self.folder}/index/{self.version:010d}.json"
        taken = path_exists(self.spark, path)
        if not taken:
            write_whole(self.spark, path, text)
        if taken or read_text(self.spark, path) != text:
            raise RuntimeError(f"another writer changed {self.folder} meanwhile; run batch {batch} again")
