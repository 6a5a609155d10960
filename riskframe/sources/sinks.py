"""Keyed upserts into Parquet tables.

Without a transactional table format, a keyed merge is written as: split the
table into hash buckets of the key (a partition column), and for each batch
of updates rewrite only the buckets the batch touches.  The merged buckets
are checkpointed before they overwrite their own input, and the write uses
dynamic partition overwrite so untouched buckets are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import materialize
from riskframe.sources.artifacts import path_exists

BUCKET = "_bucket"


def bucket_of(keys: Sequence[str], n_buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int = 16,
) -> None:
    """Replace or insert ``updates`` rows by ``keys`` in the table at ``path``.

    ``updates`` must hold at most one row per key.
    """
    keys = list(keys)
    # Stored first: the steps below read the updates three times, and a stream's are costly.
    upd = materialize(updates.withColumn(BUCKET, bucket_of(keys, n_buckets)))
    if path_exists(spark, path):
        touched = [r[0] for r in upd.select(BUCKET).distinct().collect()]
        if not touched:
            return
        old = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
        kept = old.join(upd.select(*keys), keys, "left_anti")
        merged = kept.unionByName(upd.select(*kept.columns))
        merged = materialize(merged)
    else:
        merged = upd
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)
