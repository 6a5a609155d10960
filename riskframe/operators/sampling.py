"""Seeded, partition-independent splits, folds and samples.

Randomness is a 64-bit hash of the row key and the seed, so an assignment
never depends on partitioning, row order or feature values.  Exact split
sizes come from each row's global position in (label, hash, key) order,
which :func:`riskframe.functions.ranking.positions` computes with range
buckets on the hash (uniform, so buckets are balanced without a sketch).
A row at position p joins a split of size T out of n when
floor((p + 1) T / n) > floor(p T / n): the split takes exactly T rows and,
because each class is a contiguous block of positions, every class gets
within one row of its proportional share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ranking import positions

TEST_SHARE = 0.15
VALIDATION_SHARE = 0.15
SPLITS = ("train", "validation", "test")


def key_hash(key: str, seed: int) -> Column:
    """A uniform 64-bit hash of the key and the seed."""
    return F.xxhash64(F.col(key), F.lit(int(seed)))


def _hash_bucket(h: Column) -> Column:
    return F.shiftright(h, 52)


def _part(pos: Column, size: int, total: int) -> Column:
    """floor(pos * size / total), exact for any row count."""
    product = pos.cast("decimal(19,0)") * F.lit(size).cast("decimal(19,0)")
    return F.call_function("div", product, F.lit(max(total, 1)).cast("decimal(19,0)"))


def _takes(pos: Column, size: int, total: int) -> Column:
    """Row at ``pos`` is among ``size`` of ``total`` evenly spaced picks."""
    return _part(pos + 1, size, total) > _part(pos, size, total)


def split_sizes(n: int, test_share: float = TEST_SHARE, val_share: float = VALIDATION_SHARE) -> tuple[int, int]:
    """(test rows, validation rows): test = ceil(share n); validation takes
    ceil(share / (1 - test share) m) of the m rows left."""
    test = math.ceil(test_share * n)
    m = n - test
    val = math.ceil(val_share / (1.0 - test_share) * m)
    return test, val


def stratified_split(
    df: DataFrame,
    key: str = "applicant_id",
    label: str = "label",
    seed: int = 42,
    test_share: float = TEST_SHARE,
    val_share: float = VALIDATION_SHARE,
) -> DataFrame:
    """Add ``split`` (train / validation / test), stratified by ``label``.

    The row count is the only figure that reaches the Spark driver.
    """
    n = df.count()
    test, val = split_sizes(n, test_share, val_share)
    m = n - test
    h = key_hash(key, seed)
    ranked = positions(
        df.withColumn("_h", h),
        [],
        [label, "_h", key],
        bucket=F.struct(F.col(label), _hash_bucket(F.col("_h"))),
        name="_p",
    )
    p = F.col("_p")
    in_test = _takes(p, test, n)
    q = p - _part(p, test, n)
    in_val = _takes(q, val, m)
    split = F.when(in_test, F.lit("test")).when(in_val, F.lit("validation")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_p")


def stratified_folds(df: DataFrame, k: int = 5, key: str = "applicant_id", label: str = "label", seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class, rows are dealt round-robin
    in hash order, so each fold holds floor(c/k) or ceil(c/k) of a class."""
    h = F.xxhash64(F.col(key), F.lit(int(seed)), F.lit("folds"))
    ranked = positions(
        df.withColumn("_h", h), [label], ["_h", key], bucket=_hash_bucket(F.col("_h")), name="_r"
    )
    return ranked.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_h", "_r")


def bounded_sample(df: DataFrame, n: int = 2000, key: str = "applicant_id", seed: int = 42) -> DataFrame:
    """At most ``n`` distinct rows, each equally likely: the rows with the
    ``n`` smallest seeded key hashes (a bounded top-k, no full sort)."""
    if n <= 0:
        return df.limit(0)
    h = F.xxhash64(F.col(key), F.lit(int(seed)), F.lit("sample"))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (2 * class count) per label value."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_n"))
    k = F.lit(0)
    out = counts.withColumn("_k", k).join(total.withColumn("_k", k), "_k")
    return out.select("label", "count", (F.col("_n") / (2.0 * F.col("count"))).alias("weight"))
