"""Profiling of the applicant table: the figures behind the exploratory report.

Wide statistics are computed in one aggregation over the table (one column
of partial aggregates per statistic) and then turned long with ``stack``;
quantiles are exact and distributed (:mod:`riskframe.functions.ranking`),
with sketch-based variants for tables too large to rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import round_to
from riskframe.functions.ranking import exact_quantiles, join_group_facts, quantiles_from_counts
from riskframe.session import materialize, ship_package
from riskframe.sources.tables import PAST_DUE_COLUMNS

LABEL = "serious_dlq_2yrs"
BOX_FEATURES = ["revolving_utilization", "debt_ratio", "monthly_income", *PAST_DUE_COLUMNS]


def _q(name: str) -> str:
    return f"`{name}`"


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (column, value double) rows, NULLs kept."""
    wide = df.select(*keep, *[F.col(_q(c)).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(keep), list(columns), "column", "value")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, null count (NULL or NaN),
    null percentage at 2 dp, and the table's row and column counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(_q(f.name))
        miss = c.isNull()
        if f.dataType.simpleString() in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields)
    )
    long = wide.selectExpr(
        "_rows", f"stack({len(fields)}, {pairs}) AS (position, column, data_type, null_count)"
    )
    return long.select(
        F.col("position").cast("int").alias("position"),
        "column",
        "data_type",
        F.col("null_count").cast("bigint").alias("null_count"),
        round_to(100.0 * F.col("null_count") / F.col("_rows"), 2).alias("null_pct"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
    )


def missing_ranking(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL or NaN, most missing first (ties by
    stored order)."""
    prof = table_profile(df).where(F.col("null_count") > 0)
    w = Window.orderBy(F.col("null_count").desc(), F.col("position").asc())
    # One row per column of the table: the window covers a handful of rows.
    return prof.select(
        "column", "null_count", "null_pct", F.row_number().over(w).cast("int").alias("rank")
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column.

    Moments take one aggregation; quartiles are found by counting digits of the values
    (:func:`riskframe.functions.ranking.exact_quantiles`), so no value is shuffled.
    """
    long = long_values(df, columns).where(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(
        F.count("*").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(df, {c: (0.25, 0.5, 0.75) for c in columns})
    qs = df.sparkSession.createDataFrame(
        [(c, *q) for c, q in quartiles.items()], "column string, p25 double, p50 double, p75 double"
    )
    return _describe_out(df, columns, moments, qs)


def _describe_out(df, columns, moments, qs):
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(moments, "column", "left").join(qs, "column", "left")
    std = F.when(F.col("count") >= 2, F.col("std"))
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        std.alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def approx_describe_numeric(df: DataFrame, columns: Sequence[str], accuracy: int = 100000) -> DataFrame:
    """As :func:`describe_numeric` with sketch quartiles (rank error at most
    1 / accuracy of the count)."""
    long = long_values(df, columns).where(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    qs = moments.select(
        "column", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )
    return _describe_out(df, columns, moments.drop("_q"), qs)


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, share in percent, and negatives // positives."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(
        F.sum("count").alias("_n"),
        F.sum(F.when(F.col("label") == 0, F.col("count"))).alias("_neg"),
        F.sum(F.when(F.col("label") == 1, F.col("count"))).alias("_pos"),
    )
    k = F.lit(0)
    out = counts.withColumn("_k", k).join(totals.withColumn("_k", k), "_k")
    ratio = F.when(F.col("_pos") > 0, F.floor(F.coalesce(F.col("_neg"), F.lit(0)) / F.col("_pos")))
    return out.select(
        "label",
        "count",
        (100.0 * F.col("count") / F.col("_n")).alias("pct"),
        ratio.cast("bigint").alias("imbalance_ratio"),
    )


def pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlation of column pairs on pairwise-complete rows: a, b, n, corr.

    Each task adds its rows to one set of co-moments of all columns by matrix products, with
    missing values masked out pair by pair, and hands on one row per pair.  ``corr`` is null
    when n < 2 or either column is constant on those rows.
    """
    ship_package(df.sparkSession)
    names = list(dict.fromkeys(c for pair in pairs for c in pair))
    values = df.select(*[F.nanvl(F.col(_q(c)).cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(names)])
    # Moments are taken about the means, so that large values don't swallow small differences.
    centre = np.array([m or 0.0 for m in values.agg(*[F.avg(c) for c in values.columns]).first()])
    sums = ["n", "sx", "sy", "xx", "yy", "xy"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (len(names), len(names))
        total, low, high = np.zeros((len(sums), *size)), np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1) - centre
            known = ~np.isnan(x)
            present, x = known.astype(float), np.where(known, x, 0.0)
            sx, xx = x.T @ present, (x * x).T @ present
            total += np.stack([present.T @ present, sx, sx.T, xx, xx.T, x.T @ x])
            for j in range(len(names) if len(x) else 0):
                both = known & known[:, j : j + 1]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0))
        a, b = np.indices(size)
        columns = [a.ravel(), b.ravel(), *(t.ravel() for t in total), low.ravel(), high.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", *sums, "low", "high"])

    partial = values.mapInArrow(add_up, f"i long, j long, {', '.join(f'{s} double' for s in sums)}, low double, high double")
    all_rows = partial.groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in sums], F.min("low").alias("low"), F.max("high").alias("high"))
    found = {(r.i, r.j): r for r in all_rows.collect()}  # one row per pair of columns

    def correlation(a: str, b: str) -> tuple[int, float | None]:
        i, j = names.index(a), names.index(b)
        r, mirrored = found.get((i, j)), found.get((j, i))
        if r is None or r.n < 2 or r.low == r.high or mirrored.low == mirrored.high:
            return int(r.n) if r else 0, None
        sxx, syy, sxy = r.xx - r.sx**2 / r.n, r.yy - r.sy**2 / r.n, r.xy - r.sx * r.sy / r.n
        return int(r.n), sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None

    return df.sparkSession.createDataFrame([(a, b, *correlation(a, b)) for a, b in pairs], "a string, b string, n long, corr double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete
    rows; each unordered pair is aggregated once and mirrored."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    m = pair_moments(df, pairs)
    mirrored = m.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr")
    both = m.unionByName(mirrored)
    return both.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "n", "corr")


def target_correlation(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Each feature's correlation with the label, most positive first, NULL last."""
    m = pair_moments(df, [(f, label) for f in features])
    order = df.sparkSession.createDataFrame(list(enumerate(features)), "_pos int, a string")
    long = m.join(order, "a")
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("_pos").asc())
    # One row per feature: the window covers a handful of rows.
    return long.select(
        F.col("a").alias("feature"), F.col("corr").cast("double").alias("corr"), F.row_number().over(w).cast("int").alias("rank")
    )


def histogram_by_class(df: DataFrame, value: str = "age", label: str = LABEL, bins: int = 50) -> DataFrame:
    """Equal-width density histogram of ``value`` per class over the class's
    own range; empty bins included, the maximum in the last bin."""
    v = F.col(value).cast("double")
    # Equal values are counted first: only those counts meet the range of their class.
    rows = df.where(F.col(value).isNotNull()).groupBy(F.col(label).alias("label"), v.alias("v")).agg(F.count("*").alias("_c"))
    rng = rows.groupBy("label").agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"), F.sum("_c").alias("_n"))
    same = F.col("_hi0") == F.col("_lo0")
    rng = rng.select(
        "label",
        "_n",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    b = F.floor((F.col("v") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo")))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = join_group_facts(rows, rng, ["label"], "v").groupBy("label", b.alias("bin")).agg(F.sum("_c").alias("count"))
    grid = rng.select("label", "_lo", "_hi", "_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    out = grid.join(counts, ["label", "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "label",
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * w).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * w).alias("bin_end"),
        cnt.alias("count"),
        (cnt / (F.col("_n") * w)).alias("density"),
    )


def box_stats_by_class(df: DataFrame, features: Sequence[str] = BOX_FEATURES, label: str = LABEL) -> DataFrame:
    """Quartiles, whiskers (last value within 1.5 IQR) and outlier counts per
    feature and class, after clipping each feature at its overall p99.

    The table is scanned once into counts per (feature, class, distinct
    value); the p99, the clipping, the quartiles and the whiskers all work on
    that much smaller table, which is checkpointed for the four steps.
    """
    long = long_values(df, features, keep=[label]).where(F.col("value").isNotNull())
    counts = materialize(
        long.groupBy("column", F.col(label).alias("label"), "value").agg(F.count(F.lit(1)).alias("c"))
    )
    overall = counts.groupBy("column", "value").agg(F.sum("c").alias("c"))
    p99 = quantiles_from_counts(overall, ["column"], "value", "c", {"_p99": 0.99})
    clipped = materialize(
        join_group_facts(counts, p99, ["column"], "value")
        .withColumn("value", F.when(F.col("value") > F.col("_p99"), F.col("_p99")).otherwise(F.col("value")))
        .groupBy("column", "label", "value")
        .agg(F.sum("c").alias("c"))
    )
    qs = quantiles_from_counts(clipped, ["column", "label"], "value", "c", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("value")
    out = join_group_facts(clipped, qs, ["column", "label"], "value").groupBy("column", "label").agg(
        F.sum("c").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.sum(F.when((v < lo) | (v > hi), F.col("c")).otherwise(F.lit(0))).alias("outliers"),
    )
    return out.select(
        F.col("column").alias("feature"),
        "label",
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def sentinel_counts(df: DataFrame, columns: Sequence[str] = PAST_DUE_COLUMNS) -> DataFrame:
    """Rows equal to the sentinel codes 96 and 98, per past-due column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c) == 96).alias(f"_a{i}"), F.count_if(F.col(c) == 98).alias(f"_b{i}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _a{i}, _b{i}" for i, c in enumerate(columns))
    long = wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, n_96, n_98)")
    return long.select("column", "n_96", "n_98", (F.col("n_96") + F.col("n_98")).alias("n_sentinel"))


def capped_value_counts(df: DataFrame, columns: Sequence[str] = PAST_DUE_COLUMNS, cap: int = 10) -> DataFrame:
    """Frequencies of each past-due value after capping at ``cap``."""
    long = df.select(*[F.col(c).cast("bigint").alias(c) for c in columns]).unpivot([], list(columns), "column", "value")
    long = long.where(F.col("value").isNotNull()).withColumn(
        "value", F.when(F.col("value") > cap, F.lit(cap).cast("bigint")).otherwise(F.col("value"))
    )
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def anomaly_summary(df: DataFrame) -> DataFrame:
    """Counts of zero ages, utilisation above 1, debt ratios above 10 and
    rows with any past-due sentinel (>= 96)."""
    sentinel = F.lit(False)
    for c in PAST_DUE_COLUMNS:
        sentinel = sentinel | F.coalesce(F.col(c) >= 96, F.lit(False))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("age") == 0).alias("age_zero"),
        F.count_if(F.col("revolving_utilization") > 1).alias("util_over_1"),
        F.count_if(F.col("debt_ratio") > 10).alias("debt_over_10"),
        F.count_if(sentinel).alias("pastdue_sentinel"),
    )


def table_preview(df: DataFrame, n: int = 2, key: str = "applicant_id") -> DataFrame:
    """The ``n`` rows with the smallest key, all columns as stored."""
    return df.orderBy(F.col(key).asc()).limit(n)


__all__ = [
    "table_profile",
    "missing_ranking",
    "describe_numeric",
    "approx_describe_numeric",
    "class_balance",
    "correlation_matrix",
    "target_correlation",
    "histogram_by_class",
    "box_stats_by_class",
    "sentinel_counts",
    "capped_value_counts",
    "anomaly_summary",
    "table_preview",
]
