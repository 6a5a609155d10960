"""How far the inputs of a model have moved from its training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ranking import quantiles_from_counts, running_totals
from riskframe.session import materialize


def _value_counts(df: DataFrame, keys: list[str], features: Sequence[str]) -> DataFrame:
    """Rows per (keys, feature, value), NULL values included; checkpointed."""
    typed = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    long = typed.unpivot(keys, list(features), "feature", "value")
    return materialize(long.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("c")))


def _summary(counts: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    """Rows, share of NULLs and exact median per (keys, feature)."""
    n = F.sum("c")
    missing = F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(F.lit(0)))
    shares = counts.groupBy(*keys, "feature").agg(n.alias(f"{prefix}rows"), (missing / n).alias(f"{prefix}missing_share"))
    known = counts.where(F.col("value").isNotNull())
    median = quantiles_from_counts(known, [*keys, "feature"], "value", "c", {f"{prefix}median": 0.5})
    return shares.join(median, [*keys, "feature"], "left")


def feature_drift(incoming: DataFrame, training: DataFrame, period: str, features: Sequence[str]) -> DataFrame:
    """Each feature of each ``period`` of ``incoming`` against ``training``.

    One row per period and feature: rows, missing_share, training_missing_share,
    median, training_median and ``distance``, the largest difference between the
    two distribution functions (NULL when a side has no value).

    Between two incoming values only the training distribution grows, so the
    largest difference lies at an incoming value or just before one.
    """
    new, old = _value_counts(incoming, [period], features), _value_counts(training, [], features)
    known = new.where(F.col("value").isNotNull())
    points = old.where(F.col("value").isNotNull()).unionByName(known.select("feature", "value", F.lit(0).cast("bigint").alias("c")))
    points = materialize(points.groupBy("feature", "value").agg(F.sum("c").alias("t")))
    trained = running_totals(points, ["feature"], ["value"], ["t"], total_prefix="all_")
    seen = running_totals(known, [period, "feature"], ["value"], ["c"], total_prefix="all_")
    at = F.abs(F.col("cum_c") / F.col("all_c") - F.try_divide("cum_t", "all_t"))
    before = F.abs((F.col("cum_c") - F.col("c")) / F.col("all_c") - F.try_divide(F.col("cum_t") - F.col("t"), F.col("all_t")))
    distance = seen.join(trained, ["feature", "value"]).groupBy(period, "feature").agg(F.max(F.greatest(at, before)).alias("distance"))
    out = _summary(new, [period]).join(_summary(old, [], "training_"), "feature", "left").join(distance, [period, "feature"], "left")
    return out.select(
        period, "feature", "rows", "missing_share", "training_missing_share", "median", "training_median", "distance"
    )
