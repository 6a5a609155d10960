"""Default probabilities from model scores, by isotonic regression on observed outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.evaluation import score_counts
from riskframe.session import materialize


def fit_score_maps(rows: DataFrame, group_col: str = "model_version") -> dict[str, IsotonicRegressionModel]:
    """Per group, the non-decreasing map from ``score`` to the least squared error on ``label``.

    Equal scores are counted first, so the fit sees each distinct score once.
    """
    counts = materialize(score_counts(rows, [group_col]))
    weight = F.col("pos") + F.col("neg")
    points = counts.select(group_col, "score", (F.col("pos") / weight).alias("label"), weight.cast("double").alias("weight"))
    groups = [r[0] for r in counts.select(group_col).distinct().collect()]
    fit = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight")
    return {g: fit.fit(points.where(F.col(group_col) == g)) for g in groups if g is not None}


def score_map_table(rows: DataFrame, maps: dict[str, IsotonicRegressionModel], group_col: str = "model_version") -> DataFrame:
    """The maps as (group, score, probability) points, with straight lines between them."""
    points = [
        (g, float(s), float(p)) for g, m in maps.items() for s, p in zip(m.boundaries.toArray(), m.predictions.toArray())
    ]
    return rows.sparkSession.createDataFrame(points, f"{group_col} string, score double, probability double")


def calibrate(rows: DataFrame, maps: dict[str, IsotonicRegressionModel], group_col: str = "model_version") -> DataFrame:
    """Add ``calibrated_score`` to rows with a score; NULL for groups without a map."""
    unknown = ~F.coalesce(F.col(group_col).isin(list(maps)), F.lit(False))
    out = rows.where(unknown).withColumn("calibrated_score", F.lit(None).cast("double"))
    for g, m in maps.items():
        own = m.setFeaturesCol("score").setPredictionCol("calibrated_score").transform(rows.where(F.col(group_col) == g))
        out = out.unionByName(own)
    return out
