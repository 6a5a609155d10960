"""Stored scores of loan applications, kept current as history rows arrive.

Scores lie beside the history features in one store and change with them in one step.
A batch scores the applications that it has rows for, and those never scored before.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import decision, round_to
from riskframe.operators import history as hi
from riskframe.operators import modeling as md
from riskframe.plans.history_store import merge_history
from riskframe.session import materialize
from riskframe.sources.buckets import BUCKET_ROWS, BucketStore

KEY = hi.KEY
SCORES = "score double, decision string, new_rows bigint, score_before double, decision_before string, version int"


def _latest(rows: DataFrame, by: list[str]) -> DataFrame:
    columns = [c.split()[0] for c in SCORES.split(", ")]
    return rows.groupBy(*by).agg(F.max_by(F.struct(*columns), "version").alias("_last")).select(*by, "_last.*")


def apply_and_rescore(
    spark: SparkSession,
    folder: str,
    batch: int,
    tables: Mapping[str, DataFrame],
    applications: DataFrame,
    model: md.SavedModel,
    bucket_rows: int = BUCKET_ROWS,
) -> bool:
    """Merge one numbered batch of history rows and replace the scores that it changes.

    ``tables`` maps rollup names to the batch's rows, at least one of them.
    ``applications`` has one row per application; those without the fields that scoring
    requires get no score.  Returns False when the batch was applied before.
    """
    store = BucketStore(spark, folder, bucket_rows)
    if batch in store.applied:
        return False
    keys = reduce(DataFrame.unionByName, [df.select(KEY) for df in tables.values()])
    new_rows = keys.groupBy(KEY).agg(F.count(F.lit(1)).alias("new_rows"))
    merge_history(store, tables)
    scored = spark.createDataFrame([], f"{KEY} bigint, {SCORES}")
    if "scores" in store.tables:
        scored = store.read("scores")
    before = scored.select(KEY, F.col("score").alias("score_before"), F.col("decision").alias("decision_before"))

    valid = hi.validate_enriched(applications).where("is_valid").drop("is_valid", "errors")
    known = valid.join(new_rows, KEY, "left").join(before, KEY, "left")
    touched = materialize(known.where("new_rows is not null or score_before is null"))
    features = store.read("applicants").select(KEY, *hi.HISTORY_FEATURES)
    aligned = hi.align_features(touched.join(features, KEY, "left"))
    p = md.predict(model.pipeline, aligned, out="_p").select(
        KEY, round_to(F.col("_p"), 6).alias("score"), decision(F.col("_p")).alias("decision")
    )
    marks = touched.select(KEY, F.coalesce("new_rows", F.lit(0)).alias("new_rows"), "score_before", "decision_before")
    store.merge("scores", p.join(marks, KEY).withColumn("version", F.lit(store.version + 1)), [KEY], _latest)
    store.commit(batch)
    return True


def stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The current score and decision of every scored application."""
    return BucketStore(spark, folder).read("scores").select(KEY, "score", "decision")


def last_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest batch did to the applications that it had rows for."""
    store = BucketStore(spark, folder)
    rows = store.read("scores").where((F.col("version") == store.version) & (F.col("new_rows") > 0))
    return rows.select(
        KEY,
        "new_rows",
        "score_before",
        F.col("score").alias("score_after"),
        "decision_before",
        F.col("decision").alias("decision_after"),
        (~F.col("decision").eqNullSafe(F.col("decision_before"))).alias("changed"),
    )
