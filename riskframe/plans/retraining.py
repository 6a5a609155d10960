"""The applicant model trained again on defaults observed in the decision log.

Decisions before a date train the new model, later ones compare it with the scores that
the deployed models gave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning as cl
from riskframe.operators import evaluation as ev
from riskframe.operators import modeling as md
from riskframe.operators import neighbours as nb
from riskframe.plans import models as mm
from riskframe.plans.primary import LABEL
from riskframe.session import dataset_tag, materialize, work_dir
from riskframe.sources.artifacts import append_run_record, new_version, stamp
from riskframe.sources.tables import borrowers, score_log

RETRAINED_VERSION = "outcome-boosted-1"
NEIGHBOURS = 5


def observed_outcomes(log: DataFrame, applicants: DataFrame) -> DataFrame:
    """Applicants of a positive age with the score and outcome of their latest decision.

    ``label`` is the observed outcome; the label that the applicant table has is dropped.
    """
    known = log.where("score is not null and outcome is not null")
    latest = known.groupBy("applicant_id").agg(
        F.max_by(F.struct("scored_at", "score", F.col("outcome").alias("label")), F.struct("scored_at", "log_id")).alias("_last")
    )
    return cl.keep_valid_age(applicants.drop(LABEL)).join(latest.select("applicant_id", "_last.*"), "applicant_id")


def fit_on_outcomes(train: DataFrame, params: md.BoostParams) -> tuple[md.SavedModel, int]:
    """The fitted model with its cleaning statistics, and the number of rows it was trained on.

    Defaulters are oversampled unless too few have all features.
    """
    stats = cl.fit_statistics(train)
    rows = materialize(cl.prepare_features(train, stats, keep=("applicant_id", "label")))
    complete = rows.where(F.col("label") == 1).dropna(subset=list(mm.FEATURES)).limit(NEIGHBOURS + 1).count()
    if complete > NEIGHBOURS:
        rows = materialize(mm.unpack_features(nb.smote(rows, mm.FEATURES, k=NEIGHBOURS, seed=params.seed), mm.FEATURES))
    pipeline = md.fit_boosted(rows, mm.FEATURES, params)
    described = md.boost_params_dict(params)
    return md.SavedModel(pipeline, list(mm.FEATURES), RETRAINED_VERSION, "boosted_trees", stats.as_dict(), described), rows.count()


def compare_by_month(scored: DataFrame) -> DataFrame:
    """Per UTC month of ``scored_at``: AUC and Brier score of ``new`` and of the logged ``score``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / 86400).cast("int"))
    rows = scored.withColumn("month", F.trunc(day, "month"))
    arms = F.explode(F.create_map(F.lit("new"), F.col("new"), F.lit("logged"), F.col("score"))).alias("arm", "score")
    auc = ev.roc_auc(rows.select("month", "label", arms), ["month", "arm"])
    auc = auc.groupBy("month").agg(*[F.max(F.when(F.col("arm") == a, F.col("auc"))).alias(f"{a}_auc") for a in ("new", "logged")])
    rates = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.avg("label").alias("default_rate"),
        F.avg((F.col("new") - F.col("label")) ** 2).alias("new_brier"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("logged_brier"),
    )
    return rates.join(auc, "month").select(
        "month", "applicants", "default_rate", "new_auc", "logged_auc", "new_brier", "logged_brier"
    )


def retrain_on_outcomes(
    spark: SparkSession, root: str, test_from: str = "2026-04-01T00:00:00Z", n_trees: int | None = None, log: str | None = None
) -> DataFrame:
    """Train on decisions before ``test_from``, save the model and test it month by month on the others."""
    params = mm.DEFAULT_BOOST.with_(n_trees=n_trees, seed=mm.SEED, scale_pos_weight=1.0)
    rows = materialize(observed_outcomes(score_log(spark, root), borrowers(spark, root)))
    later = F.col("scored_at") >= F.lit(test_from).cast("timestamp")
    model, trained = fit_on_outcomes(rows.where(~later), params)
    path = new_version(work_dir(spark, "models", dataset_tag(root), "retrained_on_outcomes"))
    md.save_model(spark, model, path)

    test = cl.prepare_features(rows.where(later), mm.model_stats(model), keep=("scored_at", "score", "label"))
    scored = materialize(md.predict(model.pipeline, test, out="new").select("scored_at", "score", "label", "new"))
    whole = scored.agg(
        F.avg((F.col("new") - F.col("label")) ** 2).alias("brier_score"), F.count(F.lit(1)).alias("n")
    ).first()
    append_run_record(
        spark, log or mm.run_log_path(spark, root), model_name=RETRAINED_VERSION, dataset="outcomes", seed=params.seed,
        train_rows=trained, val_rows=whole.n, metrics={"brier_score": whole.brier_score}, params=model.params,
    )
    stamp(spark, path, "done")
    return compare_by_month(scored)
