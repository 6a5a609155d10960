"""Loan-application model enriched with history features.

``train_enriched_model`` compares boosted trees on the 17 application
columns with boosted trees on all 49 enriched features, on one shared
stratified split, and saves the enriched model with both column lists.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.operators import explain as ex
from riskframe.operators import history as hi
from riskframe.operators import modeling as md
from riskframe.operators import sampling as sm
from riskframe.plans import history as hp
from riskframe.plans import models as mm
from riskframe.plans import scoring as sc
from riskframe.session import dataset_tag, work_dir
from riskframe.sources.artifacts import append_run_record, latest_version, new_version, save_table, stamp
from riskframe.sources.tables import read_table

ENRICHED_VERSION = "enriched-boosted-1"
APPLICATION_VERSION = "application-boosted-1"
ENRICHED_PARAMS = md.BoostParams(n_trees=300, max_depth=4, learning_rate=0.05)
HISTORY_TABLES = [hi.ROLLUPS[r][0] for r in hi.ROLLUP_ORDER]
INPUT_TABLES = ["loan_applications", *HISTORY_TABLES]


def _path(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "models", dataset_tag(root), name)


def enriched_model_path(spark: SparkSession, root: str, params: md.BoostParams) -> str:
    import hashlib
    import json

    tag = hashlib.sha1(json.dumps(md.boost_params_dict(params), sort_keys=True).encode()).hexdigest()[:10]
    return _path(spark, root, f"enriched_boosted_{tag}")


def enriched_splits(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The enriched table with a stratified 70/15/15 split on TARGET."""
    data = hp.build_enriched_dataset(spark, root).withColumnRenamed("TARGET", "label")
    return sm.stratified_split(data, key=hi.KEY, label="label", seed=seed)


def train_enriched_model(
    spark: SparkSession,
    root: str,
    n_trees: int | None = None,
    max_depth: int | None = None,
    learning_rate: float | None = None,
    seed: int = 42,
    log: str | None = None,
) -> DataFrame:
    """Application-only versus enriched boosted trees on the same split.

    Neither arm is oversampled.  Reports test metrics at probability > 0.5,
    the F1-optimal validation threshold, the AUC difference and, for the
    enriched arm, its five most important history features.  The enriched model is
    saved as a new version, with the application-only one inside it; both count once
    training is done.  The run record goes to the run log of this data, or to ``log``.
    """
    params = ENRICHED_PARAMS.with_(n_trees=n_trees, max_depth=max_depth, learning_rate=learning_rate, seed=seed)
    data = enriched_splits(spark, root, seed).cache()
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "validation")
    test = data.where(F.col("split") == "test")
    arms = {"application": hi.APPLICATION_FEATURES, "enriched": hi.ENRICHED_FEATURES}
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    pipes = md.fit_together({arm: partial(md.fit_boosted, train, list(feats), params) for arm, feats in arms.items()})
    results = {}
    path = new_version(enriched_model_path(spark, root, params))
    for arm, feats in arms.items():
        pipe = pipes[arm]
        sc_test = md.predict(pipe, test).select(F.lit(arm).alias("arm"), "label", F.col("probability").alias("score"))
        sc_val = md.predict(pipe, val).select(F.lit(arm).alias("arm"), "label", F.col("probability").alias("score"))
        m = ev.classification_metrics(sc_test, ["arm"]).first()
        best = ev.best_f1_threshold(sc_val, ["arm"]).first()
        top = []
        if arm == "application":
            only = md.SavedModel(pipe, list(feats), APPLICATION_VERSION, "boosted_trees", None, md.boost_params_dict(params))
            md.save_model(spark, only, f"{path}/application")
        else:
            saved = md.save_model(
                spark,
                md.SavedModel(
                    pipe, list(feats), ENRICHED_VERSION, "boosted_trees", None, md.boost_params_dict(params),
                    {"application_columns": hi.APPLICATION_FEATURES, "history_columns": hi.HISTORY_FEATURES},
                ),
                path,
            )
            imp = ex.feature_importance(spark, saved).where(F.col("feature").isin(hi.HISTORY_FEATURES))
            top = [r.feature for r in imp.orderBy(F.col("gain_importance").desc(), "rank").limit(5).collect()]
        results[arm] = (len(feats), m, best.threshold if best else None, top)
    delta = round(results["enriched"][1].auc_roc - results["application"][1].auc_roc, 4)
    rows = [
        (arm, n, m.auc_roc, m.precision, m.recall, m.f1, m.brier_score, thr, delta, top)
        for arm, (n, m, thr, top) in results.items()
    ]
    data.unpersist()
    em = results["enriched"][1]
    append_run_record(
        spark,
        log or mm.run_log_path(spark, root),
        model_name=ENRICHED_VERSION,
        dataset="enriched",
        seed=seed,
        train_rows=counts.get("train", 0),
        val_rows=counts.get("validation", 0),
        metrics={
            "auc_roc": em.auc_roc, "precision": em.precision, "recall": em.recall, "f1": em.f1,
            "accuracy": em.accuracy, "brier_score": em.brier_score,
            "best_threshold": results["enriched"][2] or 0.0, "auc_delta": delta,
        },
        params=md.boost_params_dict(params),
    )
    stamp(spark, path, mm._inputs_stamp(spark, root, INPUT_TABLES, md.boost_params_dict(params)))
    schema = (
        "arm string, n_features int, test_auc double, test_precision double, test_recall double, test_f1 double, "
        "test_brier double, best_threshold double, auc_delta double, top_history_features array<string>"
    )
    return spark.createDataFrame(rows, schema)


def enriched_model(spark: SparkSession, root: str) -> md.SavedModel:
    """The saved enriched model, trained first when missing or stale."""
    params = ENRICHED_PARAMS.with_(seed=42)
    folder = enriched_model_path(spark, root, params)
    want = mm._inputs_stamp(spark, root, INPUT_TABLES, md.boost_params_dict(params))
    if latest_version(spark, folder, want) is None:
        train_enriched_model(spark, root)
    return md.load_model(spark, latest_version(spark, folder, want))


def both_models(spark: SparkSession, root: str) -> dict[str, md.SavedModel]:
    """The application-only and the enriched model of one training."""
    enriched = enriched_model(spark, root)
    return {"application": md.load_model(spark, f"{enriched.path}/application"), "enriched": enriched}


def top_alternate_features(spark: SparkSession, root: str, k: int = 10, returned: int = 5) -> DataFrame:
    """The enriched model's ten most important history features."""
    model = enriched_model(spark, root)
    imp = ex.feature_importance(spark, model).where(F.col("feature").isin(hi.HISTORY_FEATURES))
    top = imp.orderBy(F.col("gain_importance").desc(), F.col("rank").asc()).limit(k).collect()
    rows = [(r.feature, r.gain_importance, i + 1, i + 1 <= returned) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "feature string, gain_importance double, rank int, returned boolean")


def score_enriched_batch(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Score every valid loan application from its 49 features.

    Applications failing the required-field check are quarantined; group
    cut-offs are never used.
    """
    model = enriched_model(spark, root)
    checked = hi.validate_enriched(read_table(spark, root, "loan_applications"))
    if write:
        bad = checked.where(~F.col("is_valid")).select(hi.KEY, "errors")
        save_table(bad, work_dir(spark, "scoring", dataset_tag(root), "enriched_quarantine"))
    valid = checked.where("is_valid").drop("is_valid", "errors")
    feats = hp.stored_features(spark, root)
    rows = hi.align_features(valid.join(feats, hi.KEY, "left"))
    return sc.score_features(spark, model, rows, [hi.KEY], None).drop("_p")
