"""Model jobs on small forests (the defaults are patched to few trees)."""

import math
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import modeling as md
from riskframe.plans import enriched as en
from riskframe.plans import models as mm
from riskframe.plans import primary as pm


@pytest.fixture(scope="module", autouse=True)
def small_forests():
    saved = (mm.DEFAULT_BOOST, mm.BOOSTED_DEFAULT, en.ENRICHED_PARAMS)
    mm.DEFAULT_BOOST = md.BoostParams(n_trees=12)
    mm.BOOSTED_DEFAULT = md.BoostParams(n_trees=12, scale_pos_weight=14.0)
    en.ENRICHED_PARAMS = md.BoostParams(n_trees=12, max_depth=4, learning_rate=0.05)
    yield
    mm.DEFAULT_BOOST, mm.BOOSTED_DEFAULT, en.ENRICHED_PARAMS = saved


def test_train_primary_model(spark, sf001):
    out = mm.train_primary_model(spark, sf001).toPandas()
    assert set(zip(out.model, out.split)) == {(m, s) for m in ("logistic", "boosted_trees") for s in ("validation", "test")}
    for c in ("auc_roc", "precision", "recall", "f1", "accuracy", "brier_score"):
        assert out[c].between(0, 1).all()
    filled = out[out.best_threshold.notna()]
    assert list(zip(filled.model, filled.split)) == [("boosted_trees", "validation")]
    log = mm.run_metadata_log(spark, sf001).toPandas()
    assert len(log) >= 1 and log.metrics.iloc[-1]


def test_roundtrip_identical(spark, sf001):
    rt = mm.model_roundtrip(spark, sf001).toPandas()
    assert (rt.score_saved == rt.score_loaded).all() and rt.score_saved.between(0, 1).all()
    with pytest.raises(FileNotFoundError):
        md.load_model(spark, "/tmp/riskframe-no-such-model")


def test_shap_local_accuracy(spark, sf001):
    sv = mm.shap_values(spark, sf001).toPandas()
    pr = mm.predict_default_probability(spark, sf001).toPandas().set_index("applicant_id")
    tot = sv.groupby("applicant_id").contribution.sum() + sv.groupby("applicant_id").base_value.first()
    logit = np.log(pr.probability / (1 - pr.probability))
    assert (tot - logit.loc[tot.index]).abs().max() < 1e-6
    assert (sv.groupby("applicant_id").size() == 17).all()


def test_local_explanations(spark, sf001):
    le = mm.local_explanations(spark, sf001).toPandas()
    assert le.applicant_id.nunique() == 5
    last = le[le["rank"] == 17]
    assert np.allclose(last.cumulative, np.log(last.probability / (1 - last.probability)), atol=1e-6)


def test_importance_and_summary(spark, sf001):
    imp = mm.feature_importance(spark, sf001).toPandas()
    assert math.isclose(imp.gain_importance.sum(), 1.0) and sorted(imp["rank"]) == list(range(1, 18))
    s = mm.shap_global_summary(spark, sf001).toPandas()
    assert sorted(s["rank"]) == list(range(1, 18)) and (s.mean_abs_contribution >= 0).all()
    prof = mm.shap_effect_profile(spark, sf001).toPandas()
    assert (prof.min_contribution <= prof.avg_contribution + 1e-12).all()


def test_validation_curve(spark, sf001):
    cur = mm.validation_auc_curve(spark, sf001).toPandas().sort_values("round")
    assert list(cur["round"]) == list(range(1, 13))
    full = mm.train_boosted_trees(spark, sf001).first()
    assert math.isclose(cur.val_auc.iloc[-1], full.val_auc, abs_tol=1e-9)
    assert cur.reported.iloc[-1]


def test_stored_parameters_are_used(spark, sf001, tmp_path):
    trials = spark.createDataFrame([(1, 6, 3, 0.2, 12.0, 0.7)], "trial int, n_estimators int, max_depth int, learning_rate double, scale_pos_weight double, cv_auc double")
    trials.selectExpr("*", "5 AS n_folds").write.parquet(str(tmp_path / "trials"))
    out = mm.train_with_stored_parameters(spark, sf001, str(tmp_path / "trials")).toPandas()
    assert sorted(out.split) == ["test", "validation"]
    first = out.iloc[0]
    assert (first.n_estimators, first.max_depth, first.learning_rate, first.subsample, first.scale_pos_weight) == (6, 3, 0.2, 0.8, 1.0)


def test_training_ignores_the_input_layout(spark, sf001):
    train = pm.read_split(spark, sf001, "train")
    params = md.BoostParams(n_trees=4)
    a, b = (md.fit_boosted(train.repartition(n), mm.FEATURES, params) for n in (1, 7))
    pa, pb = (md.predict(m, train).select("applicant_id", "probability").toPandas().set_index("applicant_id") for m in (a, b))
    assert (pa.probability - pb.probability.loc[pa.index]).abs().max() < 1e-9


def test_enriched(spark, sf001):
    out = en.train_enriched_model(spark, sf001).toPandas().set_index("arm")
    assert out.loc["enriched", "n_features"] == 49 and out.loc["application", "n_features"] == 17
    assert len(out.loc["enriched", "top_history_features"]) == 5
    assert len(out.loc["application", "top_history_features"]) == 0
    top = en.top_alternate_features(spark, sf001).toPandas()
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    scored = en.score_enriched_batch(spark, sf001).toPandas()
    assert scored.score.between(0, 1).all()


def test_logistic_baseline_optimum(spark, sf001):
    coef = mm.train_logistic_baseline(spark, sf001).toPandas()
    assert list(coef.feature) == [*mm.FEATURES, "(intercept)"]
    train = pm.read_split(spark, sf001, "train").toPandas()
    x = np.column_stack([train[mm.FEATURES].astype(float).fillna(0.0), np.ones(len(train))])
    y, beta = train.label.to_numpy(float), coef.coefficient.to_numpy()
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    # At the optimum the penalised log-loss has no slope in any direction.
    penalty = np.where(coef.feature == "(intercept)", 0.0, beta)
    slope = (weight * (1 / (1 + np.exp(-x @ beta)) - y)) @ x + penalty
    assert (np.abs(slope) < 1e-3 * (weight @ np.abs(x) + 1)).all()


def test_cross_validation_scores_held_out_rows(spark, sf001):
    out = mm.cross_validated_auc(spark, sf001, k=3, params=md.BoostParams(n_trees=12, max_depth=3)).toPandas()
    assert sorted(out.fold) == [0, 1, 2] and np.allclose(out.mean_auc, out.auc.mean())
    assert (out.train_rows + out.test_rows).nunique() == 1 and out.test_rows.sum() == pm.union_train_val(spark, sf001).count()
    assert out.mean_auc.iloc[0] > 0.65


def meet(monkeypatch, n, *names):
    """Each fit waits until ``n`` of them have begun."""
    begun = Barrier(n, timeout=90)
    for name in names:
        fit = getattr(md, name)
        monkeypatch.setattr(md, name, lambda *args, fit=fit: (begun.wait(), fit(*args))[1])


def test_all_folds_are_fitted_at_the_same_time(spark, monkeypatch):
    number = F.col("id")
    rows = spark.range(200).select(
        number.alias("applicant_id"), (number % 5).cast("int").alias("fold"), (F.floor(number / 5) % 2).alias("label"),
        *[(number % (i + 7)).cast("double").alias(f) for i, f in enumerate(mm.FEATURES)],
    )
    monkeypatch.setattr(mm, "fold_table", lambda *_: rows)
    meet(monkeypatch, 5, "fit_boosted")
    out = mm.cross_validated_auc(spark, "", params=md.BoostParams(n_trees=1)).toPandas()
    assert list(out.fold) == [0, 1, 2, 3, 4] and set(out.test_rows) == {40}


def test_models_of_one_training_are_fitted_at_the_same_time(spark, sf001, monkeypatch):
    meet(monkeypatch, 2, "fit_boosted", "fit_logistic")
    assert {r.model for r in mm.train_primary_model(spark, sf001, n_trees=2).collect()} == {"logistic", "boosted_trees"}
    assert [r.n_features for r in en.train_enriched_model(spark, sf001, n_trees=2).collect()] == [17, 49]


def broadcast_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]


def test_folds_are_not_sent_to_every_task(spark, sf001):
    assert broadcast_joins(mm.fold_table(spark, sf001, 5)) == []


def test_explained_rows_are_not_sent_to_every_task(spark, sf001):
    assert broadcast_joins(mm.shap_values(spark, sf001)) == []


def test_scores_are_not_sent_to_every_task(spark, sf001):
    assert broadcast_joins(mm.model_roundtrip(spark, sf001)) == []


def test_fits_start_from_stored_vectors(spark):
    """The shuffles that prepared the rows aren't part of the jobs of a fit."""
    rows = spark.range(300).select(F.col("id").cast("double").alias("x"), (F.col("id") % 2).alias("__label"), F.lit(1.0).alias("__w"))
    steps = md._training_frame(rows.repartition(5, "x"), ["x"]).rdd.toDebugString().decode()
    assert "Shuffle" not in steps and "Exchange" not in steps


def test_training_partitions_grow_before_their_number_does():
    assert [md.training_partitions(n) for n in (0, 1, 50_000, 50_001, 1_200_000)] == [1, 1, 1, 2, 24]
    assert md.training_partitions(12_000_000) == 24 and md.training_partitions(120_000_000) == 240


def test_split_assignment_is_stored_for_all_passes(spark, sf001, tmp_path, monkeypatch):
    read, assign = spark.sparkContext.accumulator(0), pm.assign_splits

    def counted(raw, seed):
        def look(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        rows = assign(raw, seed)
        return rows.mapInArrow(look, rows.schema)

    monkeypatch.setattr(pm, "assign_splits", counted)
    splits, _ = mm.primary_model_splits(spark, sf001, str(tmp_path / "splits"))
    assert read.value == splits.count()
