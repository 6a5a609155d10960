import pytest
from riskframe.plans import monitoring as mon

CASES = [
    ("roc_auc", mon.roc_auc, ["model_version"]),
    ("confusion_matrix", mon.confusion_matrix, ["model_version"]),
    ("classification_metrics", mon.classification_metrics, ["model_version"]),
    ("model_comparison", mon.model_comparison, ["model_version"]),
    ("precision_recall_curve", mon.precision_recall_curve, ["model_version", "threshold"]),
    ("best_f1_threshold", mon.best_f1_threshold, ["model_version"]),
    ("calibration_curve", mon.calibration_curve, ["model_version", "bin"]),
    ("roc_curve", mon.roc_curve, ["model_version", "point"]),
    ("age_group", mon.age_group, ["log_id"]),
    ("decide", mon.decide, ["log_id"]),
    ("decide_by_group", mon.decide_by_group, ["log_id"]),
    ("subgroup_metrics", mon.subgroup_metrics, ["model_version", "age_group"]),
    ("disparate_impact", mon.disparate_impact, ["model_version"]),
    ("demographic_parity", mon.demographic_parity, ["model_version"]),
    ("adverse_impact_flags", mon.adverse_impact_flags, ["model_version", "age_group"]),
    ("fair_thresholds", mon.fair_thresholds, ["model_version", "age_group"]),
    ("post_calibration_audit", mon.post_calibration_audit, ["model_version", "age_group"]),
    ("fairness_audit", mon.fairness_audit, ["model_version", "age_group"]),
    ("score_drift_by_month", mon.score_drift_by_month, ["model_version", "month"]),
    ("threshold_sweep_by_group", mon.threshold_sweep_by_group, ["model_version", "age_group", "cut_off"]),
]


def test_approx_auc_within_bound(spark, sf001):
    exact = {r.model_version: r for r in mon.roc_auc(spark, sf001).collect()}
    approx = mon.approx_roc_auc(spark, sf001).collect()
    assert {r.model_version for r in approx} == set(exact)
    for r in approx:
        e = exact[r.model_version]
        assert (r.n, r.positives, r.negatives) == (e.n, e.positives, e.negatives)
        assert abs(r.auc - e.auc) <= 1e-3


def test_calibrated_cutoffs_reach_target(spark, sf001):
    from pyspark.sql import functions as F

    from riskframe.operators import evaluation as ev
    from riskframe.operators import fairness as fa
    from riskframe.sources.tables import score_log

    rows = fa.with_age_group(ev.evaluation_rows(score_log(spark, sf001)))
    cuts = fa.fair_thresholds(rows, digits=12)
    j = rows.join(cuts, ["model_version", "age_group"])
    got = j.groupBy("model_version", "age_group").agg(
        F.avg((F.col("score") <= F.col("cut_off")).cast("double")).alias("r"), F.first("target").alias("t"),
        F.first("cut_off").alias("c"),
    )
    for r in got.collect():
        assert r.c >= 0.3
        assert r.r >= r.t - 1e-12
