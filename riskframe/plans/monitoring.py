"""Quality, decision and fairness reports over the model decision log.

The decision log (``score_log``) records every scoring a deployed model made;
outcomes arrive later.  These jobs measure each model version's ranking
quality and calibration, turn scores into decisions, and audit approval rates
across age bands.  Evaluation uses rows with both a score and an outcome,
each ``log_id`` once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import decision, round_to
from riskframe.operators import calibration as ca
from riskframe.operators import evaluation as ev
from riskframe.operators import fairness as fa
from riskframe.session import dataset_tag, materialize, work_dir
from riskframe.sources.artifacts import save_table
from riskframe.sources.tables import score_log

DEFAULT_MODEL_VERSION = "gbt-2026.01"


def _eval_rows(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_rows(score_log(spark, root))


def _grouped_eval_rows(spark: SparkSession, root: str) -> DataFrame:
    return fa.with_age_group(_eval_rows(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each model version against observed outcomes."""
    return ev.roc_auc(_eval_rows(spark, root))


def approx_roc_auc(spark: SparkSession, root: str, n_buckets: int = 4096) -> DataFrame:
    """ROC AUC within about 1/(2 n_buckets) of exact, from one bucketed aggregation."""
    return ev.approx_roc_auc(_eval_rows(spark, root), n_buckets=n_buckets)


def classification_metrics(
    spark: SparkSession, root: str, model_version: str = DEFAULT_MODEL_VERSION, threshold: float = 0.5
) -> DataFrame:
    """AUC, precision, recall, F1, accuracy and Brier score of one model version."""
    rows = ev.evaluation_rows(score_log(spark, root).where(F.col("model_version") == model_version))
    return ev.classification_metrics(rows, ["model_version"], threshold)


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """TP, FP, TN, FN of each model version at a probability cut."""
    return ev.confusion_matrix(_eval_rows(spark, root), ["model_version"], threshold)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve points of each model version."""
    return ev.roc_curve(_eval_rows(spark, root))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct score threshold per model version."""
    return ev.precision_recall_curve(_eval_rows(spark, root))


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The F1-maximising score threshold of each model version."""
    return ev.best_f1_threshold(_eval_rows(spark, root))


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted score against observed default rate in ten bins."""
    return ev.calibration_curve(_eval_rows(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All model versions side by side, best AUC first."""
    return ev.model_comparison(_eval_rows(spark, root))


def _log_once(spark: SparkSession, root: str) -> DataFrame:
    return score_log(spark, root).dropDuplicates(["log_id"])


def decide(spark: SparkSession, root: str, approve_cut: float = 0.3, review_cut: float = 0.6) -> DataFrame:
    """Approve / review / reject for each logged scoring with the global cut-offs."""
    rows = _log_once(spark, root).select("log_id", "model_version", "score")
    return fa.decide(rows, approve_cut, review_cut)


def age_group(spark: SparkSession, root: str) -> DataFrame:
    """The age band of each logged scoring."""
    return fa.with_age_group(_log_once(spark, root).select("log_id", "age"))


def recalibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Logged scores as default probabilities that match observed outcomes, with both decisions.

    Each version's map from score to probability is stored for later scoring.
    """
    maps = ca.fit_score_maps(_eval_rows(spark, root))
    rows = materialize(_log_once(spark, root).where("score is not null").select("log_id", "model_version", "score"))
    save_table(ca.score_map_table(rows, maps), work_dir(spark, "monitoring", dataset_tag(root), "score_maps"))
    out = ca.calibrate(rows, maps)
    return out.select(
        "log_id", "model_version", "score", "calibrated_score",
        decision(F.col("score")).alias("decision"),
        decision(round_to(F.col("calibrated_score"), 9)).alias("calibrated_decision"),
    )


def decide_by_group(
    spark: SparkSession,
    root: str,
    cutoffs: Mapping[str, float] | None = None,
    use_groups: bool = True,
) -> DataFrame:
    """Decide each logged scoring with its age band's approval cut-off."""
    cuts = fa.cutoff_table(spark, fa.PUBLISHED_GROUP_CUTOFFS if cutoffs is None else cutoffs)
    rows = fa.with_age_group(_log_once(spark, root).select("log_id", "age", "score"))
    out = fa.decide_by_group(rows, cuts, use_groups=use_groups)
    return out.select("log_id", "age_group", "cut_off", "score", "decision")


def subgroup_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Size, default rate, AUC, approval rate and mean score per model and age band."""
    return fa.subgroup_metrics(_grouped_eval_rows(spark, root))


def disparate_impact(spark: SparkSession, root: str) -> DataFrame:
    """Four-fifths test per model version."""
    return fa.disparate_impact(subgroup_metrics(spark, root))


def demographic_parity(spark: SparkSession, root: str) -> DataFrame:
    """Largest gap between age-band approval rates per model version."""
    return fa.demographic_parity(subgroup_metrics(spark, root))


def adverse_impact_flags(spark: SparkSession, root: str) -> DataFrame:
    """Age bands approved at under four fifths of the best band's rate."""
    return fa.adverse_impact_flags(subgroup_metrics(spark, root))


def _cutoff_folder(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "fairness", dataset_tag(root), "cutoffs")


def fair_thresholds(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Calibrated approval cut-off per model version and age band;
    the table is stored."""
    out = fa.fair_thresholds(_grouped_eval_rows(spark, root))
    return save_table(out, _cutoff_folder(spark, root), partition_by=("model_version",)) if write else out


def post_calibration_audit(spark: SparkSession, root: str) -> DataFrame:
    """Disparate impact and parity re-tested with the calibrated cut-offs."""
    return fa.post_calibration_audit(_grouped_eval_rows(spark, root))


def fairness_audit(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The full age-band audit per model version, with calibrated cut-offs.

    Writes the cut-off table and the audit report below the checkpoint folder.
    """
    report = fa.fairness_audit(_grouped_eval_rows(spark, root))
    if write:
        report = save_table(report, work_dir(spark, "fairness", dataset_tag(root), "audit_report"))
        cuts = report.select("model_version", "age_group", "cut_off")
        save_table(cuts, _cutoff_folder(spark, root), partition_by=("model_version",))
    return report


def score_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Population stability of each model version's logged scores per UTC
    calendar month against its first month, over ten score bins.

    Drift shows before outcomes arrive, so every logged score counts (each
    log_id once, NULL scores left out).  A PSI above about 0.25 is usually
    read as a material shift.
    """
    rows = _log_once(spark, root).where(F.col("score").isNotNull())
    rows = rows.withColumn("month", _utc_month(F.col("scored_at")))
    out = ev.population_stability(rows, ["model_version"], "month")
    return out.select("model_version", "month", F.col("rows").cast("bigint").alias("rows"), "psi")


def _utc_month(ts):
    """yyyy-MM of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def threshold_sweep_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Approval rate and observed default rate among approved applicants per
    model version and age band, over approval cut-offs 0.05 to 0.95: the table
    behind choosing per-band cut-offs by hand."""
    return fa.threshold_sweep(_grouped_eval_rows(spark, root))
