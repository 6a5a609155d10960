"""Binary-classifier evaluation over (label, score) tables.

Every function takes a DataFrame with a 0/1 ``label`` and a ``score`` column
plus any grouping columns, so one implementation serves logged models, folds,
boosting rounds and fairness groups.  Curves and the exact AUC are computed
from per-distinct-score counts and exact running sums (see
:mod:`riskframe.functions.ranking`), never from a window over a whole class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import bin_by_edges, safe_div
from riskframe.functions.ranking import count_below, even_quantiles, join_group_facts, positions, running_totals
from riskframe.session import materialize


def evaluation_rows(score_log: DataFrame) -> DataFrame:
    """Logged scorings with both a score and an observed outcome; a log_id
    that repeats (re-delivered copies) counts once.  Adds ``label``."""
    return (
        score_log.where(F.col("score").isNotNull() & F.col("outcome").isNotNull())
        .select("log_id", "applicant_id", "model_version", "age", "score", F.col("outcome").alias("label"))
        .dropDuplicates(["log_id"])
    )


def _stored_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """:func:`score_counts`, checkpointed because ranking reads them several times."""
    return materialize(score_counts(df, group_cols))


def score_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return df.groupBy(*group_cols, "score").agg(
        F.sum(F.col("label")).cast("long").alias("pos"),
        F.sum(1 - F.col("label")).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ranked
    correctly, ties counting one half.  NULL when a class is absent."""
    group_cols = list(group_cols)
    return auc_from_counts(_stored_counts(df, group_cols), group_cols)


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """:func:`roc_auc` from a table of (group, score, pos, neg)."""
    cum = running_totals(counts, group_cols, ["score"], ["neg"])
    pairs = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    agg = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(pairs.cast("double")).alias("_pairs"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*group_cols, "n", "positives", "negatives", auc.alias("auc"))


def approx_roc_auc(
    df: DataFrame, group_cols: Sequence[str] = ("model_version",), n_buckets: int = 4096, accuracy: int = 40000
) -> DataFrame:
    """AUC from one aggregation into score buckets, for logs too large to rank.

    Bucket edges are approximate quantiles of each group's negative scores
    (``n_buckets``, a power of two).  A score equal to an edge gets its own
    bucket, so exact ties still count one half; the only error comes from
    pairs strictly inside one open interval, which holds about
    ``1 / n_buckets`` of the negatives, so the AUC is off by at most about
    ``1 / (2 n_buckets)`` plus the sketch's rank error ``1 / accuracy``.
    Counts are exact.
    """
    group_cols = list(group_cols)
    edges = df.where(F.col("label") == 0).groupBy(*group_cols).agg(
        even_quantiles(F.col("score"), n_buckets, accuracy).alias("_edges")
    )
    rows = join_group_facts(df.select(*group_cols, "score", "label"), edges, group_cols, "score", "left")
    below = count_below(F.col("_edges"), F.col("score"), n_buckets)
    on_edge = F.coalesce(F.get(F.col("_edges"), F.col("_below")) == F.col("score"), F.lit(False))
    bucket = 2 * F.col("_below") + on_edge.cast("int")
    buckets = rows.withColumn("_below", below).select(*group_cols, bucket.cast("double").alias("score"), "label")
    return roc_auc(buckets, group_cols)


def confusion_matrix(
    df: DataFrame, group_cols: Sequence[str] = ("model_version",), threshold: float = 0.5
) -> DataFrame:
    """TP, FP, TN, FN with class 1 predicted when score > threshold."""
    pred = F.col("score") > F.lit(threshold)
    y = F.col("label") == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )


def classification_metrics(
    df: DataFrame, group_cols: Sequence[str] = ("model_version",), threshold: float = 0.5
) -> DataFrame:
    """n, exact AUC, precision, recall, F1, accuracy and Brier score per group.
    A zero denominator gives 0."""
    group_cols = list(group_cols)
    pred = F.col("score") > F.lit(threshold)
    y = F.col("label") == 1
    base = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & y).alias("_tp"),
        F.count_if(pred & ~y).alias("_fp"),
        F.count_if(~pred & ~y).alias("_tn"),
        F.count_if(~pred & y).alias("_fn"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier_score"),
    )
    auc = roc_auc(df, group_cols).select(*group_cols, F.col("auc").alias("auc_roc"))

    def zdiv(a, b):
        return F.coalesce(safe_div(a, b), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("_tp", "_fp", "_tn", "_fn"))
    precision = zdiv(tp, tp + fp)
    recall = zdiv(tp, tp + fn)
    out = base.join(auc, group_cols, "left").select(
        *group_cols,
        "n",
        "auc_roc",
        precision.alias("precision"),
        recall.alias("recall"),
        zdiv(2 * precision * recall, precision + recall).alias("f1"),
        zdiv(tp + tn, F.col("n")).alias("accuracy"),
        "brier_score",
    )
    return out


def _descending_counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    counts = _stored_counts(df, group_cols)
    cum = running_totals(counts, group_cols, ["score"], ["pos", "neg"], descending=True, total_prefix="_all_")
    return cum.withColumnsRenamed({"_all_pos": "P", "_all_neg": "N"})


def precision_recall_curve(
    df: DataFrame, group_cols: Sequence[str] = ("model_version",)
) -> DataFrame:
    """Precision and recall of ``score >= t`` for every distinct score t, plus
    an end row (threshold NULL, precision 1, recall 0).  Groups without a
    positive are left out."""
    group_cols = list(group_cols)
    cum = _descending_counts(df, group_cols).where(F.col("P") > 0)
    points = cum.select(
        *group_cols,
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("P")).alias("recall"),
    )
    ends = cum.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def best_f1_threshold(df: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """The threshold with the largest F1 = 2PR / (P + R + 1e-12); the lowest
    threshold on ties."""
    group_cols = list(group_cols)
    pr = precision_recall_curve(df, group_cols).where(F.col("threshold").isNotNull())
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-12)
    best = pr.withColumn("f1", f1).groupBy(*group_cols).agg(
        F.max(
            F.struct(
                F.col("f1"),
                (-F.col("threshold")).alias("neg_t"),
                F.col("threshold"),
                F.col("precision"),
                F.col("recall"),
            )
        ).alias("_b")
    )
    return best.select(
        *group_cols,
        F.col("_b.threshold").alias("threshold"),
        F.col("_b.f1").alias("f1"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
    )


def roc_curve(df: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """ROC points from (0, 0) through every distinct score in descending order.

    A point strictly between its neighbours is dropped when its false- and
    true-positive counts both lie on the line through the neighbours' counts
    (zero second difference).  With counts per distinct score, the previous
    point is ``(tp - pos, fp - neg)`` and the next one adds the next score's
    counts, so the test is "the next score has the same (pos, neg)", found
    with one equi-join on the candidate index.  Running sums come from
    :func:`running_totals`, so no window spans a whole model.
    """
    group_cols = list(group_cols)
    counts = _stored_counts(df, group_cols).withColumn("_one", F.lit(1))
    cum = running_totals(
        counts, group_cols, ["score"], ["pos", "neg", "_one"], descending=True, total_prefix="_all_"
    ).where((F.col("_all_pos") > 0) & (F.col("_all_neg") > 0))
    cum = materialize(
        cum.select(
            *group_cols,
            F.col("score").alias("threshold"),
            "pos",
            "neg",
            F.col("cum_pos").alias("tp"),
            F.col("cum_neg").alias("fp"),
            F.col("cum__one").cast("long").alias("idx"),
            F.col("_all_pos").alias("P"),
            F.col("_all_neg").alias("N"),
            F.col("_all__one").alias("_last"),
        )
    )
    nxt = cum.select(
        *group_cols,
        (F.col("idx") - 1).alias("idx"),
        F.col("pos").alias("_pos_n"),
        F.col("neg").alias("_neg_n"),
    )
    j = cum.join(nxt, [*group_cols, "idx"], "left")
    interior = F.col("idx") < F.col("_last")
    collinear = (F.col("_pos_n") == F.col("pos")) & (F.col("_neg_n") == F.col("neg"))
    kept = j.where(~(interior & collinear)).select(*group_cols, "threshold", "tp", "fp", "idx", "P", "N")
    starts = cum.where(F.col("idx") == 1).select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("idx"),
        "P",
        "N",
    )
    pts = kept.unionByName(starts)
    # Kept indices are increasing, so fixed-width index ranges are ordered buckets.
    bucket = F.floor(F.col("idx") / F.lit(4096))
    numbered = positions(pts, group_cols, ["idx"], bucket=bucket, name="point")
    return numbered.select(
        *group_cols,
        F.col("point").cast("int").alias("point"),
        "threshold",
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )


# Right-closed calibration bin edges 0.1 .. 0.9.
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def calibration_curve(df: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Mean score and observed positive rate in ten uniform right-closed bins;
    a score of exactly 0 falls in bin 0 and empty bins are omitted."""
    b = bin_by_edges(F.col("score"), CALIBRATION_EDGES)
    return (
        df.withColumn("bin", b.cast("int"))
        .groupBy(*group_cols, "bin")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("score").alias("mean_predicted"),
            F.avg(F.col("label").cast("double")).alias("fraction_positive"),
        )
    )


def model_comparison(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row of classification metrics per model_version, ranked by AUC
    (highest first, NULL last, ties by name)."""
    m = classification_metrics(df, ["model_version"], threshold)
    w = Window.orderBy(F.col("auc_roc").desc_nulls_last(), F.col("model_version").asc())
    # One row per model: the window runs over a handful of rows.
    return m.withColumn("rank", F.row_number().over(w).cast("int"))


# Floor for empty-bin shares in the population stability index.
PSI_FLOOR = 1e-4


def population_stability(df: DataFrame, group_cols: Sequence[str], period_col: str, bins: list[float] = CALIBRATION_EDGES) -> DataFrame:
    """Population stability index of the score distribution of each period
    against the group's first period, over right-closed score bins.

    PSI = sum over bins of (a - e) ln(a / e), where e and a are the bin
    shares in the first and the current period, floored at ``PSI_FLOOR``.
    One row per group and period; the first period has PSI 0.
    """
    group_cols = list(group_cols)
    b = bin_by_edges(F.col("score"), bins).cast("int")
    counts = df.withColumn("bin", b).groupBy(*group_cols, period_col, "bin").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy(*group_cols, period_col).agg(F.sum("c").alias("n"))
    first = totals.groupBy(*group_cols).agg(F.min(period_col).alias("_first"))
    shares = counts.join(totals, [*group_cols, period_col]).withColumn("share", F.col("c") / F.col("n"))
    grid = totals.select(*group_cols, period_col, "n").withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(len(bins)))))
    full = grid.join(shares.select(*group_cols, period_col, "bin", "share"), [*group_cols, period_col, "bin"], "left")
    full = full.withColumn("share", F.greatest(F.coalesce(F.col("share"), F.lit(0.0)), F.lit(PSI_FLOOR)))
    base = full.join(first, group_cols).where(F.col(period_col) == F.col("_first")).select(
        *group_cols, "bin", F.col("share").alias("_e")
    )
    j = full.join(base, [*group_cols, "bin"])
    term = (F.col("share") - F.col("_e")) * F.log(F.col("share") / F.col("_e"))
    return j.groupBy(*group_cols, period_col).agg(F.first("n").alias("rows"), F.sum(term).alias("psi"))
