"""Decisions and the age-group fairness audit over scored populations.

Inputs are (group, score, label) tables; the group is an age band.  All
per-group statistics come from one ``groupBy``; the calibrated cut-off of a
group is an order statistic found with exact running counts instead of a
search loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import (
    APPROVE_CUTOFF,
    REVIEW_CUTOFF,
    age_group,
    decision,
    round_to,
)
from riskframe.functions.ranking import join_group_facts, running_totals
from riskframe.session import bounded_broadcast, materialize

# Published per-group approval cut-offs of the deployed model.
PUBLISHED_GROUP_CUTOFFS = {"18-30": 0.456124, "31-45": 0.379617, "46-60": 0.3, "61+": 0.3}

DI_PASS = 0.80
PARITY_PASS = 0.15
TARGET_DI = 0.80
MAX_PARITY_GAP = 0.14
MIN_GROUP_ROWS_FOR_AUC = 10

CUTOFF_SCHEMA = T.StructType(
    [T.StructField("age_group", T.StringType()), T.StructField("cut_off", T.DoubleType())]
)


def with_age_group(df: DataFrame, age_col: str = "age") -> DataFrame:
    return df.withColumn("age_group", age_group(F.col(age_col)))


def decide(df: DataFrame, approve_cut: float = APPROVE_CUTOFF, review_cut: float = REVIEW_CUTOFF) -> DataFrame:
    """Global decision per row from ``score``."""
    return df.withColumn("decision", decision(F.col("score"), approve_cut, review_cut))


def cutoff_table(spark: SparkSession, cutoffs: Mapping[str, float]) -> DataFrame:
    """A (age_group, cut_off) table from a mapping."""
    return spark.createDataFrame([(g, float(c)) for g, c in cutoffs.items()], CUTOFF_SCHEMA)


def decide_by_group(
    df: DataFrame,
    cutoffs: DataFrame,
    *,
    use_groups: bool = True,
    default_cut: float = APPROVE_CUTOFF,
    review_cut: float = REVIEW_CUTOFF,
) -> DataFrame:
    """Decide each row with its group's approval cut-off (``age_group`` column).

    ``cutoffs`` is a small (age_group, cut_off) table, one row per group, so
    the join is a broadcast of a table whose size is the number of groups.
    A group without an entry, or every row when ``use_groups`` is off, uses
    ``default_cut``.  APPROVE is tested first, so a cut-off above the review
    cut-off leaves no REVIEW.
    """
    if use_groups:
        cut = cutoffs.select("age_group", F.col("cut_off").alias("_cut"))
        out = df.join(bounded_broadcast(cut), "age_group", "left")
        out = out.withColumn("cut_off", F.coalesce(F.col("_cut"), F.lit(default_cut))).drop("_cut")
    else:
        out = df.withColumn("cut_off", F.lit(default_cut))
    return out.withColumn("decision", decision(F.col("score"), F.col("cut_off"), review_cut))


def group_score_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and distinct score: positives, negatives, rows, and inclusive
    running sums of negatives and rows in ascending score order.

    Every fairness figure (size, base rate, approval rates at any cut-off,
    AUC, calibrated cut-offs) is read off this one table, which is
    checkpointed so the steps that share it do not recompute it.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, "score").agg(
        F.sum(F.col("label")).cast("long").alias("pos"), F.count(F.lit(1)).alias("n")
    ).withColumn("neg", F.col("n") - F.col("pos"))
    return materialize(running_totals(materialize(counts), keys, ["score"], ["neg", "n"]))


def _subgroups(table: DataFrame, keys: list[str], cut: float) -> DataFrame:
    """Unrounded per-group figures from a score table."""
    pairs = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    g = table.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        F.sum("pos").alias("_pos"),
        F.sum("neg").alias("_neg"),
        F.sum(F.when(F.col("score") <= F.lit(cut), F.col("n")).otherwise(F.lit(0))).alias("_appr"),
        F.sum(F.col("score") * F.col("n")).alias("_ssum"),
        F.sum(pairs.cast("double")).alias("_pairs"),
    )
    auc = F.when(
        (F.col("_pos") > 0) & (F.col("_neg") > 0),
        F.col("_pairs") / (F.col("_pos").cast("double") * F.col("_neg").cast("double")),
    )
    return g.select(
        *keys,
        F.col("count").cast("long").alias("count"),
        (F.col("_pos") / F.col("count")).alias("base_rate"),
        auc.alias("_auc"),
        (F.col("_appr") / F.col("count")).alias("_rate"),
        (F.col("_ssum") / F.col("count")).alias("_avg"),
    )


def subgroup_metrics_from(table: DataFrame, model_cols: Sequence[str], cut: float = APPROVE_CUTOFF) -> DataFrame:
    keys = [*model_cols, "age_group"]
    g = _subgroups(table, keys, cut)
    auc_col = F.when(F.col("count") >= MIN_GROUP_ROWS_FOR_AUC, round_to(F.col("_auc"), 4))
    return g.select(
        *keys,
        "count",
        "base_rate",
        auc_col.alias("auc"),
        round_to(F.col("_rate"), 4).alias("approval_rate"),
        round_to(F.col("_avg"), 4).alias("avg_score"),
    )


def subgroup_metrics(
    df: DataFrame, model_cols: Sequence[str] = ("model_version",), cut: float = APPROVE_CUTOFF
) -> DataFrame:
    """Per model and age group: count, base rate, AUC (NULL under 10 rows or
    one class), approval rate at ``cut`` and mean score (last three at 4 dp)."""
    return subgroup_metrics_from(group_score_table(df, [*model_cols, "age_group"]), model_cols, cut)


def disparate_impact(
    rates: DataFrame, model_cols: Sequence[str] = ("model_version",), rate_col: str = "approval_rate"
) -> DataFrame:
    """Four-fifths test: worst over best group rate.  Ties pick the group label
    first in ascending order; the ratio is 0 when the best rate is 0; it
    passes when the unrounded ratio is at least 0.80."""
    r = F.col(rate_col)
    agg = rates.groupBy(*model_cols).agg(
        F.min(F.struct((-r).alias("k"), F.col("age_group").alias("g"), r.alias("r"))).alias("_best"),
        F.min(F.struct(r.alias("k"), F.col("age_group").alias("g"), r.alias("r"))).alias("_worst"),
    )
    best, worst = F.col("_best.r"), F.col("_worst.r")
    ratio = F.when(best > 0, worst / best).otherwise(F.lit(0.0))
    return agg.select(
        *model_cols,
        F.col("_best.g").alias("best_group"),
        best.alias("best_rate"),
        F.col("_worst.g").alias("worst_group"),
        worst.alias("worst_rate"),
        round_to(ratio, 4).alias("di_ratio"),
        (ratio >= DI_PASS).alias("passes"),
    )


def demographic_parity(
    rates: DataFrame, model_cols: Sequence[str] = ("model_version",), rate_col: str = "approval_rate"
) -> DataFrame:
    """Largest gap between group rates; passes when the unrounded gap is at most 0.15."""
    agg = rates.groupBy(*model_cols).agg(
        F.max(rate_col).alias("max_rate"), F.min(rate_col).alias("min_rate")
    )
    gap = F.col("max_rate") - F.col("min_rate")
    return agg.select(
        *model_cols,
        "max_rate",
        "min_rate",
        round_to(gap, 4).alias("parity_gap"),
        (gap <= PARITY_PASS).alias("passes"),
    )


def adverse_impact_flags(subgroups: DataFrame, model_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Flag groups whose approval rate is below 0.8 of the model's best group."""
    best = subgroups.groupBy(*model_cols).agg(F.max("approval_rate").alias("best_rate"))
    out = subgroups.join(best, list(model_cols))
    return out.select(
        *model_cols,
        "age_group",
        "approval_rate",
        "best_rate",
        F.when(F.col("best_rate") != 0, F.col("approval_rate") / F.col("best_rate")).alias("ratio"),
        (F.col("approval_rate") < F.lit(DI_PASS) * F.col("best_rate")).alias("flagged"),
    )


def fair_thresholds_from(
    table: DataFrame,
    model_cols: Sequence[str],
    *,
    base_cut: float = APPROVE_CUTOFF,
    target_di: float = TARGET_DI,
    max_parity_gap: float = MAX_PARITY_GAP,
    digits: int = 6,
) -> DataFrame:
    model_cols = list(model_cols)
    keys = [*model_cols, "age_group"]
    rates = _subgroups(table, keys, base_cut).select(*keys, F.col("_rate").alias("rate_before"), F.col("count").alias("_n"))
    best = rates.groupBy(*model_cols).agg(F.max("rate_before").alias("_best"))
    target = F.greatest(F.lit(target_di) * F.col("_best"), F.col("_best") - F.lit(max_parity_gap))
    rates = rates.join(best, model_cols).withColumn("target", target)
    reach = (
        join_group_facts(table, rates.select(*keys, "_n", "target"), keys, "score")
        .where(F.col("cum_n").cast("double") / F.col("_n").cast("double") >= F.col("target"))
        .groupBy(*keys)
        .agg(F.min("score").alias("_least"))
    )
    out = rates.join(reach, keys, "left")
    cut = F.when(F.col("rate_before") >= F.col("target"), F.lit(base_cut)).otherwise(
        round_to(F.col("_least"), digits)
    )
    return out.select(*keys, "rate_before", "target", cut.alias("cut_off"))


def fair_thresholds(
    df: DataFrame,
    model_cols: Sequence[str] = ("model_version",),
    *,
    base_cut: float = APPROVE_CUTOFF,
    target_di: float = TARGET_DI,
    max_parity_gap: float = MAX_PARITY_GAP,
    digits: int = 6,
) -> DataFrame:
    """Per model and group, the least approval cut-off that lifts the group's
    approval rate to the fairness target.

    target = max(target_di x best, best - max_parity_gap) over the unrounded
    group rates at ``base_cut``.  A group at or above target keeps
    ``base_cut``; any other gets the smallest of its scores s with
    (count of scores <= s) / count >= target, rounded to ``digits``.  That
    order statistic is read off exact running counts per distinct score.
    """
    table = group_score_table(df, [*model_cols, "age_group"])
    return fair_thresholds_from(
        table, model_cols, base_cut=base_cut, target_di=target_di, max_parity_gap=max_parity_gap, digits=digits
    )


def approval_after_from(table: DataFrame, cutoffs: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Approval rate (4 dp) per model and group at each group's own cut-off,
    read from the running row counts of the score table."""
    keys = [*model_cols, "age_group"]
    j = join_group_facts(table, cutoffs.select(*keys, "cut_off"), keys, "score")
    g = j.groupBy(*keys).agg(
        F.first("cut_off").alias("cut_off"),
        F.max(F.when(F.col("score") <= F.col("cut_off"), F.col("cum_n"))).alias("_at"),
        F.sum("n").alias("_n"),
    )
    rate = F.coalesce(F.col("_at"), F.lit(0)) / F.col("_n")
    return g.select(*keys, "cut_off", round_to(rate, 4).alias("approval_rate_after"))


def post_calibration_audit(df: DataFrame, model_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Re-test disparate impact and parity with the calibrated cut-offs."""
    model_cols = list(model_cols)
    table = group_score_table(df, [*model_cols, "age_group"])
    cuts = fair_thresholds_from(table, model_cols)
    after = approval_after_from(table, cuts, model_cols)
    di = disparate_impact(after, model_cols, "approval_rate_after").select(
        *model_cols, F.col("di_ratio").alias("di_after"), F.col("passes").alias("di_pass")
    )
    dp = demographic_parity(after, model_cols, "approval_rate_after").select(
        *model_cols, F.col("parity_gap").alias("gap_after"), F.col("passes").alias("gap_pass")
    )
    return after.join(di, model_cols).join(dp, model_cols).select(
        *model_cols, "age_group", "cut_off", "approval_rate_after", "di_after", "di_pass", "gap_after", "gap_pass"
    )


def fairness_audit(df: DataFrame, model_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Subgroup metrics, the two tests before and after calibration, and the
    calibrated cut-offs, one row per model and age group.

    Bias is detected when the reported (4 dp) disparate-impact ratio is
    below 0.80 or the reported parity gap above 0.15 at the base cut-off;
    ``passes_after`` requires both reported figures to pass with the
    calibrated cut-offs.
    """
    model_cols = list(model_cols)
    keys = [*model_cols, "age_group"]
    table = group_score_table(df, keys)
    sub = subgroup_metrics_from(table, model_cols)
    cuts = fair_thresholds_from(table, model_cols)
    after = approval_after_from(table, cuts, model_cols)
    di_b = disparate_impact(sub, model_cols).select(*model_cols, F.col("di_ratio").alias("di_before"))
    dp_b = demographic_parity(sub, model_cols).select(*model_cols, F.col("parity_gap").alias("gap_before"))
    di_a = disparate_impact(after, model_cols, "approval_rate_after").select(*model_cols, F.col("di_ratio").alias("di_after"))
    dp_a = demographic_parity(after, model_cols, "approval_rate_after").select(*model_cols, F.col("parity_gap").alias("gap_after"))
    out = (
        sub.join(after, keys)
        .join(di_b, model_cols)
        .join(dp_b, model_cols)
        .join(di_a, model_cols)
        .join(dp_a, model_cols)
    )
    return out.select(
        *keys,
        "count",
        "base_rate",
        "auc",
        "approval_rate",
        "avg_score",
        "cut_off",
        "approval_rate_after",
        "di_before",
        "gap_before",
        "di_after",
        "gap_after",
        ((F.col("di_before") < DI_PASS) | (F.col("gap_before") > PARITY_PASS)).alias("bias_detected"),
        ((F.col("di_after") >= DI_PASS) & (F.col("gap_after") <= PARITY_PASS)).alias("passes_after"),
    )


# Approval cut-offs of the sweep: 0.05 to 0.95 in steps of 0.05.
SWEEP_CUTOFFS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(df: DataFrame, model_cols: Sequence[str] = ("model_version",), cutoffs: list[float] = SWEEP_CUTOFFS) -> DataFrame:
    """Approval rate and default rate among approved rows per model, age band
    and approval cut-off, read from the running counts of the score table.

    Each distinct score is paired with the cut-offs at or above it (an
    explode of a fixed list), and the largest such score per cut-off carries
    the running counts, so no rows are re-scanned per cut-off.
    """
    keys = [*model_cols, "age_group"]
    table = group_score_table(df, keys)
    totals = table.groupBy(*keys).agg(F.sum("n").alias("rows"))
    cuts = F.array(*[F.lit(float(c)) for c in cutoffs])
    j = table.select(*keys, "score", "cum_n", "cum_neg", F.explode(F.filter(cuts, lambda c: c >= F.col("score"))).alias("cut_off"))
    at = j.groupBy(*keys, "cut_off").agg(F.max(F.struct("score", "cum_n", "cum_neg")).alias("_m"))
    grid = totals.select(*keys, "rows", F.explode(cuts).alias("cut_off"))
    out = grid.join(at, [*keys, "cut_off"], "left")
    approved = F.coalesce(F.col("_m.cum_n"), F.lit(0))
    defaults = approved - F.coalesce(F.col("_m.cum_neg"), F.lit(0))
    return out.select(
        *keys,
        "cut_off",
        F.col("rows").cast("bigint").alias("rows"),
        approved.cast("bigint").alias("approved"),
        (approved / F.col("rows")).alias("approval_rate"),
        F.when(approved > 0, defaults / approved).alias("default_rate_approved"),
    )
