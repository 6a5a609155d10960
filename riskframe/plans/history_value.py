"""What the loan history is worth to the enriched model: how many applications it
covers, whom it helps, whether its gain is chance, and what happens when a source fails
to arrive.  The models and their test split are those of the enriched training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import APPROVE_CUTOFF
from riskframe.functions.ranking import running_totals
from riskframe.operators import evaluation as ev
from riskframe.operators import history as hi
from riskframe.operators import modeling as md
from riskframe.plans import enriched as en
from riskframe.plans import history as hp
from riskframe.session import materialize
from riskframe.sources.tables import read_table

KEY = hi.KEY
SOURCES = {r: hi.ROLLUPS[r][0] for r in hi.ROLLUP_ORDER}
# The first feature of each source counts something, so it is NULL only where the source has no rows.
PRESENCE = {r: hi.ROLLUPS[r][1][0].name for r in hi.ROLLUP_ORDER}


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per history table and for all five: rows, exact copies, rows of unknown applicants,
    and how many loan applications it covers with what default rates.

    Each table is reduced to counts per applicant before anything is joined.
    """
    parts = []
    for source in SOURCES.values():
        rows = read_table(spark, root, source)
        alike = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n"))
        own = alike.groupBy(KEY).agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("copies"))
        parts.append(own.select(F.lit(source).alias("source"), KEY, "rows", "copies"))
    single = materialize(reduce(DataFrame.unionByName, parts))
    together = single.groupBy(KEY).agg(F.sum("rows").alias("rows"), F.sum("copies").alias("copies"))
    counts = single.unionByName(together.withColumn("source", F.lit("any")))

    applications = read_table(spark, root, "loan_applications").select(KEY, "TARGET", F.lit(True).alias("known"))
    found = counts.join(applications, KEY, "left").groupBy("source").agg(
        F.sum("rows").alias("rows"),
        F.sum("copies").alias("copies"),
        F.sum(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("unmatched_rows"),
        F.count("known").alias("covered"),
        F.sum("TARGET").alias("defaults"),
    )
    every = applications.agg(F.count(F.lit(1)).alias("n"), F.sum("TARGET").alias("d")).first()
    names = spark.createDataFrame([(s,) for s in [*SOURCES.values(), "any"]], "source string")
    out = names.join(found, "source", "left").fillna(0)
    others = F.lit(every.n) - F.col("covered")
    return out.select(
        "source",
        "rows",
        "copies",
        "unmatched_rows",
        "covered",
        F.try_divide("covered", F.lit(every.n)).alias("coverage"),
        F.try_divide("defaults", "covered").alias("covered_default_rate"),
        F.try_divide(F.lit(every.d or 0) - F.col("defaults"), others).alias("uncovered_default_rate"),
    )


def _test_rows(spark: SparkSession, root: str) -> DataFrame:
    """The test split with a column per source that tells whether it has rows of the applicant."""
    test = en.enriched_splits(spark, root).where(F.col("split") == "test")
    has = hp.stored_features(spark, root).select(KEY, *[F.col(c).isNotNull().alias(f"has_{r}") for r, c in PRESENCE.items()])
    return test.join(has, KEY, "left").fillna(False, [f"has_{r}" for r in PRESENCE])


def _both_scores(spark: SparkSession, root: str) -> DataFrame:
    """(applicant, label, has_bureau, arm, score): the test split under both models."""
    test = materialize(_test_rows(spark, root))
    arms = [
        md.predict(m.pipeline, test, out="score").select(KEY, "label", "has_bureau", F.lit(arm).alias("arm"), "score")
        for arm, m in en.both_models(spark, root).items()
    ]
    return materialize(reduce(DataFrame.unionByName, arms))


def thin_file_lift(spark: SparkSession, root: str) -> DataFrame:
    """Quality and approvals of both models for applicants with and without bureau records."""
    scores = _both_scores(spark, root)
    by = ["arm", "has_bureau"]
    approved = F.col("score") <= APPROVE_CUTOFF
    rates = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg("label").alias("default_rate"),
        F.avg(approved.cast("double")).alias("approval_rate"),
        F.avg(F.when(approved, F.col("label"))).alias("approved_default_rate"),
    )
    return rates.join(ev.roc_auc(scores, by).select(*by, "auc"), by).select(
        *by, "applications", "default_rate", "auc", "approval_rate", "approved_default_rate"
    )


def auc_difference(scores: DataFrame, key: str, before: str, after: str) -> DataFrame:
    """One row: the AUC of two models on the same rows, with a 95 % interval of their difference.

    ``scores`` has ``key``, ``label``, ``arm`` and ``score``.  A defaulter's place is the
    share of the others with a lower score, another's place the share of defaulters with
    a higher one, ties counting half.  The AUC is the defaulters' mean place, and the
    variance of the places' changes gives its error, so no pairs are formed.
    """
    counts = materialize(ev.score_counts(scores, ["arm"]))
    cum = running_totals(counts, ["arm"], ["score"], ["pos", "neg"], total_prefix="all_")
    lower = (F.col("cum_neg") - F.col("neg") / 2) / F.col("all_neg")
    higher = (F.col("all_pos") - F.col("cum_pos") + F.col("pos") / 2) / F.col("all_pos")
    places = materialize(cum.select("arm", "score", lower.alias("_lower"), higher.alias("_higher")))
    placed = scores.join(places, ["arm", "score"])
    place = F.when(F.col("label") == 1, F.col("_lower")).otherwise(F.col("_higher"))
    rows = placed.groupBy(key, "label").agg(
        F.max(F.when(F.col("arm") == before, place)).alias("b"), F.max(F.when(F.col("arm") == after, place)).alias("a")
    )
    bad, change = F.col("label") == 1, F.col("a") - F.col("b")
    sums = rows.agg(
        F.count_if(bad).alias("defaulters"),
        F.count_if(~bad).alias("others"),
        F.avg(F.when(bad, F.col("b"))).alias("auc_before"),
        F.avg(F.when(bad, F.col("a"))).alias("auc_after"),
        F.var_samp(F.when(bad, change)).alias("v1"),
        F.var_samp(F.when(~bad, change)).alias("v0"),
    )
    enough = (F.col("defaulters") > 1) & (F.col("others") > 1)
    error = F.when(enough, F.sqrt(F.col("v1") / F.col("defaulters") + F.col("v0") / F.col("others")))
    out = sums.withColumn("difference", F.col("auc_after") - F.col("auc_before")).withColumn("standard_error", error)
    out = out.withColumn("lower", F.col("difference") - 1.96 * F.col("standard_error"))
    return out.select(
        "defaulters", "others", "auc_before", "auc_after", "difference", "standard_error", "lower",
        (F.col("difference") + 1.96 * F.col("standard_error")).alias("upper"),
        (F.col("lower") > 0).alias("improves"),
    )


def history_gain_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether the enriched model's AUC gain on the test split is more than chance."""
    out = auc_difference(_both_scores(spark, root), KEY, "application", "enriched")
    return out.withColumnsRenamed({"auc_before": "application_auc", "auc_after": "enriched_auc"})


def missing_source_impact(spark: SparkSession, root: str) -> DataFrame:
    """The enriched model's quality and approvals when one history source doesn't arrive.

    The features of a missing source are 0, as in scoring.  Every application is
    scored once as it is and once without each source.
    """
    model = en.enriched_model(spark, root)
    cases = _test_rows(spark, root).withColumn("without", F.explode(F.array(*[F.lit(r) for r in ["", *SOURCES]])))
    blank = {
        f.name: F.when(F.col("without") == r, 0.0).otherwise(F.col(f.name)) for r in SOURCES for f in hi.ROLLUPS[r][1]
    }
    scored = md.predict(model.pipeline, cases.withColumns(blank), out="score")
    scored = materialize(scored.select(KEY, "label", "without", "score", *[f"has_{r}" for r in SOURCES]))

    auc = {r.without: r.auc for r in ev.roc_auc(scored, ["without"]).collect()}
    whole = scored.where("without = ''").select(KEY, F.col("score").alias("p"))
    pairs = scored.where("without != ''").join(whole, KEY)
    has = reduce(lambda a, r: a.when(F.col("without") == r, F.col(f"has_{r}")), SOURCES, F)
    approved, approved_without = F.col("p") <= APPROVE_CUTOFF, F.col("score") <= APPROVE_CUTOFF
    gained = approved_without & ~approved
    found = pairs.groupBy("without").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(has).alias("covered"),
        F.count_if(approved & ~approved_without).alias("approvals_lost"),
        F.count_if(gained).alias("approvals_gained"),
        F.avg(F.when(gained, F.col("label"))).alias("gained_default_rate"),
    )
    facts = [(r, s, len(hi.ROLLUPS[r][1]), auc.get(""), auc.get(r)) for r, s in SOURCES.items()]
    names = spark.createDataFrame(facts, "without string, source string, features int, auc double, auc_without double")
    return names.join(found, "without").select(
        "source", "features", "applications", "covered", "auc", "auc_without",
        "approvals_lost", "approvals_gained", "gained_default_rate",
    )
