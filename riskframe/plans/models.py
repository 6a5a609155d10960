"""Training, scoring and explanation jobs for the applicant default model.

``train_primary_model`` is the end-to-end training run: clean (statistics
from the train split only), derive, split, oversample the train split,
fit a class-weighted logistic baseline and boosted trees, evaluate both on
validation and test, pick the F1-optimal threshold and save the boosted
model with its cleaning statistics.  Saved models are reused by the scoring
and explanation jobs while their input table is unchanged.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.ranking import join_group_facts
from riskframe.operators import cleaning as cl
from riskframe.operators import evaluation as ev
from riskframe.operators import explain as ex
from riskframe.operators import modeling as md
from riskframe.operators import neighbours as nb
from riskframe.operators import sampling as sm
from riskframe.plans import primary as pm
from riskframe.plans import search as se
from riskframe.session import dataset_tag, materialize, shuffled, work_dir
from riskframe.sources.artifacts import (
    append_run_record,
    current,
    fingerprint,
    latest_version,
    new_version,
    read_run_log,
    save_table,
    stamp,
)
from riskframe.sources.tables import borrowers, table_path

FEATURES = cl.MODEL_FEATURES
SEED = 42
PRIMARY_VERSION = "primary-boosted-1"
DEFAULT_BOOST = md.BoostParams()


def _models(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "models", dataset_tag(root), name)


def run_log_path(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "runs", dataset_tag(root), "run_log")


def _inputs_stamp(spark: SparkSession, root: str, tables: list[str], params: dict) -> str:
    base = fingerprint(spark, [table_path(root, t) for t in tables])
    return hashlib.sha1((base + json.dumps(params, sort_keys=True)).encode()).hexdigest()[:16]


def unpack_features(df: DataFrame, features: list[str], col: str = "features") -> DataFrame:
    """Array column back to named feature columns."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, *[F.col(col)[i].alias(f) for i, f in enumerate(features)])


def primary_model_splits(spark: SparkSession, root: str, folder: str, seed: int = SEED) -> tuple[DataFrame, cl.CleaningStats]:
    """Splits as in preparation, but cleaned with statistics fitted on the
    train split alone; written to ``folder``, partitioned by split.

    The assignment is stored first: each pass over the train split reads it again."""
    raw = borrowers(spark, root)
    split = materialize(pm.assign_splits(raw, seed))
    train_ids = split.where(F.col("split") == "train").select("applicant_id")
    stats = cl.fit_statistics(raw.join(shuffled(train_ids), "applicant_id", "left_semi"))
    rows = cl.prepare_features(raw, stats, keep=("applicant_id",)).join(shuffled(split), "applicant_id")
    rows.select(*pm.SPLIT_COLUMNS).write.partitionBy("split").parquet(folder)
    return spark.read.parquet(folder).select(*pm.SPLIT_COLUMNS), stats


def model_test_split(spark: SparkSession, model: md.SavedModel) -> DataFrame:
    """The applicants held out when the applicant model was trained, with its features."""
    return spark.read.parquet(f"{model.path}/splits").where(F.col("split") == "test").select(*pm.SPLIT_COLUMNS)


def _scored(model, df: DataFrame, name: str, split: str) -> DataFrame:
    return md.predict(model, df).select(
        F.lit(name).alias("model"), F.lit(split).alias("split"), "label", F.col("probability").alias("score")
    )


def train_primary_model(
    spark: SparkSession,
    root: str,
    n_trees: int | None = None,
    max_depth: int | None = None,
    learning_rate: float | None = None,
    subsample: float | None = None,
    colsample_bytree: float | None = None,
    min_child_weight: int | None = None,
    seed: int = SEED,
    log: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the applicant default model.

    Unset parameters take the defaults of ``DEFAULT_BOOST`` (500 trees,
    depth 5, rate 0.05, row and column sample 0.8, min child weight 5); the
    positive-class weight is 1 because the train split is oversampled.

    Returns one row per model (logistic, boosted_trees) and split
    (validation, test) with exact AUC, precision, recall, F1, accuracy and
    Brier score; the boosted validation row also carries the F1-optimal
    threshold.  Appends a run record to the run log of this data, or to ``log``.
    """
    params = DEFAULT_BOOST.with_(
        n_trees=n_trees,
        max_depth=max_depth,
        learning_rate=learning_rate,
        subsample=subsample,
        colsample_bytree=colsample_bytree,
        min_child_weight=min_child_weight,
        seed=seed,
        scale_pos_weight=1.0,
    )
    rows = _train_primary(spark, root, params, ("logistic", "boosted_trees"), log)
    return spark.createDataFrame(rows, PRIMARY_SCHEMA)


PRIMARY_SCHEMA = (
    "model string, split string, rows bigint, auc_roc double, precision double, recall double, f1 double, "
    "accuracy double, brier_score double, best_threshold double, best_f1 double"
)
METRICS = ("auc_roc", "precision", "recall", "f1", "accuracy", "brier_score")


def _train_primary(
    spark: SparkSession, root: str, params: md.BoostParams, names: tuple[str, ...], log: str | None = None
) -> list:
    """Fit and save the named models; their rows of ``PRIMARY_SCHEMA``."""
    path = new_version(primary_model_path(spark, root, params))
    data, stats = primary_model_splits(spark, root, f"{path}/splits", params.seed)
    train = data.where(F.col("split") == "train")
    over = unpack_features(nb.smote(train, FEATURES, seed=params.seed), FEATURES).cache()
    n_over = over.count()
    fit = {
        "logistic": lambda: md.fit_logistic(over, FEATURES),
        "boosted_trees": lambda: md.fit_boosted(over, FEATURES, params),
    }
    models = md.fit_together({name: fit[name] for name in names})
    over.unpersist()

    scored = None
    for name, model in models.items():
        for split in ("validation", "test"):
            s = _scored(model, data.where(F.col("split") == split), name, split)
            scored = s if scored is None else scored.unionByName(s)
    scored = scored.cache()
    metrics = ev.classification_metrics(scored, ["model", "split"]).withColumnRenamed("n", "rows")
    best = ev.best_f1_threshold(scored.where((F.col("model") == "boosted_trees") & (F.col("split") == "validation")), ["model", "split"])
    out = metrics.join(best.select("model", "split", F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1")), ["model", "split"], "left")
    rows = out.select("model", "split", F.col("rows").cast("bigint"), *METRICS, "best_threshold", "best_f1").collect()
    scored.unpersist()

    flat = {f"{r.model}_{r.split}_{m}": r[m] for r in rows for m in METRICS}
    best_row = next((r for r in rows if r.best_threshold is not None), None)
    threshold = {"best_threshold": best_row.best_threshold, "best_f1": best_row.best_f1} if best_row else {}
    described = md.boost_params_dict(params)
    if "logistic" in models:
        logistic = md.SavedModel(models["logistic"], list(FEATURES), "primary-logistic-1", "logistic", stats.as_dict())
        md.save_model(spark, logistic, f"{path}/logistic")
    saved = md.SavedModel(
        models["boosted_trees"], list(FEATURES), PRIMARY_VERSION, "boosted_trees", stats.as_dict(), described, threshold
    )
    md.save_model(spark, saved, path)
    stamp(spark, path, _inputs_stamp(spark, root, ["borrowers"], described))
    append_run_record(
        spark,
        log or run_log_path(spark, root),
        model_name=PRIMARY_VERSION,
        dataset="primary",
        seed=params.seed,
        train_rows=n_over,
        val_rows=data.where(F.col("split") == "validation").count(),
        metrics=flat | threshold,
        params=described,
    )
    return rows


def train_with_stored_parameters(spark: SparkSession, root: str, trials: str, seed: int = SEED) -> DataFrame:
    """Train and save the applicant model with the best parameters of the trial
    table at ``trials``; one row of quality per held-out split.

    A parameter that the table lacks, or a missing table, leaves the default of
    :func:`train_primary_model`.  The positive-class weight is always 1 because
    the train split is oversampled.
    """
    row = se.best_params(spark, trials).first()
    stored = row.asDict() if row else {}
    names = ("max_depth", "learning_rate", "subsample", "colsample_bytree", "min_child_weight")
    params = DEFAULT_BOOST.with_(
        n_trees=stored.get("n_estimators"), **{n: stored.get(n) for n in names}, seed=seed, scale_pos_weight=1.0
    )
    used = (params.n_trees, *[getattr(params, n) for n in names], params.scale_pos_weight)
    rows = _train_primary(spark, root, params, ("boosted_trees",))
    return spark.createDataFrame(
        [(r.split, *used, *[r[m] for m in METRICS]) for r in rows],
        "split string, n_estimators int, max_depth int, learning_rate double, subsample double, "
        "colsample_bytree double, min_child_weight int, scale_pos_weight double, " + ", ".join(f"{m} double" for m in METRICS),
    )


def primary_model_path(spark: SparkSession, root: str, params: md.BoostParams) -> str:
    """Models trained with different parameters live side by side, each training run as a version."""
    tag = hashlib.sha1(json.dumps(md.boost_params_dict(params), sort_keys=True).encode()).hexdigest()[:10]
    return _models(spark, root, f"primary_boosted_{tag}")


def primary_model(spark: SparkSession, root: str) -> md.SavedModel:
    """The saved primary boosted model, trained first when missing or stale."""
    params = DEFAULT_BOOST.with_(scale_pos_weight=1.0)
    folder = primary_model_path(spark, root, params)
    want = _inputs_stamp(spark, root, ["borrowers"], md.boost_params_dict(params))
    if latest_version(spark, folder, want) is None:
        train_primary_model(spark, root)
    return md.load_model(spark, latest_version(spark, folder, want))


def model_stats(model: md.SavedModel) -> cl.CleaningStats:
    c = model.cleaning or {}
    return cl.CleaningStats(c.get("debt_cap"), c.get("income_fill"), c.get("dependents_fill")).check()


def train_logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic baseline on the train split."""
    train = pm.read_split(spark, root, "train")
    model = md.fit_logistic(train, FEATURES)
    return md.logistic_coefficients(spark, model, FEATURES)


def _logloss(df: DataFrame) -> DataFrame:
    p = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
    return df.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("logloss"))


def fit_boosted_trees(spark: SparkSession, root: str, params: md.BoostParams, oversampled: bool = False) -> md.SavedModel:
    """Boosted trees on the prepared train split, saved (and reused)."""
    key = md.boost_params_dict(params) | {"oversampled": oversampled}
    path = _models(spark, root, "boosted_" + _inputs_stamp(spark, root, ["borrowers"], key))
    want = _inputs_stamp(spark, root, ["borrowers"], key)
    if md.model_exists(spark, path) and current(spark, path, want):
        return md.load_model(spark, path)
    train = pm.read_split(spark, root, "train")
    if oversampled:
        train = unpack_features(nb.smote(train, FEATURES, seed=params.seed), FEATURES)
    pipe = md.fit_boosted(train, FEATURES, params)
    saved = md.save_model(spark, md.SavedModel(pipe, list(FEATURES), "boosted", "boosted_trees", None, key), path)
    stamp(spark, path, want)
    return saved


# Defaults of a stand-alone boosted fit on the (not oversampled) train split.
BOOSTED_DEFAULT = md.BoostParams(scale_pos_weight=14.0)


def train_boosted_trees(
    spark: SparkSession,
    root: str,
    n_trees: int | None = None,
    max_depth: int | None = None,
    learning_rate: float | None = None,
    subsample: float | None = None,
    colsample_bytree: float | None = None,
    min_child_weight: int | None = None,
    scale_pos_weight: float | None = None,
    seed: int = SEED,
    oversampled: bool = False,
    use_validation: bool = True,
) -> DataFrame:
    """Fit boosted trees on the train split and report validation quality.

    Unset parameters take ``BOOSTED_DEFAULT`` (500 trees, depth 5, rate
    0.05, samples 0.8, min child weight 5, positive weight 14); the positive
    weight is 1 when the train split is oversampled.  Quality is measured on
    the validation split, or on the train split when ``use_validation`` is off.
    """
    spw = scale_pos_weight if scale_pos_weight is not None else (1.0 if oversampled else BOOSTED_DEFAULT.scale_pos_weight)
    params = BOOSTED_DEFAULT.with_(
        n_trees=n_trees, max_depth=max_depth, learning_rate=learning_rate, subsample=subsample,
        colsample_bytree=colsample_bytree, min_child_weight=min_child_weight, scale_pos_weight=spw, seed=seed,
    )
    saved = fit_boosted_trees(spark, root, params, oversampled)
    train = pm.read_split(spark, root, "train")
    val = pm.read_split(spark, root, "validation")
    eval_split = "validation" if use_validation else "train"
    target = val if use_validation else train
    scored = md.predict(saved.pipeline, target).select("label", F.col("probability").alias("score"))
    auc = ev.roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"]).select("auc")
    ll = _logloss(scored)
    k = F.lit(0)
    out = auc.withColumn("_k", k).join(ll.withColumn("_k", k), "_k")
    return out.select(
        F.lit(params.n_trees).cast("int").alias("n_trees"),
        F.lit(params.max_depth).cast("int").alias("max_depth"),
        F.lit(float(params.learning_rate)).alias("learning_rate"),
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.lit(val.count() if use_validation else 0).cast("bigint").alias("val_rows"),
        F.lit(eval_split).alias("eval_split"),
        F.col("auc").alias("val_auc"),
        F.col("logloss").alias("val_logloss"),
    )


def predict_default_probability(spark: SparkSession, root: str) -> DataFrame:
    """Default probability and predicted class of each test-split applicant."""
    model = primary_model(spark, root)
    test = pm.read_split(spark, root, "test")
    scored = md.predict(model.pipeline, test)
    return scored.select(
        "applicant_id", "probability", (F.col("probability") > 0.5).cast("bigint").alias("predicted")
    )


def validation_auc_curve(spark: SparkSession, root: str, report_every: int = 50) -> DataFrame:
    """Validation AUC after each boosting round of the boosted model."""
    saved = fit_boosted_trees(spark, root, BOOSTED_DEFAULT)
    val = pm.read_split(spark, root, "validation")
    staged = ex.staged_scores(spark, saved, val, "applicant_id", "label")
    n_trees = len(md.boosted_stage(saved.pipeline).trees)
    rounds = staged.select("label", F.posexplode("margins").alias("_r", "score")).withColumn(
        "round", (F.col("_r") + 1).cast("int")
    )
    auc = ev.roc_auc(rounds, ["round"])
    return auc.select(
        "round",
        F.col("auc").alias("val_auc"),
        ((F.col("round") % report_every == 0) | (F.col("round") == n_trees)).alias("reported"),
    )


def _cv(spark: SparkSession, data: DataFrame, params: md.BoostParams, k: int, parallelism: int) -> list[tuple]:
    data = data.cache()
    data.count()  # fills the cache once, before all folds read it

    def one(f: int):
        tr = data.where(F.col("fold") != f)
        te = data.where(F.col("fold") == f)
        counts = {r[0]: r[1] for r in tr.groupBy("label").count().collect()}
        spw = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
        pipe = md.fit_boosted(tr, FEATURES, params.with_(scale_pos_weight=spw))
        scored = md.predict(pipe, te).select("label", F.col("probability").alias("score"))
        auc = ev.roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"]).first()
        return f, sum(counts.values()), auc.n, auc.auc

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        res = list(pool.map(one, range(k)))
    data.unpersist()
    return res


def fold_table(spark: SparkSession, root: str, k: int, seed: int = SEED) -> DataFrame:
    tv = pm.union_train_val(spark, root)
    folds = sm.stratified_folds(tv.select("applicant_id", "label"), k, seed=seed).select("applicant_id", "fold")
    return tv.join(shuffled(folds), "applicant_id")


def cross_validated_auc(
    spark: SparkSession, root: str, k: int = 5, params: md.BoostParams | None = None, parallelism: int = 8
) -> DataFrame:
    """Per-fold AUC of one parameter set (default ``BOOSTED_DEFAULT``) over
    stratified folds, with the mean.

    Each fold's model trains on the other folds with a balanced positive
    weight; up to ``parallelism`` folds are fitted at a time.
    """
    res = _cv(spark, fold_table(spark, root, k), params or BOOSTED_DEFAULT, k, parallelism)
    mean = sum(r[3] for r in res if r[3] is not None) / len(res)
    rows = [(int(f), int(tr), int(te), a, mean) for f, tr, te, a in res]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, auc double, mean_auc double")


def search_folder(spark: SparkSession, root: str, n_folds: int, seed: int) -> str:
    return work_dir(spark, "tuning", dataset_tag(root), f"folds{n_folds}-seed{seed}")


def tune_boosted_trees(
    spark: SparkSession,
    root: str,
    n_trials: int = 50,
    n_folds: int = 5,
    seed: int = SEED,
    space: se.SearchSpace = se.SearchSpace(),
    parallelism: int = 8,
) -> DataFrame:
    """Random search of boosted-tree parameters by cross-validated AUC on train and validation rows.

    Trials are drawn from a seeded generator, so the same seed gives the same table.  The
    search goes on where an earlier one on the same data stopped, and more trials
    extend it.  Its table is stored with the fold count for :func:`best_params_lookup`.
    """
    folder = search_folder(spark, root, n_folds, seed)
    scores = f"{folder}/{_inputs_stamp(spark, root, ['borrowers'], asdict(space))}"
    trials = se.draw_trials(n_trials, seed, space)
    table = se.search(fold_table(spark, root, n_folds, seed), FEATURES, trials, n_folds, scores, seed, parallelism)
    save_table(table.withColumn("n_folds", F.lit(n_folds)).coalesce(1), f"{folder}/trials")
    return table


def best_params_lookup(spark: SparkSession, root: str, n_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Best parameters of the stored search on this data, with trial and fold counts; no row if there is none."""
    return se.best_params(spark, se.latest_trials(spark, search_folder(spark, root, n_folds, seed)))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Gain importance of each feature in the primary boosted model."""
    return ex.feature_importance(spark, primary_model(spark, root))


def _test_features(spark: SparkSession, root: str) -> DataFrame:
    return pm.read_split(spark, root, "test")


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact tree Shapley contributions for every test applicant and feature."""
    model = primary_model(spark, root)
    long = ex.shap_long(spark, model, _test_features(spark, root), "applicant_id")
    return long.select("applicant_id", "feature", "value", "contribution", "base_value")


def top_reasons(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each test applicant's k strongest reasons by |contribution|."""
    model = primary_model(spark, root)
    long = ex.shap_long(spark, model, _test_features(spark, root), "applicant_id")
    return ex.top_reasons_long(long, "applicant_id", k)


def local_explanations(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Feature-by-feature explanation of chosen applicants (default: the five
    smallest test ids): contributions by size with a running total."""
    model = primary_model(spark, root)
    test = _test_features(spark, root)
    if ids is None:
        chosen = test.select("applicant_id").orderBy("applicant_id").limit(5)
    else:
        chosen = spark.createDataFrame([(int(i),) for i in ids], "applicant_id bigint")
    rows = test.join(chosen, "applicant_id", "left_semi")
    long = ex.shap_long(spark, model, rows, "applicant_id")
    prob = md.predict(model.pipeline, rows).select("applicant_id", "probability")
    w = Window.partitionBy("applicant_id").orderBy(F.abs(F.col("contribution")).desc(), F.col("position").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.withColumn(
        "cumulative",
        F.col("base_value") + F.sum("contribution").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return ranked.join(prob, "applicant_id").select(
        "applicant_id", "feature", "value", "contribution", "rank", "cumulative", "base_value", "probability"
    )


def shap_global_summary(spark: SparkSession, root: str, max_samples: int = 2000, write: bool = True) -> DataFrame:
    """Features ranked by mean |Shapley contribution| over (a sample of) the
    test split; the summary table is written below the checkpoint folder."""
    model = primary_model(spark, root)
    test = _test_features(spark, root)
    rows = sm.bounded_sample(test, max_samples) if max_samples and max_samples > 0 else test
    long = ex.shap_long(spark, model, rows, "applicant_id")
    agg = long.groupBy("feature", "position").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"), F.count(F.lit(1)).alias("rows_used")
    )
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("position").asc())
    # One row per model feature: the window covers a handful of rows.
    out = agg.withColumn("rank", F.row_number().over(w).cast("int"))
    out = out.select("feature", "mean_abs_contribution", "rank", F.col("rows_used").cast("bigint"))
    if write:
        out = save_table(out, work_dir(spark, "explain", dataset_tag(root), "shap_global_summary"))
    return out


def shap_effect_profile(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Contribution statistics per feature and equal-width value bin."""
    model = primary_model(spark, root)
    long = ex.shap_long(spark, model, _test_features(spark, root), "applicant_id").where(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    j = join_group_facts(long, rng, ["feature"], "applicant_id")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width), F.lit(bins - 1))
    )
    return j.withColumn("bin", b.cast("int")).groupBy("feature", "bin").agg(
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.count(F.lit(1)).alias("count"),
        F.avg("contribution").alias("avg_contribution"),
        F.min("contribution").alias("min_contribution"),
        F.max("contribution").alias("max_contribution"),
    )


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the test split before saving and after reloading the model."""
    import uuid

    model = primary_model(spark, root)
    test = _test_features(spark, root)
    before = md.predict(model.pipeline, test).select("applicant_id", F.col("probability").alias("score_saved"))
    path = work_dir(spark, "roundtrip", uuid.uuid4().hex)
    md.save_model(spark, md.SavedModel(model.pipeline, model.features, model.version, model.kind, model.cleaning, model.params), path)
    loaded = md.load_model(spark, path)
    if loaded.cleaning != model.cleaning:
        raise AssertionError("cleaning statistics changed in the round trip")
    after = md.predict(loaded.pipeline, test).select("applicant_id", F.col("probability").alias("score_loaded"))
    return before.join(shuffled(after), "applicant_id")


def run_metadata_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log of this data's training runs, oldest first."""
    return read_run_log(spark, run_log_path(spark, root))
