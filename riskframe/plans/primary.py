"""Preparation of the applicant (primary) training data.

``prepare_primary_splits`` cleans the applicant table, derives the 17 model
features and assigns each kept applicant to train, validation or test; the
result is written partitioned by split, so reading one split scans only its
own files.  The sampling jobs below (folds, oversampling, neighbours, bounded
samples) start from that table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning as cl
from riskframe.operators import neighbours as nb
from riskframe.operators import sampling as sm
from riskframe.session import dataset_tag, shuffled, work_dir
from riskframe.sources.artifacts import fingerprint, latest_version, save_table, write_text
from riskframe.sources.tables import borrowers, table_path

LABEL = "serious_dlq_2yrs"
SEED = 42
SPLIT_COLUMNS = ["applicant_id", "split", *cl.MODEL_FEATURES, "label"]


def assign_splits(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """(applicant_id, label, split) for applicants with a positive age."""
    kept = cl.keep_valid_age(raw).select("applicant_id", F.col(LABEL).alias("label"))
    return sm.stratified_split(kept, seed=seed).select("applicant_id", "label", "split")


def build_splits(raw: DataFrame, stats: cl.CleaningStats, seed: int = SEED) -> DataFrame:
    """Cleaned, derived rows with their split, in stored column order."""
    split = assign_splits(raw, seed)
    feats = cl.prepare_features(raw, stats, keep=("applicant_id",))
    return feats.join(shuffled(split), "applicant_id").select(*SPLIT_COLUMNS)


def _folder(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "primary", dataset_tag(root), name)


def prepare_primary_splits(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Clean, derive and split the applicant table; write one folder per split.

    Cleaning statistics are learned from all kept rows and recorded as JSON
    beside the splits.
    """
    raw = borrowers(spark, root)
    stats = cl.fit_statistics(raw)
    stamp_value = fingerprint(spark, [table_path(root, "borrowers")])
    folder = _folder(spark, root, f"splits_seed{seed}")
    out = save_table(build_splits(raw, stats, seed), folder, stamp_value, ("split",))
    write_text(spark, f"{latest_version(spark, folder, stamp_value)}/_statistics.json", json.dumps(stats.as_dict()))
    return out


def prepared_splits(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The written splits, preparing them first when missing or stale."""
    stamp_value = fingerprint(spark, [table_path(root, "borrowers")])
    path = latest_version(spark, _folder(spark, root, f"splits_seed{seed}"), stamp_value)
    if path is None:
        return prepare_primary_splits(spark, root, seed)
    return spark.read.parquet(path).select(*SPLIT_COLUMNS)


def read_split(spark: SparkSession, root: str, split: str = "train", seed: int = SEED) -> DataFrame:
    """One saved split, all columns but ``split``; the filter prunes the other
    splits' folders at the scan."""
    if split not in sm.SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {sm.SPLITS}")
    return prepared_splits(spark, root, seed).where(F.col("split") == split).drop("split")


def stratified_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Train / validation / test assignment of each applicant with a positive age."""
    return assign_splits(borrowers(spark, root), seed)


def union_train_val(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation rows stacked (union all), the tuning input."""
    s = prepared_splits(spark, root)
    train = s.where(F.col("split") == "train")
    val = s.where(F.col("split") == "validation")
    return train.unionByName(val)


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """k class-balanced folds over the train and validation applicants."""
    s = stratified_split(spark, root, seed).where(F.col("split") != "test")
    return sm.stratified_folds(s.select("applicant_id", "label"), k, seed=seed).select(
        "applicant_id", "label", "fold"
    )


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the train split."""
    s = stratified_split(spark, root).where(F.col("split") == "train")
    return sm.class_weights(s)


def bounded_sample(spark: SparkSession, root: str, n: int = 2000, seed: int = SEED) -> DataFrame:
    """At most ``n`` test-split rows for costly explanation work."""
    test = read_split(spark, root, "test")
    return sm.bounded_sample(test, n, seed=seed)


def minority_points(train: DataFrame) -> DataFrame:
    """Label-1 training rows with complete features as (id, features array)."""
    arr = nb.feature_array(train, cl.MODEL_FEATURES)
    pts = train.where(F.col("label") == 1).select("applicant_id", arr.alias("features"))
    return pts.where(F.forall("features", lambda x: x.isNotNull()))


def minority_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each defaulting training applicant's k nearest defaulting neighbours."""
    train = read_split(spark, root, "train")
    return nb.exact_knn(minority_points(train), k)


def oversample_minority(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The train split balanced 1:1 with synthetic defaulters."""
    train = read_split(spark, root, "train")
    return nb.smote(train, cl.MODEL_FEATURES, seed=seed)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and default rate per split and for the oversampled train split."""
    s = prepared_splits(spark, root)
    per = s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives"))
    over = oversample_minority(spark, root).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives")
    ).select(F.lit("train_oversampled").alias("split"), "rows", "positives")
    out = per.unionByName(over)
    return out.select(
        "split",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("positives").cast("bigint").alias("positives"),
        (F.col("positives") / F.col("rows")).alias("default_rate"),
    )
