"""Applicant-table jobs: profiling, cleaning and feature preparation."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import cleaning as cl
from riskframe.operators import profiling as pr
from riskframe.session import dataset_tag, work_dir
from riskframe.sources.artifacts import write_text
from riskframe.sources.tables import APPLICANT_FIELDS, BORROWER_COLUMNS, borrowers, read_raw

NUMERIC_COLUMNS = BORROWER_COLUMNS[1:]


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Types, NULL / NaN counts and percentages of every applicant column."""
    return pr.table_profile(read_raw(spark, root, "borrowers"))


def missing_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Applicant columns with missing values, most missing first."""
    return pr.missing_ranking(read_raw(spark, root, "borrowers"))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every applicant column."""
    return pr.describe_numeric(borrowers(spark, root), NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The same summaries with sketch quartiles for tables too large to rank."""
    return pr.approx_describe_numeric(borrowers(spark, root), NUMERIC_COLUMNS)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Applicants per default label, share and imbalance ratio."""
    return pr.class_balance(borrowers(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the label and ten features."""
    return pr.correlation_matrix(borrowers(spark, root), ["serious_dlq_2yrs", *APPLICANT_FIELDS])


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's correlation with the default label, ranked."""
    return pr.target_correlation(borrowers(spark, root), APPLICANT_FIELDS)


def histogram_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Age density histogram per default class."""
    return pr.histogram_by_class(borrowers(spark, root))


def box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per class for six key features clipped at p99."""
    return pr.box_stats_by_class(borrowers(spark, root))


def sentinel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Past-due sentinel codes 96 and 98 per column."""
    return pr.sentinel_counts(borrowers(spark, root))


def capped_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Past-due value frequencies after capping at 10."""
    return pr.capped_value_counts(borrowers(spark, root))


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the anomalies cleaning treats."""
    return pr.anomaly_summary(borrowers(spark, root))


def table_preview(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` applicants by id, as stored."""
    return pr.table_preview(read_raw(spark, root, "borrowers"), n)


def cleaning_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The statistics cleaning learns, with row and missing counts."""
    return cl.statistics_table(borrowers(spark, root))


def approx_cleaning_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning statistics with sketch quantiles."""
    return cl.approx_statistics_table(borrowers(spark, root))


def stats_path(spark: SparkSession, root: str) -> str:
    return work_dir(spark, "cleaning", dataset_tag(root), "statistics.json")


def clean_applicants_fit(spark: SparkSession, root: str) -> DataFrame:
    """Clean applicants with statistics learned from the kept rows.

    The fitted statistics are written as JSON below the checkpoint folder for
    reuse by scoring jobs.
    """
    df = borrowers(spark, root)
    stats = cl.fit_statistics(df)
    write_text(spark, stats_path(spark, root), json.dumps(stats.as_dict()))
    return cl.clean(df, stats)


def clean_applicants_frozen(
    spark: SparkSession,
    root: str,
    debt_cap: float | None = cl.FROZEN_DEBT_CAP,
    income_fill: float | None = cl.FROZEN_INCOME_FILL,
    dependents_fill: float | None = cl.FROZEN_DEPENDENTS_FILL,
) -> DataFrame:
    """Clean applicants with given statistics; nothing is learned."""
    stats = cl.CleaningStats(debt_cap, income_fill, dependents_fill).check()
    return cl.clean(borrowers(spark, root), stats)


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Raw applicants → the 17 ordered model features with frozen statistics."""
    return cl.prepare_features(borrowers(spark, root), cl.CleaningStats.frozen())


