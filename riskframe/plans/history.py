"""History-feature jobs: rollups, the combined feature table, the enriched
training table and the enriched model's input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import history as hi
from riskframe.session import dataset_tag, work_dir
from riskframe.sources.artifacts import fingerprint, latest_version, save_table
from riskframe.sources.tables import read_table, table_path


def history_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five raw history tables, keyed by rollup name."""
    return {r: read_table(spark, root, hi.ROLLUPS[r][0]) for r in hi.ROLLUP_ORDER}


def installment_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant payment timeliness and completeness."""
    return hi.installment_features(read_table(spark, root, "instalment_payments"))


def card_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant card utilisation, drawing, payment and arrears features."""
    return hi.card_features(read_table(spark, root, "card_statements"))


def pos_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant POS / cash loan completion and arrears features."""
    return hi.pos_features(read_table(spark, root, "pos_cash_balances"))


def previous_application_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant counts, outcome shares and average amounts of earlier applications."""
    return hi.previous_application_features(read_table(spark, root, "prior_applications"))


def bureau_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant exposure and overdue features from other lenders."""
    return hi.bureau_features(read_table(spark, root, "bureau_records"))


def _feature_folder(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "history", dataset_tag(root), name)


def alternate_features(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """The 32 history features of every applicant seen in any history table.

    The table is written below the checkpoint folder and read back, so later
    jobs (enriched training and scoring) reuse it instead of re-aggregating
    the history tables.
    """
    out = hi.alternate_features(history_tables(spark, root))
    if not write:
        return out
    return save_table(out, _feature_folder(spark, root, "alternate_features"), _history_stamp(spark, root))


def _history_stamp(spark: SparkSession, root: str) -> str:
    return fingerprint(spark, [table_path(root, hi.ROLLUPS[r][0]) for r in hi.ROLLUP_ORDER])


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The written history features, rolled up first when missing or stale."""
    path = latest_version(spark, _feature_folder(spark, root, "alternate_features"), _history_stamp(spark, root))
    return alternate_features(spark, root) if path is None else spark.read.parquet(path)


def build_enriched_dataset(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Loan applications joined to their history features, gaps filled with 0."""
    apps = read_table(spark, root, "loan_applications")
    out = hi.enriched_dataset(apps, stored_features(spark, root))
    return save_table(out, _feature_folder(spark, root, "enriched_dataset")) if write else out


def approx_history_counts(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Sketch-based distinct counts of earlier loans and bureau credits per applicant."""
    return hi.approx_history_counts(
        read_table(spark, root, "prior_applications"), read_table(spark, root, "bureau_records"), lg_k
    )


def validate_enriched(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Required fields and defaults of the enriched model's application inputs.

    Invalid applications are written to a quarantine table with their errors.
    """
    out = hi.validate_enriched(read_table(spark, root, "loan_applications"))
    if write:
        bad = out.where(~F.col("is_valid")).select(hi.KEY, "errors")
        save_table(bad, _feature_folder(spark, root, "enriched_quarantine"))
    return out


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Loan applications projected onto the enriched model's 49 features."""
    return hi.align_features(read_table(spark, root, "loan_applications"))
