"""Parquet table access with NaN turned into NULL at the scan.

Floating columns in the lender's exports sometimes hold NaN where a value is
missing.  Spark treats NaN as a number (``NaN > 0`` is true and ``coalesce``
keeps it), so every reader here maps NaN to NULL in the projection that sits
directly on the scan; Catalyst still prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the applicant snapshot, in stored order.
BORROWER_COLUMNS = [
    "applicant_id",
    "serious_dlq_2yrs",
    "revolving_utilization",
    "age",
    "late_30_59_days",
    "debt_ratio",
    "monthly_income",
    "open_credit_lines",
    "late_90_days",
    "real_estate_loans",
    "late_60_89_days",
    "dependents",
]

# The ten raw applicant fields a scoring request carries, in stored order.
APPLICANT_FIELDS = BORROWER_COLUMNS[2:]

PAST_DUE_COLUMNS = ["late_30_59_days", "late_60_89_days", "late_90_days"]

BORROWER_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.LongType()),
        T.StructField("serious_dlq_2yrs", T.LongType()),
        T.StructField("revolving_utilization", T.DoubleType()),
        T.StructField("age", T.LongType()),
        T.StructField("late_30_59_days", T.LongType()),
        T.StructField("debt_ratio", T.DoubleType()),
        T.StructField("monthly_income", T.DoubleType()),
        T.StructField("open_credit_lines", T.LongType()),
        T.StructField("late_90_days", T.LongType()),
        T.StructField("real_estate_loans", T.LongType()),
        T.StructField("late_60_89_days", T.LongType()),
        T.StructField("dependents", T.DoubleType()),
    ]
)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every float and double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table exactly as stored (NaN kept)."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with NaN read as NULL."""
    return nan_as_null(read_raw(spark, root, name))


def borrowers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "borrowers")


def score_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_log")
