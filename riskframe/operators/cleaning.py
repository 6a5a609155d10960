"""Applicant cleaning and derived features.

Cleaning drops rows without a positive age, flags and fills missing income
and dependents, and caps outliers: utilisation at 1.0, the debt ratio at its
99th percentile and each past-due count at 15.  The three fitted statistics
(income fill, dependents fill, debt-ratio cap) are learned once with exact,
distributed order statistics and then applied as literals, so scoring a new
row depends on that row alone.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import clip_upper, safe_div
from riskframe.functions.ranking import exact_quantiles, value_mode
from riskframe.sources.tables import APPLICANT_FIELDS, PAST_DUE_COLUMNS

UTILIZATION_CAP = 1.0
PAST_DUE_CAP = 15
DEBT_RATIO_QUANTILE = 0.99

# Frozen statistics used when scoring without a fitted cleaning step.
FROZEN_DEBT_CAP = 4979.08
FROZEN_INCOME_FILL = 5400.0
FROZEN_DEPENDENTS_FILL = 0.0

# Names of the six derived features, in stored order.
DERIVED_FEATURES = [
    "TotalDelinquencies",
    "HasDelinquency",
    "IncomeToDebtRatio",
    "OpenCreditPerDependent",
    "AgeBin",
    "CreditUtilBucket",
]

# The 17 model features in stored order.
MODEL_FEATURES = APPLICANT_FIELDS + ["MonthlyIncome_Missing"] + DERIVED_FEATURES

# Right-closed bins: (upper edge, bin) pairs above a lower bound.
AGE_BIN_EDGES = [(30, 0), (45, 1), (60, 2), (120, 3)]
AGE_BIN_LOW = 0
UTIL_BUCKET_EDGES = [(0.25, 0), (0.5, 1), (0.75, 2), (1.01, 3)]
UTIL_BUCKET_LOW = -0.01


@dataclass(frozen=True)
class CleaningStats:
    """The three statistics cleaning learns."""

    debt_cap: float
    income_fill: float
    dependents_fill: float

    def as_dict(self) -> dict:
        return asdict(self)

    @staticmethod
    def frozen() -> "CleaningStats":
        return CleaningStats(FROZEN_DEBT_CAP, FROZEN_INCOME_FILL, FROZEN_DEPENDENTS_FILL)

    def check(self) -> "CleaningStats":
        for k, v in asdict(self).items():
            if v is None or (isinstance(v, float) and math.isnan(v)):
                raise ValueError(f"cleaning statistic {k} is missing")
        return self


def keep_valid_age(df: DataFrame) -> DataFrame:
    """Rows with a positive age; a missing age is dropped too."""
    return df.where(F.col("age") > 0)


def statistics_table(df: DataFrame) -> DataFrame:
    """One row: rows_in, rows_kept, income_missing and the three statistics,
    learned from the rows with a positive age (exact median, smallest mode,
    interpolated 99th percentile).

    The median and the percentile are found by counting digits of the values, so that only
    counters are shuffled.
    """
    kept = keep_valid_age(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("age") > 0).alias("rows_kept"),
        F.count_if((F.col("age") > 0) & F.col("monthly_income").isNull()).alias("income_missing"),
    )
    found = exact_quantiles(kept, {"monthly_income": [0.5], "debt_ratio": [DEBT_RATIO_QUANTILE]})
    mode = value_mode(kept.select(F.col("dependents").cast("double")), [], "dependents").first()
    return counts.select(
        "*",
        F.lit(found["monthly_income"][0] or 0.0).alias("income_fill"),
        F.lit((mode and mode.dependents) or 0.0).alias("dependents_fill"),
        F.lit(found["debt_ratio"][0]).cast("double").alias("debt_cap"),
    )


def approx_statistics_table(df: DataFrame, accuracy: int = 100000) -> DataFrame:
    """As :func:`statistics_table`, with sketch quantiles whose rank error is
    at most 1 / accuracy of the values (the mode and counts stay exact)."""
    kept = keep_valid_age(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("age") > 0).alias("rows_kept"),
        F.count_if((F.col("age") > 0) & F.col("monthly_income").isNull()).alias("income_missing"),
    )
    q = kept.agg(
        F.percentile_approx("monthly_income", 0.5, accuracy).alias("income_fill"),
        F.percentile_approx("debt_ratio", DEBT_RATIO_QUANTILE, accuracy).alias("debt_cap"),
    )
    deps = value_mode(kept, [], "dependents").withColumnRenamed("dependents", "dependents_fill")
    k = F.lit(0)
    out = counts.withColumn("_k", k).join(q.withColumn("_k", k), "_k").join(
        deps.withColumn("_k", k), "_k", "left"
    )
    return out.select(
        "rows_in",
        "rows_kept",
        "income_missing",
        F.coalesce(F.col("income_fill"), F.lit(0.0)).alias("income_fill"),
        F.coalesce(F.col("dependents_fill"), F.lit(0.0)).alias("dependents_fill"),
        F.col("debt_cap").cast("double").alias("debt_cap"),
    )


def fit_statistics(df: DataFrame) -> CleaningStats:
    """Learn the three statistics (one aggregate row reaches the driver)."""
    r = statistics_table(df).first()
    debt_cap = r.debt_cap if r.debt_cap is not None else 0.0
    return CleaningStats(float(debt_cap), float(r.income_fill), float(r.dependents_fill))


def clean(df: DataFrame, stats: CleaningStats) -> DataFrame:
    """Apply cleaning with fixed statistics.

    Keeps rows with a positive age, adds ``MonthlyIncome_Missing`` (taken
    before filling), fills income and dependents, caps utilisation, the debt
    ratio and the past-due counts from above only.  Other columns pass
    through unchanged.
    """
    stats.check()
    kept = keep_valid_age(df)
    out = kept.withColumn(
        "MonthlyIncome_Missing", F.col("monthly_income").isNull().cast("tinyint")
    ).withColumns(
        {
            "monthly_income": F.coalesce(F.col("monthly_income"), F.lit(float(stats.income_fill))),
            "dependents": F.coalesce(F.col("dependents"), F.lit(float(stats.dependents_fill))),
            "revolving_utilization": clip_upper(F.col("revolving_utilization"), UTILIZATION_CAP),
            "debt_ratio": clip_upper(F.col("debt_ratio"), float(stats.debt_cap)),
            **{c: clip_upper(F.col(c), F.lit(PAST_DUE_CAP).cast("bigint")) for c in PAST_DUE_COLUMNS},
        }
    )
    return out


def _right_closed_bins(c, low, edges):
    expr = None
    prev = low
    for edge, b in edges:
        cond = (c > prev) & (c <= edge)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
        prev = edge
    return expr.cast("int")


def derive_features(df: DataFrame) -> DataFrame:
    """Add the six derived features to cleaned applicants."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in PAST_DUE_COLUMNS), F.lit(0)).cast("bigint")
    return df.withColumn("TotalDelinquencies", total).withColumns(
        {
            "HasDelinquency": (F.col("TotalDelinquencies") > 0).cast("tinyint"),
            "IncomeToDebtRatio": safe_div(F.col("monthly_income"), F.col("debt_ratio") + 1),
            "OpenCreditPerDependent": safe_div(F.col("open_credit_lines"), F.col("dependents") + 1),
            "AgeBin": _right_closed_bins(F.col("age"), AGE_BIN_LOW, AGE_BIN_EDGES),
            "CreditUtilBucket": _right_closed_bins(
                F.col("revolving_utilization"), UTIL_BUCKET_LOW, UTIL_BUCKET_EDGES
            ),
        }
    )


def prepare_features(df: DataFrame, stats: CleaningStats, keep: tuple[str, ...] = ("applicant_id",)) -> DataFrame:
    """Raw applicants → the 17 model features in stored order (plus ``keep``)."""
    out = derive_features(clean(df, stats))
    return out.select(*keep, *MODEL_FEATURES)
