"""Column expressions that encode the credit rules once.

Each helper returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Global decision cut-offs on the default probability.
APPROVE_CUTOFF = 0.3
REVIEW_CUTOFF = 0.6

# Age bands used by the fairness audit: label, lowest age, highest age (both inclusive).
AGE_BANDS = [("18-30", 18, 30), ("31-45", 31, 45), ("46-60", 46, 60), ("61+", 61, 120)]
UNKNOWN_GROUP = "unknown"


def col(name: str) -> Column:
    """A column reference that tolerates hyphens in the name."""
    return F.col(f"`{name}`")


def share(predicate: Column) -> Column:
    """Share of rows where ``predicate`` holds; an unknown test counts as false
    and stays in the denominator."""
    return F.avg(F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0)))


def clip_upper(c: Column, cap) -> Column:
    """Clip from above, keeping NULL (``least`` would turn NULL into the cap)."""
    cap_col = cap if isinstance(cap, Column) else F.lit(cap)
    return F.when(c > cap_col, cap_col).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_to(c: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(c, digits)


def age_group(age: Column) -> Column:
    """Closed age bands; any other age, NULL included, is 'unknown'."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_GROUP))


def decision(score: Column, approve_cut=APPROVE_CUTOFF, review_cut=REVIEW_CUTOFF) -> Column:
    """APPROVE at or below the approval cut-off, REVIEW at or below the review
    cut-off, else REJECT; APPROVE is tested first.  NULL score → NULL."""
    a = approve_cut if isinstance(approve_cut, Column) else F.lit(approve_cut)
    r = review_cut if isinstance(review_cut, Column) else F.lit(review_cut)
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score <= a, F.lit("APPROVE"))
        .when(score <= r, F.lit("REVIEW"))
        .otherwise(F.lit("REJECT"))
    )


def bin_by_edges(c: Column, edges: list[float]) -> Column:
    """Number of ``edges`` strictly below the value: right-closed bins from
    literal edges, free of ``ceil(x * 10)`` rounding artefacts."""
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.size(F.filter(arr, lambda e: e < c))
