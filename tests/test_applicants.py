import pytest
from riskframe.plans import applicants as ap

CASES = [
    ("table_profile", ap.table_profile, ["column"]),
    ("missing_ranking", ap.missing_ranking, ["column"]),
    ("describe_numeric", ap.describe_numeric, ["column"]),
    ("class_balance", ap.class_balance, ["label"]),
    ("correlation_matrix", ap.correlation_matrix, ["col_a", "col_b"]),
    ("target_correlation", ap.target_correlation, ["feature"]),
    ("histogram_by_class", ap.histogram_by_class, ["label", "bin"]),
    ("box_stats_by_class", ap.box_stats_by_class, ["feature", "label"]),
    ("sentinel_counts", ap.sentinel_counts, ["column"]),
    ("capped_value_counts", ap.capped_value_counts, ["column", "value"]),
    ("anomaly_summary", ap.anomaly_summary, ["n_rows"]),
    ("table_preview", ap.table_preview, ["applicant_id"]),
    ("cleaning_statistics", ap.cleaning_statistics, ["rows_in"]),
    ("clean_applicants_fit", ap.clean_applicants_fit, ["applicant_id"]),
    ("clean_applicants_frozen", ap.clean_applicants_frozen, ["applicant_id"]),
    ("prepare_features", ap.prepare_features, ["applicant_id"]),
]


def _rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * n
    return got in values and lo - tol * n <= target <= hi + tol * n


def test_approx_describe_within_rank_error(spark, sf001):
    exact = {r["column"]: r for r in ap.describe_numeric(spark, sf001).collect()}
    data = ap.borrowers(spark, sf001).toPandas()
    for r in ap.approx_describe_numeric(spark, sf001).collect():
        e = exact[r["column"]]
        assert r["count"] == e["count"] and r["min"] == e["min"] and r["max"] == e["max"]
        vals = data[r["column"]].dropna().astype(float).tolist()
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, got, 0.001), (r["column"], q, got)


def test_approx_cleaning_statistics(spark, sf001):
    e = ap.cleaning_statistics(spark, sf001).first()
    a = ap.approx_cleaning_statistics(spark, sf001).first()
    assert (a.rows_in, a.rows_kept, a.income_missing, a.dependents_fill) == (
        e.rows_in, e.rows_kept, e.income_missing, e.dependents_fill
    )
    kept = ap.borrowers(spark, sf001).where("age > 0").toPandas()
    assert _rank_ok(kept.monthly_income.dropna().tolist(), 0.5, a.income_fill, 0.001)
    assert _rank_ok(kept.debt_ratio.dropna().tolist(), 0.99, a.debt_cap, 0.001)


def test_frozen_cleaning_rejects_missing_statistic(spark, sf001):
    with pytest.raises(ValueError):
        ap.clean_applicants_frozen(spark, sf001, debt_cap=None)


def test_recleaning_changes_nothing(spark, sf001):
    from riskframe.operators import cleaning as cl

    df = ap.borrowers(spark, sf001)
    stats = cl.fit_statistics(df)
    once = cl.clean(df, stats)
    twice = cl.clean(once.drop("MonthlyIncome_Missing"), stats)
    assert once.drop("MonthlyIncome_Missing").exceptAll(twice.drop("MonthlyIncome_Missing")).count() == 0
