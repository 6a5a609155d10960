import pytest

from compare import data_root, duck, same_rows
from riskframe.plans import history as hp
from riskframe.plans.sql import statement

CASES = [
    ("installment_features", hp.installment_features),
    ("card_features", hp.card_features),
    ("pos_features", hp.pos_features),
    ("previous_application_features", hp.previous_application_features),
    ("bureau_features", hp.bureau_features),
    ("alternate_features", hp.alternate_features),
    ("build_enriched_dataset", hp.build_enriched_dataset),
    ("align_features", hp.align_features),
    ("validate_enriched", hp.validate_enriched),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, fn, sf):
    root = data_root(sf)
    same_rows(fn(spark, root), duck(root, statement(name)), ["SK_ID_CURR"], rel=1e-9, abs_tol=1e-9)


def test_approx_history_counts_within_five_percent(spark, sf001):
    approx = {r.SK_ID_CURR: r for r in hp.approx_history_counts(spark, sf001).collect()}
    prev = {r.SK_ID_CURR: r.prev_app_count for r in hp.previous_application_features(spark, sf001).collect()}
    bur = {r.SK_ID_CURR: r.bureau_count for r in hp.bureau_features(spark, sf001).collect()}
    assert set(approx) == set(prev) | set(bur)
    for k, r in approx.items():
        for est, exact in ((r.prev_app_count_est, prev.get(k)), (r.bureau_count_est, bur.get(k))):
            if exact is None:
                assert est is None
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_enriched_has_no_nulls(spark, odd):
    from pyspark.sql import functions as F

    df = hp.build_enriched_dataset(spark, odd, write=False)
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns[2:]]).first()
    assert sum(nulls) == 0
