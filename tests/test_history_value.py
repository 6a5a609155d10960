import numpy as np
import pytest

from compare import data_root, duck, same_rows
from riskframe.operators import history as hi
from riskframe.operators import modeling as md
from riskframe.plans import enriched as en
from riskframe.plans import history_value as hv
from riskframe.plans.sql import statement


@pytest.fixture(autouse=True)
def small_forests(monkeypatch):
    monkeypatch.setattr(en, "ENRICHED_PARAMS", md.BoostParams(n_trees=8, max_depth=4, learning_rate=0.2))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, sf):
    root = data_root(sf)
    same_rows(hv.history_coverage(spark, root), duck(root, statement("history_coverage")), ["source"])


def places(p, y):
    """Each row's share of rows of the other class that it is ranked against correctly."""
    sign = np.where(y == 1, 1, -1)
    return np.array([np.mean((np.sign(s * (a - p[y != c])) + 1) / 2) for a, c, s in zip(p, y, sign)])


def test_interval_of_an_auc_difference(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 300)
    a, b = (np.round(rng.random(300) + w * y, 1) for w in (0.1, 0.4))
    rows = [(i, int(y[i]), arm, float(p[i])) for arm, p in (("old", a), ("new", b)) for i in range(300)]
    got = hv.auc_difference(spark.createDataFrame(rows, "id long, label int, arm string, score double"), "id", "old", "new").first()
    d = places(b, y) - places(a, y)
    error = np.sqrt(d[y == 1].var(ddof=1) / y.sum() + d[y == 0].var(ddof=1) / (1 - y).sum())
    assert np.isclose(got.auc_before, places(a, y)[y == 1].mean()) and np.isclose(got.difference, d[y == 1].mean())
    assert np.isclose(got.standard_error, error) and np.isclose(got.upper - got.lower, 2 * 1.96 * error)
    assert got.improves == (got.lower > 0)


def test_one_defaulter_has_no_interval(spark):
    rows = [(i, int(i == 0), arm, float(i)) for arm in ("old", "new") for i in range(4)]
    got = hv.auc_difference(spark.createDataFrame(rows, "id long, label int, arm string, score double"), "id", "old", "new").first()
    assert (got.defaulters, got.auc_before, got.difference) == (1, 0.0, 0.0)
    assert got.standard_error is got.lower is got.upper is got.improves is None


def test_models_with_and_without_history(spark, sf001):
    test = en.enriched_splits(spark, sf001).where("split = 'test'").toPandas()
    lift = hv.thin_file_lift(spark, sf001).toPandas()
    assert (lift.groupby("arm").applications.sum() == len(test)).all()
    assert np.isclose((lift.applications * lift.default_rate).sum() / 2, test.label.sum())
    gain = hv.history_gain_significance(spark, sf001).first()
    assert (gain.defaulters, gain.others) == (test.label.sum(), (1 - test.label).sum())

    impact = hv.missing_source_impact(spark, sf001).toPandas().set_index("source")
    assert impact.features.sum() == 32 and np.allclose(impact.auc, gain.enriched_auc)
    assert (impact.approvals_lost + impact.approvals_gained <= impact.covered).all()
    # One source again, scored from the plain table.
    cards = [f.name for f in hi.ROLLUPS["cards"][1]]
    pipe = en.enriched_model(spark, sf001).pipeline
    p = md.predict(pipe, spark.createDataFrame(test)).toPandas().probability.to_numpy()
    p0 = md.predict(pipe, spark.createDataFrame(test.assign(**dict.fromkeys(cards, 0.0)))).toPandas().probability.to_numpy()
    y, row = test.label.to_numpy(), impact.loc["card_statements"]
    assert np.isclose(row.auc_without, places(p0, y)[y == 1].mean())
    assert row.approvals_lost == ((p <= 0.3) & (p0 > 0.3)).sum() and row.approvals_gained == ((p > 0.3) & (p0 <= 0.3)).sum()
