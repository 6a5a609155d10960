import numpy as np

from riskframe.operators.calibration import calibrate, fit_score_maps
from riskframe.plans import monitoring as mo


def isotonic(score, label):
    """Least squares under order: the largest mean to the left of the smallest mean to the right."""
    values = np.unique(score)
    sums = np.array([[label[score == v].sum(), (score == v).sum()] for v in values])

    def mean(i, j):
        total = sums[i : j + 1].sum(axis=0)
        return total[0] / total[1]

    return values, [max(min(mean(i, j) for j in range(k, len(values))) for i in range(k + 1)) for k in range(len(values))]


def test_least_squares_map_between_and_beyond_its_scores(spark):
    rng = np.random.default_rng(3)
    score = np.round(rng.random(200), 2)
    label = (rng.random(200) < score).astype(int)
    rows = [("a", float(s), int(y)) for s, y in zip(score, label)] + [("b", 0.5, 1), ("b", 0.5, 0)]
    maps = fit_score_maps(spark.createDataFrame(rows, "model_version string, score double, label int"))
    asked = np.concatenate([score, [-1.0, 2.0], rng.random(50)])
    new = [("a", float(s)) for s in asked] + [("b", 0.9), ("c", 0.1), (None, 0.1)]
    got = calibrate(spark.createDataFrame(new, "model_version string, score double"), maps).collect()
    values, fitted = isotonic(score, label)
    for r in got:
        want = {"a": np.interp(r.score, values, fitted), "b": 0.5}.get(r.model_version)
        assert r.calibrated_score is want is None or np.isclose(r.calibrated_score, want)
    assert len(got) == len(new)


def test_calibrated_log(spark, sf001):
    out = mo.recalibrate_scores(spark, sf001).toPandas()
    assert out.log_id.is_unique and len(out) == mo.decide(spark, sf001).where("score is not null").count()
    assert out.calibrated_score.dropna().between(0, 1).all()
    seen = mo._eval_rows(spark, sf001).toPandas().merge(out[["log_id", "calibrated_score"]], on="log_id")
    means = seen.groupby("model_version")[["label", "calibrated_score"]].mean()
    assert np.allclose(means.label, means.calibrated_score)
    for _, rows in out.sort_values("score").groupby("model_version"):
        assert (rows.calibrated_score.diff().dropna() > -1e-12).all()
