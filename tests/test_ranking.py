import numpy as np
import pandas as pd

from riskframe.functions.ranking import exact_quantiles, order_keys, running_totals, sketch_bucket, value_of
from riskframe.operators.drift import feature_drift
from riskframe.operators.profiling import pair_moments


def test_running_totals_over_many_buckets(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": np.where(rng.random(3000) < 0.9, "hot", "cold"), "v": rng.permutation(3000) / 7.0, "n": 1 + np.arange(3000) % 5})
    df = spark.createDataFrame(pdf)
    assert sketch_bucket(df, ["g"], "v", rows_per_bucket=100).select("g", "_bucket").distinct().count() > 25
    for descending in (False, True):
        got = running_totals(df, ["g"], ["v"], ["n"], descending=descending, rows_per_bucket=100, total_prefix="all_").toPandas()
        want = pdf.sort_values("v", ascending=not descending)
        want = want.assign(cum_n=want.groupby("g").n.cumsum(), all_n=want.groupby("g").n.transform("sum"))
        pd.testing.assert_frame_equal(
            got.sort_values("v").reset_index(drop=True), want.sort_values("v").reset_index(drop=True), check_dtype=False
        )


def test_feature_drift_against_all_points(spark):
    rng = np.random.default_rng(2)
    new = pd.DataFrame({"m": rng.integers(0, 3, 300) * 1.0, "x": rng.integers(0, 40, 300) / 2, "y": np.nan})
    new.loc[::7, "x"] = np.nan
    old = pd.DataFrame({"x": rng.integers(5, 60, 500) / 2, "y": 1.0})
    as_null = lambda p: spark.createDataFrame(p.astype(object).where(p.notna(), None).values.tolist(), ", ".join(f"{c} double" for c in p))
    got = feature_drift(as_null(new), as_null(old), "m", ["x", "y"]).toPandas().set_index(["m", "feature"])
    assert len(got) == 6
    for m, part in new.groupby("m"):
        a, b = part.x.dropna().to_numpy(), old.x.to_numpy()
        grid = np.union1d(a, b)
        want = max(abs((a <= x).mean() - (b <= x).mean()) for x in grid)
        row = got.loc[(m, "x")]
        assert np.isclose(row.distance, want) and row["median"] == np.median(a) and row.training_median == np.median(b)
        assert np.isclose(row.missing_share, part.x.isna().mean()) and row.rows == len(part)
        assert np.isnan(got.loc[(m, "y")].distance) and got.loc[(m, "y")].missing_share == 1


def test_exact_quantiles_of_any_doubles(spark):
    rng = np.random.default_rng(3)
    table = {
        "spread": rng.normal(size=997) * 10.0 ** rng.integers(-300, 300, 997),
        "ties": rng.integers(-3, 4, 997) * 0.1,
        "holes": np.where(rng.random(997) < 0.5, np.nan, rng.random(997)),
        "none": np.full(997, np.nan),
        "ends": np.where(rng.random(997) < 0.5, -np.inf, -0.0),
    }
    shares = [0.0, 0.25, 0.5, 0.99, 1.0]
    df = spark.createDataFrame(pd.DataFrame(table)).repartition(5)
    got = exact_quantiles(df, dict.fromkeys(table, shares))
    for name in ("spread", "ties", "holes"):
        assert np.allclose(got[name], np.nanquantile(table[name], shares), rtol=1e-12), name
    assert got["none"] == [None] * 5 and got["ends"][0] == -np.inf and got["ends"][-1] == 0
    keys = order_keys(np.sort(table["spread"]))
    assert (np.diff(keys.astype(object)) > 0).all() and [value_of(int(k)) for k in keys] == sorted(table["spread"])
    assert exact_quantiles(df.limit(0), {"ties": [0.5]}) == {"ties": [None]}


def test_correlations_leave_out_missing_values_pair_by_pair(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(500, 4)) + [1e6, 0, -5, 3], columns=list("abcd"))
    pdf["b"] += pdf.a
    pdf.loc[rng.random(500) < 0.4, "a"] = np.nan
    pdf.loc[rng.random(500) < 0.4, "c"] = np.nan
    pdf.loc[pdf.c.notna(), "d"] = 0.1  # constant wherever c is known
    pairs = [(x, y) for x in "abcd" for y in "abcd"]
    for r in pair_moments(spark.createDataFrame(pdf).repartition(3), pairs).collect():
        own = pdf[[r.a]].assign(other=pdf[r.b]).dropna()
        want = None if {r.a, r.b} == {"c", "d"} else np.corrcoef(own[r.a], own.other)[0, 1]
        assert r.n == len(own) and (r["corr"] is None if want is None else np.isclose(r["corr"], want, atol=1e-9)), r
