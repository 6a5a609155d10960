"""Tree Shapley values against brute-force subset enumeration."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskframe.operators import explain as ex
from riskframe.operators import modeling as md


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    # Made-up rows: four features, label from a noisy rule.
    rng = np.random.default_rng(7)
    X = rng.normal(size=(400, 4))
    y = ((X[:, 0] + 0.5 * X[:, 1] * X[:, 2] + 0.3 * rng.normal(size=400)) > 0).astype(int)
    rows = [(i, *map(float, X[i]), int(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, d double, label bigint")
    params = md.BoostParams(n_trees=6, max_depth=3, learning_rate=0.3, subsample=1.0, colsample_bytree=1.0, min_child_weight=1)
    pipe = md.fit_boosted(df, ["a", "b", "c", "d"], params)
    path = str(tmp_path_factory.mktemp("model"))
    saved = md.save_model(spark, md.SavedModel(pipe, ["a", "b", "c", "d"], "t", "boosted_trees"), path)
    return saved, df


def _expect(tree, x, known):
    root, feat, thr, left, right, val = tree[:6]
    cover = tree[6]

    def rec(n):
        if feat[n] < 0:
            return val[n]
        if feat[n] in known:
            return rec(left[n]) if x[feat[n]] <= thr[n] else rec(right[n])
        return (cover[left[n]] * rec(left[n]) + cover[right[n]] * rec(right[n])) / cover[n]

    return rec(root)


def test_matches_subset_enumeration(spark, small_model):
    saved, df = small_model
    ct = ex.compile_trees(spark, saved)
    nodes = ex.node_table(spark, saved).toPandas()
    trees = []
    for t, (root, feat, thr, left, right, val) in enumerate(ct.trees):
        g = nodes[nodes.treeID == t].sort_values("id")
        trees.append((root, feat, thr, left, right, val * 2 * ct.weights[t], g.cover.to_numpy()))
    pdf = df.limit(5).toPandas()
    X = pdf[["a", "b", "c", "d"]].to_numpy()
    phi = ex.shap_matrix(ct, X)
    m = 4
    for r in range(len(X)):
        f = lambda S: sum(_expect(tr, X[r], set(S)) for tr in trees)
        for i in range(m):
            others = [j for j in range(m) if j != i]
            want = 0.0
            for s in range(m):
                for S in combinations(others, s):
                    w = factorial(s) * factorial(m - s - 1) / factorial(m)
                    want += w * (f(S + (i,)) - f(S))
            assert abs(phi[r, i] - want) < 1e-9
        assert abs(ct.base_value - f(())) < 1e-9


def random_trees(rng, n_trees, depth, n_features):
    """Full trees made up for the test, as rows of a node table."""
    rows = []
    for tree in range(n_trees):
        cover = {0: 1000.0}
        for i in range(2 ** (depth + 1) - 1):
            leaf = i >= 2**depth - 1
            if not leaf:
                cut = rng.uniform(0.1, 0.9)
                cover[2 * i + 1], cover[2 * i + 2] = cover[i] * cut, cover[i] * (1 - cut)
            rows.append(
                Row(
                    treeID=tree, id=i, prediction=rng.normal(), cover=cover[i], left=-1 if leaf else 2 * i + 1,
                    right=-1 if leaf else 2 * i + 2, feature=int(rng.integers(n_features)), threshold=rng.normal(),
                )
            )
    return rows


def test_deep_trees_match_subset_enumeration():
    rng = np.random.default_rng(4)
    m = 6
    rows = random_trees(rng, 3, 8, m)
    ct = ex.compile_nodes(rows, np.array([0.5, 0.25, 1.0]), m)
    X = rng.normal(size=(300, m))
    phi = ex.shap_matrix(ct, X, budget=50_000)
    # Few rows take another way than many.
    assert np.allclose(phi[:3], ex.shap_matrix(ct, X[:3]))
    trees = [(*t[:5], t[5] * 2 * w, np.array([r.cover for r in rows if r.treeID == i])) for i, (t, w) in enumerate(zip(ct.trees, ct.weights))]
    known = {
        S: sum(_expect(tree, X[0], set(S)) for tree in trees) for s in range(m + 1) for S in combinations(range(m), s)
    }
    for i in range(m):
        without = [S for S in known if i not in S]
        weights = [factorial(len(S)) * factorial(m - len(S) - 1) / factorial(m) for S in without]
        want = sum(w * (known[tuple(sorted((*S, i)))] - known[S]) for w, S in zip(weights, without))
        assert abs(phi[0, i] - want) < 1e-9


def test_large_models_are_explained():
    # As many leaves as 300 trees of depth 8 have; a table of their patterns would take gigabytes.
    rng = np.random.default_rng(5)
    ct = ex.compile_nodes(random_trees(rng, 300, 8, 17), np.full(300, 0.1), 17)
    X = rng.normal(size=(20, 17))
    margins = 2 * ex.staged_margins(ct, X).sum(axis=1)
    assert np.allclose(ct.base_value + ex.shap_matrix(ct, X).sum(axis=1), margins)


def test_additivity_and_equal_rows(spark, small_model):
    saved, df = small_model
    dup = df.unionByName(df.where("id < 3").withColumn("id", F.col("id") + 1000))
    sv = ex.shap_values(spark, saved, dup, "id").toPandas().set_index("id")
    pr = md.predict(saved.pipeline, dup).select("id", "probability").toPandas().set_index("id")
    tot = sv.base_value + sv.contributions.apply(sum)
    logit = np.log(pr.probability / (1 - pr.probability))
    assert (tot - logit.loc[tot.index]).abs().max() < 1e-6
    for i in range(3):
        assert np.allclose(sv.loc[i].contributions, sv.loc[i + 1000].contributions)


def test_top_reasons_expr_order(spark):
    # Made-up contributions with a tie in absolute value and a NULL.
    rows = [(1, [1.0, 2.0, 3.0], [0.1, -0.5, 0.5]), (2, [1.0, 2.0, 3.0], [None, 0.2, -0.2])]
    df = spark.createDataFrame(rows, "id int, v array<double>, c array<double>")
    out = df.select("id", ex.top_reasons_expr(["x", "y", "z"], F.col("v"), F.col("c"), 2).alias("t")).collect()
    got = {r.id: [e.feature for e in r.t] for r in out}
    assert got == {1: ["y", "z"], 2: ["y", "z"]}
