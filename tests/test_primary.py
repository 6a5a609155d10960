import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import neighbours as nb
from riskframe.operators import sampling as sm
from riskframe.operators.cleaning import MODEL_FEATURES, CleaningStats
from riskframe.plans import primary as pm
from riskframe.sources.tables import borrowers


@pytest.fixture(scope="module")
def splits(spark, sf001):
    return pm.prepare_primary_splits(spark, sf001).toPandas()


def test_split_sizes_and_strata(splits):
    n = len(splits)
    test, val = sm.split_sizes(n)
    counts = splits.groupby("split").size().to_dict()
    assert counts["test"] == math.ceil(0.15 * n) == test
    assert counts["validation"] == val
    assert counts["train"] == n - test - val
    assert splits.applicant_id.is_unique
    for cls, c in splits.groupby("label").size().items():
        got = splits[splits.label == cls].groupby("split").size()
        assert abs(got["test"] - c * test / n) <= 1
        rest = c - got["test"]
        assert abs(got["validation"] - rest * val / (n - test)) <= 1


def test_split_independent_of_partitioning(spark, sf001):
    raw = borrowers(spark, sf001)
    a = pm.assign_splits(raw).toPandas().sort_values("applicant_id").reset_index(drop=True)
    b = pm.assign_splits(raw.repartition(7, "age").orderBy(F.rand(3))).toPandas()
    b = b.sort_values("applicant_id").reset_index(drop=True)
    assert a.equals(b)


def test_read_split_prunes_and_partitions(spark, sf001, splits):
    parts = [pm.read_split(spark, sf001, s).toPandas() for s in ("train", "validation", "test")]
    assert sum(len(p) for p in parts) == len(splits)
    ids = [set(p.applicant_id) for p in parts]
    assert not (ids[0] & ids[1]) and not (ids[0] & ids[2]) and not (ids[1] & ids[2])
    plan = pm.read_split(spark, sf001, "test")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "test" in plan
    with pytest.raises(ValueError):
        pm.read_split(spark, sf001, "Train")


def test_folds_balanced(spark, sf001):
    f = pm.stratified_folds(spark, sf001).toPandas()
    for _, g in f.groupby("label"):
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5


def _brute_knn(points, k=5):
    ids = np.array([p[0] for p in points])
    X = np.array([p[1] for p in points], dtype=float)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    out = {}
    for i, a in enumerate(ids):
        cand = sorted((D[i, j], ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[a] = [c[1] for c in cand]
    return out


def test_knn_matches_brute_force_with_ties(spark):
    # Made-up points with exact duplicates and equal distances.
    rng = np.random.default_rng(0)
    pts = [(i, [float(x) for x in rng.integers(0, 4, size=3)]) for i in range(60)]
    pts += [(100, [1.0, 1.0, 1.0]), (101, [1.0, 1.0, 1.0]), (102, [1000.0, 0.0, 0.0])]
    df = spark.createDataFrame(pts, "applicant_id bigint, features array<double>")
    got = nb.exact_knn(df, 5).toPandas()
    want = _brute_knn(pts)
    for a, ns in want.items():
        g = got[got.applicant_id == a].sort_values("rank")
        assert list(g.neighbour_id) == ns, a
        assert list(g["rank"]) == list(range(1, 6))


def test_minority_neighbours_exact(spark, sf001):
    nn = pm.minority_neighbours(spark, sf001).toPandas()
    train = pm.read_split(spark, sf001, "train").toPandas()
    m = train[train.label == 1].dropna(subset=MODEL_FEATURES)
    pts = [(int(r.applicant_id), [float(r[c]) for c in MODEL_FEATURES]) for _, r in m.iterrows()]
    want = _brute_knn(pts)
    for a, ns in want.items():
        assert list(nn[nn.applicant_id == a].sort_values("rank").neighbour_id) == ns


def test_oversample_balanced_and_between_parents(spark, sf001):
    out = pm.oversample_minority(spark, sf001)
    pdf = out.toPandas()
    train = pm.read_split(spark, sf001, "train").toPandas()
    neg = int((train.label == 0).sum())
    assert len(pdf) == 2 * neg
    assert int((pdf.label == 1).sum()) == neg
    orig = pdf[~pdf.synthetic]
    assert len(orig) == len(train)
    feats = {int(r.applicant_id): np.array(r.features, dtype=float) for _, r in orig.iterrows()}
    syn = pdf[pdf.synthetic]
    for _, r in syn.iterrows():
        x, y, z = feats[int(r.parent_id)], feats[int(r.neighbour_id)], np.array(r.features)
        lo, hi = np.minimum(x, y) - 1e-9, np.maximum(x, y) + 1e-9
        assert ((z >= lo) & (z <= hi)).all()
    again = pm.oversample_minority(spark, sf001).where("synthetic").toPandas()
    key = ["parent_id", "neighbour_id"]
    a = syn[key].astype("int64").sort_values(key).reset_index(drop=True)
    b = again[key].astype("int64").sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_neighbours_are_not_sent_to_every_task(spark, sf001):
    sent = broadcast_joins(pm.oversample_minority(spark, sf001))
    assert [line for line in sent if "neighbour_id" in line or "parent_id" in line] == []


def test_oversample_needs_six_minority_rows(spark):
    # Made-up rows with only five minority rows.
    rows = [(i, float(i), 0) for i in range(20)] + [(100 + i, float(i), 1) for i in range(5)]
    df = spark.createDataFrame(rows, "applicant_id bigint, x double, label bigint")
    with pytest.raises(ValueError):
        nb.smote(df, ["x"])


def test_bounded_sample(spark, sf001):
    s = pm.bounded_sample(spark, sf001, n=50).toPandas()
    assert len(s) == 50 and s.applicant_id.is_unique
    s2 = pm.bounded_sample(spark, sf001, n=50).toPandas()
    assert set(s.applicant_id) == set(s2.applicant_id)
    whole = pm.bounded_sample(spark, sf001, n=10**6).count()
    assert whole == pm.read_split(spark, sf001, "test").count()


def test_class_weights_sum(spark, sf001):
    w = pm.class_weights(spark, sf001).toPandas()
    n = w["count"].sum()
    assert abs((w["count"] * w["weight"]).sum() - n) < 1e-9


def test_knn_hot_duplicate_vector(spark):
    # Made-up points: a third of them share one feature vector.
    rng = np.random.default_rng(1)
    pts = [(i, [float(x) for x in rng.normal(size=3)]) for i in range(80)]
    pts += [(1000 + i, [0.5, 0.5, 0.5]) for i in range(40)]
    df = spark.createDataFrame(pts, "applicant_id bigint, features array<double>")
    got = nb.exact_knn(df, 5).toPandas()
    want = _brute_knn(pts)
    assert len(got) == 5 * len(pts)
    for a, ns in want.items():
        assert list(got[got.applicant_id == a].sort_values("rank").neighbour_id) == ns, a


def test_neighbours_of_copies_stay_fewer_than_the_points(spark):
    # Made-up points: one vector is shared by 40 of them, the others are all different.
    rows = [(i, i % 64, [float(i), 1.0]) for i in range(200)] + [(1000 + i, i % 8, [0.5, 0.5]) for i in range(40)]
    df = spark.createDataFrame(rows, "applicant_id bigint, _salt bigint, features array<double>")
    got = nb.nearest_copies(df, 5, "applicant_id").collect()
    assert sorted(r._salt for r in got) == list(range(8))
    assert {(tuple(r.features), tuple(i.applicant_id for i in r._ids)) for r in got} == {((0.5, 0.5), (1000, 1001, 1002, 1003, 1004))}


def broadcast_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]


def test_points_are_not_sent_to_every_task(spark, sf001):
    assert broadcast_joins(pm.minority_neighbours(spark, sf001)) == []


def test_applicants_are_split_without_sending_them_to_every_task(spark, sf001):
    raw = borrowers(spark, sf001)
    stats = CleaningStats(1.0, 1.0, 0.0)
    assert broadcast_joins(pm.build_splits(raw, stats)) == []


def test_pairs_grow_with_the_points_of_a_dense_cluster(spark):
    # Made-up points: nearly all lie in one small cluster, a few far away.
    pairs = []
    for n in (2_000, 8_000):
        rng = np.random.default_rng(3)
        x = np.concatenate([rng.normal(size=(n, 3)) * 1e-3 + 5, rng.normal(size=(20, 3)) * 1e4])
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "applicant_id bigint, features array<double>")
        packed = nb.cells(df, "applicant_id", per_cell=50)
        met = nb.visits(packed, 5).join(packed, "cell")
        pairs.append(met.agg(F.sum(F.octet_length("q_ids") / 8 * F.octet_length("ids") / 8)).first()[0])
        if n == 2_000:
            got = {r.applicant_id: r.near for r in nb.exact_knn(df, 5).groupBy("applicant_id").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour_id"))).alias("near")).collect()}
            want = _brute_knn(list(enumerate(x)))
            assert {i: [r.neighbour_id for r in near] for i, near in got.items()} == want
            spread = nb.search_cells(packed, 5, "applicant_id").orderBy("applicant_id", "rank").collect()
            assert [r.neighbour_id for r in spread] == [j for i in sorted(want) for j in want[i]]
    assert pairs[1] < 6 * pairs[0] < 6 * 2_020**2 / 3


def test_few_or_no_points(spark):
    rows = [(3, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [4.0, 6.0])]
    df = spark.createDataFrame(rows, "applicant_id bigint, features array<double>")
    got = sorted((r.applicant_id, r["rank"], r.neighbour_id, r.distance) for r in nb.exact_knn(df, 5).collect())
    assert got == [(1, 1, 3, 0.0), (1, 2, 2, 5.0), (2, 1, 1, 5.0), (2, 2, 3, 5.0), (3, 1, 1, 0.0), (3, 2, 2, 5.0)]
    assert nb.exact_knn(df.limit(1), 5).count() == nb.exact_knn(df.limit(0), 5).count() == 0
