"""Tree Shapley values, staged margins and importances for boosted models.

The trees of a saved ``GBTClassificationModel`` are read back as a Spark
table (one row per node) and compiled, on the Spark driver, into compact
numpy arrays whose size is bounded by trees x 2^depth.  Those arrays are
broadcast and evaluated per Arrow batch with ``mapInPandas``.

Shapley values are the exact path-dependent tree values (expectations over
absent features follow each node's training cover).  For a leaf of value v
whose path tests m distinct features, with z_j the product of cover ratios
on feature j's edges and o_j = 1 when the row satisfies all of them, the
leaf adds to feature i

    v (o_i - z_i) sum_{S of the other m-1} |S|! (m-|S|-1)! / m!
                  prod_{j in S} o_j prod_{j not in S} z_j .

The weights are the integrals of t^|S| (1-t)^(m-|S|-1) from 0 to 1, so the sum is the
integral of prod_{j != i} (t o_j + (1-t) z_j), a polynomial in t that a few
Gauss-Legendre nodes integrate exactly.  A row enters a leaf only through its m-bit
pattern of o's: a batch with more rows than patterns computes each pattern once, leaf
by leaf, so no table of a model's patterns is ever kept.  Values are
in log-odds: MLlib's probability is sigmoid(2 sum_t w_t tree_t(x)), so leaf
values are scaled by 2 w_t, and base value + contributions = logit(p).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.modeling import MISSING_VALUE, SavedModel, boosted_stage
from riskframe.session import ship_package, shuffled


def _stage_path(model: SavedModel) -> str:
    stages = model.pipeline.stages
    idx = len(stages) - 1
    uid = stages[-1].uid
    return f"{model.path}/pipeline/stages/{idx}_{uid}"


def node_table(spark: SparkSession, model: SavedModel) -> DataFrame:
    """One row per tree node of the saved boosted model."""
    if model.path is None:
        raise ValueError("the model must be saved before its trees are read")
    nodes = spark.read.parquet(f"{_stage_path(model)}/data")
    return nodes.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )


@dataclass
class Leaves:
    """All leaves whose paths test the same number of distinct features: a row per leaf, a column per feature."""

    feature: np.ndarray
    low: np.ndarray  # a row satisfies a path feature if low < value <= high
    high: np.ndarray
    share: np.ndarray  # product of the cover ratios on the feature's edges
    value: np.ndarray


@dataclass
class CompiledTrees:
    n_features: int
    base_value: float
    leaves: list[Leaves]
    # Plain tree arrays for staged predictions: per tree, node arrays.
    trees: list
    weights: np.ndarray


def compile_trees(spark: SparkSession, model: SavedModel) -> CompiledTrees:
    """Compile the saved model's trees into arrays for batch evaluation."""
    weights = np.array(boosted_stage(model.pipeline).treeWeights, dtype=float)
    return compile_nodes(node_table(spark, model).collect(), weights, len(model.features))


def compile_nodes(rows: list, weights: np.ndarray, n_features: int) -> CompiledTrees:
    """Compile the rows of a :func:`node_table`; the arrays take about 40 bytes per leaf and path feature."""
    by_tree: dict[int, dict[int, object]] = {}
    for r in rows:
        by_tree.setdefault(r.treeID, {})[r.id] = r
    found: dict[int, list[tuple]] = {}
    base = 0.0
    plain = []
    for t in sorted(by_tree):
        nodes = by_tree[t]
        children = {n.left for n in nodes.values() if n.left >= 0} | {n.right for n in nodes.values() if n.right >= 0}
        root = next(i for i in nodes if i not in children)
        scale = 2.0 * weights[t]
        # Plain arrays for staged prediction.
        ids = sorted(nodes)
        pos = {i: k for k, i in enumerate(ids)}
        feat = np.array([nodes[i].feature if nodes[i].left >= 0 else -1 for i in ids])
        thr = np.array([nodes[i].threshold if nodes[i].left >= 0 else 0.0 for i in ids], dtype=float)
        left = np.array([pos[nodes[i].left] if nodes[i].left >= 0 else -1 for i in ids])
        right = np.array([pos[nodes[i].right] if nodes[i].right >= 0 else -1 for i in ids])
        val = np.array([nodes[i].prediction for i in ids], dtype=float)
        plain.append((pos[root], feat, thr, left, right, val))
        root_cover = nodes[root].cover
        # Per path feature: its interval and its share of the cover.
        stack = [(root, {})]
        while stack:
            nid, path = stack.pop()
            n = nodes[nid]
            if n.left < 0:
                v = scale * n.prediction
                base += v * (n.cover / root_cover if root_cover > 0 else 0.0)
                if path:
                    found.setdefault(len(path), []).append((v, [(f, *path[f]) for f in sorted(path)]))
                continue
            lo, hi, share = path.get(n.feature, (-np.inf, np.inf, 1.0))
            for child, low, high in ((n.left, lo, min(hi, n.threshold)), (n.right, max(lo, n.threshold), hi)):
                ratio = nodes[child].cover / n.cover if n.cover > 0 else 0.0
                stack.append((child, path | {n.feature: (low, high, share * ratio)}))
    leaves = []
    for m in sorted(found):
        values, paths = zip(*found.pop(m))
        feature, low, high, share = np.moveaxis(np.array(paths, dtype=float), 2, 0)
        leaves.append(Leaves(feature.astype(np.int64), low, high, share, np.array(values)))
    return CompiledTrees(n_features=n_features, base_value=float(base), leaves=leaves, trees=plain, weights=weights)


def compiled(spark: SparkSession, model: SavedModel):
    """Compiled trees of ``model`` and their broadcast, made once per model
    object and session (a stream reuses them in every micro-batch)."""
    ship_package(spark)
    key = spark.sparkContext.applicationId
    cache = getattr(model, "_compiled", None)
    if cache is None or cache[0] != key:
        ct = compile_trees(spark, model)
        cache = (key, ct, spark.sparkContext.broadcast(ct))
        model._compiled = cache
    return cache[1], cache[2]


def path_contributions(satisfied: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Contribution of leaves of value 1 to their path features (last axis)."""
    m = satisfied.shape[-1]
    total = np.zeros(np.broadcast_shapes(satisfied.shape, share.shape))
    for x, weight in zip(*np.polynomial.legendre.leggauss((m + 1) // 2)):
        t = (x + 1) / 2
        factor = t * satisfied + (1 - t) * share
        product = factor.prod(axis=-1, keepdims=True)
        # A factor is 0 only for a feature without cover, which contributes nothing.
        total += weight / 2 * np.divide(product, factor, out=np.zeros_like(factor), where=factor > 0)
    return (satisfied - share) * total


def shap_matrix(ct: CompiledTrees, X: np.ndarray, budget: int = 4_000_000) -> np.ndarray:
    """Shapley contributions (rows x features) for a batch of feature rows.

    Leaves are processed in chunks whose work arrays stay within about ``budget`` entries.
    """
    n = X.shape[0]
    phi = np.zeros((n, ct.n_features))
    for group in ct.leaves if n else []:
        m = group.feature.shape[1]
        patterns = ((np.arange(2**m)[:, None] >> np.arange(m)) & 1).astype(float)[:, None, :] if 2**m < n else None
        step = max(1, budget // (n * m))
        for start in range(0, len(group.value), step):
            part = slice(start, start + step)
            feature, share, value = group.feature[part], group.share[part], group.value[part, None]
            pattern = np.zeros((n, len(value)), np.int64)
            for j in range(m):
                own = X[:, feature[:, j]]
                pattern |= ((own > group.low[part, j]) & (own <= group.high[part, j])).astype(np.int64) << j
            if patterns is None:
                found = value * path_contributions((pattern[:, :, None] >> np.arange(m) & 1).astype(float), share)
            else:
                table = (value * path_contributions(patterns, share)).reshape(-1, m)
                found = table.take(pattern * len(value) + np.arange(len(value)), axis=0)
            onehot = np.zeros((feature.size, ct.n_features))
            onehot[np.arange(feature.size), feature.ravel()] = 1.0
            phi += found.reshape(n, -1) @ onehot
    return phi


def staged_margins(ct: CompiledTrees, X: np.ndarray) -> np.ndarray:
    """Per-tree weighted outputs (rows x trees) in MLlib's margin units."""
    n = X.shape[0]
    out = np.zeros((n, len(ct.trees)))
    for t, (root, feat, thr, left, right, val) in enumerate(ct.trees):
        node = np.full(n, root)
        for _ in range(64):
            f = feat[node]
            leaf = f < 0
            if leaf.all():
                break
            go_left = X[np.arange(n), np.where(leaf, 0, f)] <= thr[node]
            nxt = np.where(go_left, left[node], right[node])
            node = np.where(leaf, node, nxt)
        out[:, t] = ct.weights[t] * val[node]
    return out


def _feature_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    X = pdf[features].astype("float64").to_numpy(copy=True)
    X[np.isnan(X)] = MISSING_VALUE
    return X


def explain_rows(spark: SparkSession, model: SavedModel, df: DataFrame, passthrough: list[str]) -> DataFrame:
    """Passthrough columns plus ``contributions`` (array<double> in feature
    order) and ``base_value`` for every row, computed per Arrow batch.

    The compiled trees are broadcast once; rows never leave their partition,
    so explaining adds no shuffle to a scoring plan.
    """
    ct, bc = compiled(spark, model)
    features = list(model.features)
    pass_fields = [df.schema[c] for c in passthrough]
    schema = T.StructType(
        [
            *pass_fields,
            T.StructField("contributions", T.ArrayType(T.DoubleType())),
            T.StructField("base_value", T.DoubleType()),
        ]
    )
    feat_cols = [f"__e{i}" for i in range(len(features))]

    def run(batches):
        tables = bc.value
        for pdf in batches:
            X = pdf[feat_cols].astype("float64").to_numpy(copy=True)
            X[np.isnan(X)] = MISSING_VALUE
            phi = shap_matrix(tables, X)
            out = pdf[passthrough].copy()
            out["contributions"] = list(phi)
            out["base_value"] = tables.base_value
            yield out

    sel = [F.col(f"`{c}`") for c in passthrough] + [
        F.col(f"`{c}`").cast("double").alias(feat_cols[i]) for i, c in enumerate(features)
    ]
    return df.select(*sel).mapInPandas(run, schema)


def shap_values(spark: SparkSession, model: SavedModel, df: DataFrame, key: str) -> DataFrame:
    """(key, contributions array<double> in feature order, base_value) per row."""
    return explain_rows(spark, model, df, [key])


def shap_long(spark: SparkSession, model: SavedModel, df: DataFrame, key: str) -> DataFrame:
    """One row per (key, feature): value fed to the model, contribution, base value."""
    features = list(model.features)
    sv = shap_values(spark, model, df, key)
    vals = df.select(key, F.array(*[F.col(f"`{c}`").cast("double") for c in features]).alias("_vals"))
    j = sv.join(shuffled(vals), key)
    names = F.array(*[F.lit(c) for c in features])
    z = F.arrays_zip(names.alias("feature"), F.col("_vals").alias("value"), F.col("contributions").alias("contribution"))
    return j.select(key, F.posexplode(z).alias("position", "_z"), "base_value").select(
        key,
        "position",
        F.col("_z.feature").alias("feature"),
        F.col("_z.value").alias("value"),
        F.col("_z.contribution").alias("contribution"),
        "base_value",
    )


def staged_scores(spark: SparkSession, model: SavedModel, df: DataFrame, key: str, label: str) -> DataFrame:
    """(key, label, margins array) where margins[r-1] is the margin of the
    first r trees."""
    ct, bc = compiled(spark, model)
    features = list(model.features)
    schema = T.StructType(
        [df.schema[key], df.schema[label], T.StructField("margins", T.ArrayType(T.DoubleType()))]
    )

    def run(batches):
        tables = bc.value
        for pdf in batches:
            m = np.cumsum(staged_margins(tables, _feature_matrix(pdf, features)), axis=1)
            yield pd.DataFrame({key: pdf[key], label: pdf[label], "margins": list(m)})

    return df.select(key, label, *[f"`{c}`" for c in features]).mapInPandas(run, schema)


def feature_importance(spark: SparkSession, model: SavedModel) -> DataFrame:
    """Mean and total split gain per feature, each normalised to sum 1."""
    nodes = node_table(spark, model).where(F.col("left") >= 0)
    per = nodes.groupBy("feature").agg(
        F.avg("gain").alias("_mean"), F.sum("gain").alias("_total"), F.count(F.lit(1)).alias("n_splits")
    )
    names = spark.createDataFrame(list(enumerate(model.features)), "feature int, name string")
    j = names.join(per, "feature", "left").fillna(0, ["_mean", "_total", "n_splits"])
    tot = j.agg(F.sum("_mean").alias("_sm"), F.sum("_total").alias("_st"))
    k = F.lit(0)
    j = j.withColumn("_k", k).join(tot.withColumn("_k", k), "_k")
    gain = F.when(F.col("_sm") > 0, F.col("_mean") / F.col("_sm")).otherwise(F.lit(0.0))
    total = F.when(F.col("_st") > 0, F.col("_total") / F.col("_st")).otherwise(F.lit(0.0))
    w = Window.orderBy(F.col("gain_importance").desc(), F.col("feature").asc())
    out = j.select("feature", F.col("name"), gain.alias("gain_importance"), total.alias("total_gain_importance"), F.col("n_splits").cast("bigint"))
    # One row per model feature: the window covers a handful of rows.
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select(
        F.col("name").alias("feature"), "gain_importance", "total_gain_importance", "n_splits", "rank"
    )


REASON = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("contribution", T.DoubleType()),
    ]
)


def top_reasons_expr(features: list[str], values, contributions, k: int = 5):
    """The k entries with the largest |contribution| as an array of
    (feature, value, contribution); ties keep feature order, NULLs last.
    Built from array functions, so it stays a per-row projection."""
    names = F.array(*[F.lit(c) for c in features])
    idx = F.sequence(F.lit(0), F.lit(len(features) - 1))
    items = F.transform(
        idx,
        lambda i: F.struct(
            F.when(F.element_at(contributions, i + 1).isNull(), F.lit(1)).otherwise(F.lit(0)).alias("n"),
            (-F.abs(F.element_at(contributions, i + 1))).alias("k"),
            i.alias("p"),
            F.element_at(names, i + 1).alias("feature"),
            F.element_at(values, i + 1).cast("double").alias("value"),
            F.element_at(contributions, i + 1).cast("double").alias("contribution"),
        ),
    )
    best = F.slice(F.array_sort(items), 1, k)
    return F.transform(
        best, lambda s: F.struct(s["feature"].alias("feature"), s["value"].alias("value"), s["contribution"].alias("contribution"))
    )


def top_reasons_long(long: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Top-k reasons from a long (key, position, feature, value, contribution)
    table: per key, entries by |contribution| descending, ties by position."""
    items = F.struct(
        F.when(F.col("contribution").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("n"),
        (-F.abs(F.col("contribution"))).alias("k"),
        F.col("position").alias("p"),
        F.col("feature").alias("feature"),
        F.col("value").cast("double").alias("value"),
        F.col("contribution").cast("double").alias("contribution"),
    )
    agg = long.groupBy(key).agg(F.slice(F.array_sort(F.collect_list(items)), 1, k).alias("_t"))
    return agg.select(
        key,
        F.transform(
            "_t", lambda s: F.struct(s["feature"].alias("feature"), s["value"].alias("value"), s["contribution"].alias("contribution"))
        ).alias("top_features"),
    )
