"""Model fitting, scoring and evaluation helpers on Spark MLlib.

Models are ``PipelineModel``s of three stages: a SQL projection that casts
the named features to double (a missing value is fed as 0.0), a
``VectorAssembler`` and the classifier.  Because the projection is part of
the pipeline, batch scoring, streaming scoring and counterfactual re-scoring
share one transform, and a saved model carries its own feature list.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import materialize
from riskframe.sources.artifacts import path_exists, read_text, require_path, write_text

MISSING_VALUE = 0.0


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings (names follow the usual gradient-boosting terms)."""

    n_trees: int = 500
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: int = 5
    scale_pos_weight: float = 1.0
    seed: int = 42
    max_bins: int = 64

    def with_(self, **kw) -> "BoostParams":
        return replace(self, **{k: v for k, v in kw.items() if v is not None})


def _fill_stage(features: list[str]) -> SQLTransformer:
    cols = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_VALUE}D) AS `__x{i}`" for i, c in enumerate(features)
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"__x{i}" for i in range(len(features))], outputCol="__features")


def with_positive_weight(df: DataFrame, label: str, weight: float, out: str = "__w") -> DataFrame:
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))


# Tree and L-BFGS iterations run one Spark job per level or step, so a partition must hold
# enough rows to be worth a task: small inputs are packed into few, and above
# ``FULL_WIDTH`` partitions the partitions grow first, up to ``MAX_ROWS_PER_PARTITION``.
ROWS_PER_PARTITION = 50_000
FULL_WIDTH = 24
MAX_ROWS_PER_PARTITION = 500_000


def training_partitions(rows: int) -> int:
    """Partitions of a training set of this many rows."""
    fine, coarse = (max(1, -(-rows // n)) for n in (ROWS_PER_PARTITION, MAX_ROWS_PER_PARTITION))
    return max(min(fine, FULL_WIDTH), coarse)


def _training_frame(data: DataFrame, features: list[str]) -> DataFrame:
    """The training vectors, stored for all iterations.

    Partitions and the order inside them follow from the rows alone, so row
    sampling, and with it the model, is the same for any input layout and
    cluster size.  The vectors are stored rather than cached: every job of a fit would
    otherwise carry the whole preparation of the rows with it through Spark's driver.
    """
    cols = [*[f"__x{i}" for i in range(len(features))], "__label", "__w"]
    rows = _fill_stage(features).transform(data).select(*cols)
    rows = rows.repartition(training_partitions(data.count()), F.xxhash64(*cols)).sortWithinPartitions(*cols)
    return materialize(_assembler(features).transform(rows).select("__features", "__label", "__w"))


def _as_pipeline(features: list[str], fitted) -> PipelineModel:
    return PipelineModel(stages=[_fill_stage(features), _assembler(features), fitted])


def fit_boosted(train: DataFrame, features: list[str], params: BoostParams, label: str = "label") -> PipelineModel:
    """Logistic-loss gradient-boosted trees on ``features``.

    Row sampling maps to ``subsamplingRate``; column sampling to a per-node
    feature fraction; the minimum child weight to a minimum row count per
    node; the positive-class weight to a per-row weight column.
    """
    data = with_positive_weight(train, label, params.scale_pos_weight).withColumn(
        "__label", F.col(label).cast("double")
    )
    strategy = "all" if params.colsample_bytree >= 1.0 else str(float(params.colsample_bytree))
    gbt = GBTClassifier(
        featuresCol="__features",
        labelCol="__label",
        weightCol="__w",
        maxIter=int(params.n_trees),
        maxDepth=int(params.max_depth),
        stepSize=float(params.learning_rate),
        subsamplingRate=float(params.subsample),
        featureSubsetStrategy=strategy,
        minInstancesPerNode=int(params.min_child_weight),
        maxBins=int(params.max_bins),
        seed=int(params.seed),
    )
    return _as_pipeline(features, gbt.fit(_training_frame(data, features)))


def fit_logistic(
    train: DataFrame, features: list[str], label: str = "label", max_iter: int = 1000, tol: float = 1e-12
) -> PipelineModel:
    """Class-balanced logistic regression with an L2 penalty of 1/2 ||beta||^2
    on the summed weighted log-loss (intercept unpenalised, no scaling).

    MLlib minimises the weighted mean loss plus regParam/2 ||beta||^2, so
    regParam = 1 / sum(weights) gives the same optimum.
    """
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.lit(0.0)
    for cls, c in counts.items():
        w = F.when(F.col(label) == cls, F.lit(n / (2.0 * c))).otherwise(w)
    data = train.withColumn("__w", w).withColumn("__label", F.col(label).cast("double"))
    total_weight = float(sum(n / (2.0 * c) * c for c in counts.values()))
    lr = LogisticRegression(
        featuresCol="__features",
        labelCol="__label",
        weightCol="__w",
        regParam=1.0 / total_weight,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
    )
    return _as_pipeline(features, lr.fit(_training_frame(data, features)))


def fit_together(fits: dict[str, Callable[[], PipelineModel]]) -> dict[str, PipelineModel]:
    """The models of independent fits, which run at the same time.

    A fit is a long row of short Spark jobs; the jobs of one fill the gaps of another.
    """
    with ThreadPoolExecutor(max(1, len(fits))) as pool:
        running = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: fit.result() for name, fit in running.items()}


def logistic_coefficients(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    rows.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the model's class-1 probability; the input columns are kept."""
    cols = df.columns
    scored = model.transform(df)
    return scored.select(*[F.col(f"`{c}`") for c in cols], vector_to_array(F.col("probability"))[1].alias(out))


def boosted_stage(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


@dataclass
class SavedModel:
    """A fitted pipeline with the metadata scoring needs."""

    pipeline: PipelineModel
    features: list[str]
    version: str
    kind: str
    cleaning: dict | None = None
    params: dict = field(default_factory=dict)
    extra: dict = field(default_factory=dict)
    path: str | None = None

    def metadata(self) -> dict:
        return {
            "features": self.features,
            "version": self.version,
            "kind": self.kind,
            "cleaning": self.cleaning,
            "params": self.params,
            "extra": self.extra,
        }


def save_model(spark: SparkSession, model: SavedModel, path: str) -> SavedModel:
    """Write the pipeline and a JSON metadata file under ``path``."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    write_text(spark, f"{path}/metadata.json", json.dumps(model.metadata(), sort_keys=True))
    model.path = path
    return model


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a saved model; a missing location raises ``FileNotFoundError``."""
    require_path(spark, f"{path}/metadata.json")
    meta = json.loads(read_text(spark, f"{path}/metadata.json"))
    pipe = PipelineModel.load(f"{path}/pipeline")
    return SavedModel(
        pipeline=pipe,
        features=meta["features"],
        version=meta["version"],
        kind=meta["kind"],
        cleaning=meta.get("cleaning"),
        params=meta.get("params", {}),
        extra=meta.get("extra", {}),
        path=path,
    )


def model_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/metadata.json")


def boost_params_dict(p: BoostParams) -> dict:
    return asdict(p)
