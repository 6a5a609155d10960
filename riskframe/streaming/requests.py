"""Scoring requests scored as they arrive.

Each micro-batch parses the request bodies, validates the applicants and
scores the valid ones with the saved model, cleaning statistics and group
cut-offs; invalid applicants and bodies go to a quarantine table.  Copies of
a request share its id: the ids seen so far are keyed state of the stream, so a batch
looks up its own ids only, however late it is, and a restart knows them again.
Both outputs are written per micro-batch into a folder named
after the batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import modeling as md
from riskframe.operators import validation as va
from riskframe.session import materialize
from riskframe.sources import requests as rq
from riskframe.sources.tables import APPLICANT_FIELDS
from riskframe.streaming.monitor import ROCKSDB

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

OUTPUT_COLUMNS = [
    "request_id", "position", "received_at", "model_version", "score", "decision", "top_features", "contribution_unit",
]


def score_request_batch(spark: SparkSession, requests: DataFrame, model: md.SavedModel, cutoffs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored, quarantine) for a batch of deduplicated requests."""
    from riskframe.plans.scoring import score_raw_applicants

    parsed = rq.parse_score_requests(requests)
    # Both results start from the stored rows, so bodies are parsed once.
    checked = materialize(va.validate_text(parsed, ["request_id", "position", "received_at"]))
    bad = checked.where(~F.col("is_valid")).select("request_id", "position", "received_at", "errors")
    good = checked.where("is_valid").select("request_id", "position", "received_at", *APPLICANT_FIELDS)
    scored = score_raw_applicants(spark, model, good, ["request_id", "position", "received_at"], cutoffs)
    return scored.select(*OUTPUT_COLUMNS), bad


def run_request_stream(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    model: md.SavedModel,
    cutoffs: DataFrame,
    files_per_trigger: int = 1,
) -> None:
    """Consume every file now in ``source`` and stop."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    cut = cutoffs.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        scored, bad = score_request_batch(batch.sparkSession, batch, model, cut)
        scored.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    q = (
        stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("batch")
