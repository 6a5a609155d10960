"""Daily approval-rate monitor over the decision log, as a stream.

Rows carry their scoring time (``scored_at``), arrive out of order, and
re-delivered copies of a row may arrive long before or after the original.
The stream drops copies by ``log_id``, counts scored and approved rows per
model, age band and UTC day window, and merges the changed windows into an
output table after every micro-batch.

By default nothing is dropped for lateness: the dedup keeps every seen
``log_id`` in the state store (RocksDB-backed, so it spills to local disk of
the executors and is checkpointed), and a day window keeps counting however
late its rows come.  Passing ``lateness`` switches to watermark semantics:
state older than the watermark is evicted and rows behind it are dropped,
which bounds state at the price of losing rows that arrive later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import APPROVE_CUTOFF, age_group
from riskframe.sources.sinks import read_keyed, upsert

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("outcome", T.LongType()),
    ]
)

KEYS = ["model_version", "age_group", "day"]


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_approvals(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """The streaming aggregation: one row per model, band and day window."""
    if lateness:
        once = log.withWatermark("scored_at", lateness).dropDuplicates(["log_id", "scored_at"])
    else:
        once = log.dropDuplicates(["log_id"])
    rows = once.where(F.col("score").isNotNull()).withColumn("age_group", age_group(F.col("age")))
    return rows.groupBy("model_version", "age_group", F.window("scored_at", "1 day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("score") <= APPROVE_CUTOFF).alias("approved"),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "model_version",
        "age_group",
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
        F.col("scored").cast("bigint").alias("scored"),
        F.col("approved").cast("bigint").alias("approved"),
        (F.col("approved") / F.col("scored")).alias("approval_rate"),
    )


def run_approval_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str | None = None,
    files_per_trigger: int = 1,
) -> None:
    """Process every file now in ``source`` and stop; progress is kept in
    ``checkpoint`` so a later run continues where this one ended."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = (
        spark.readStream.schema(SCORE_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    agg = daily_approvals(stream, lateness)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, _finish(batch), output, KEYS)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed(spark, output).select(*KEYS, "scored", "approved", "approval_rate")


def batch_daily_approvals(log: DataFrame) -> DataFrame:
    """The same figures computed in one batch over a whole table."""
    rows = log.dropDuplicates(["log_id"]).where(F.col("score").isNotNull()).withColumn("age_group", age_group(F.col("age")))
    agg = rows.groupBy("model_version", "age_group", F.window("scored_at", "1 day")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("score") <= APPROVE_CUTOFF).alias("approved")
    )
    return _finish(agg)
