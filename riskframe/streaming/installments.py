"""Per-applicant instalment features maintained from a stream of payments.

There is no event time: every payment row counts whenever it arrives.  The
stream keeps the rollup's aggregation buffers (counts, sums, maxima) in the
state store, emits the applicants whose features changed in each
micro-batch, and merges them into the output table by applicant.  After a
restart the checkpoint restores both the state and the read offsets, so no
row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.operators.history import KEY, installment_features
from riskframe.sources.sinks import read_keyed, upsert

INSTALMENT_SCHEMA = T.StructType(
    [
        T.StructField("SK_ID_PREV", T.LongType()),
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("NUM_INSTALMENT_VERSION", T.DoubleType()),
        T.StructField("NUM_INSTALMENT_NUMBER", T.LongType()),
        T.StructField("DAYS_INSTALMENT", T.DoubleType()),
        T.StructField("DAYS_ENTRY_PAYMENT", T.DoubleType()),
        T.StructField("AMT_INSTALMENT", T.DoubleType()),
        T.StructField("AMT_PAYMENT", T.DoubleType()),
    ]
)


def run_installment_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Consume every file now in ``source``, update ``output``, then stop."""
    from riskframe.sources.tables import nan_as_null
    from riskframe.streaming.monitor import ROCKSDB

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = (
        spark.readStream.schema(INSTALMENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    )
    feats = installment_features(nan_as_null(stream))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, batch, output, [KEY])

    q = (
        feats.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_installment_features(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed(spark, output)
