"""A stored per-applicant history feature table, kept current batch by batch.

A batch of history rows is reduced to mergeable state (sums, counts, maxima) per
applicant and merged into the buckets of the applicants it touches.  The ids of
earlier loans and bureau credits seen so far are a table of their own, spread over
its buckets by applicant and id, since only new ids may count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import history as hi
from riskframe.sources.buckets import BUCKET_ROWS, BucketStore

KEY = hi.KEY


def merge_history(store: BucketStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Merge history rows into the tables of an open store, without committing them.

    Returns the features of the rewritten buckets, which hold every applicant in ``tables``.
    """
    state = hi.partial_state(tables)
    ids = hi.distinct_ids(tables)
    if ids is not None:
        now = store.version + 1
        seen = store.merge(
            "ids",
            ids.withColumn("since", F.lit(now)),
            [KEY, "feature", "id"],
            lambda rows, by: rows.groupBy(*by).agg(F.min("since").alias("since")),
        )
        state = state.unionByName(hi.id_state(seen.where(F.col("since") == now)))
    return store.merge("applicants", state, [KEY], lambda rows, by: hi.finish_state(hi.merge_state(rows, by)))


def apply_batch(
    spark: SparkSession, folder: str, batch: int, tables: Mapping[str, DataFrame], bucket_rows: int = BUCKET_ROWS
) -> bool:
    """Merge one numbered batch of history rows into the store at ``folder``.

    ``tables`` maps rollup names (installments, cards, pos, previous,
    bureau) to that batch's rows; missing names mean no rows.  Returns False
    when the batch was applied before.
    """
    store = BucketStore(spark, folder, bucket_rows)
    if batch in store.applied:
        return False
    if tables:
        merge_history(store, tables)
    store.commit(batch)
    return True


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feature table, columns in rollup order."""
    return BucketStore(spark, folder).read("applicants").select(KEY, *hi.HISTORY_FEATURES)
