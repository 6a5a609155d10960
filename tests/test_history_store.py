import uuid

import pytest
from pyspark.sql import functions as F

from compare import data_root, same_rows
from riskframe.operators import history as hi
from riskframe.plans import history as hp
from riskframe.plans.history_store import apply_batch, read_features
from riskframe.session import work_dir
from riskframe.sources.buckets import BucketStore


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_batches_equal_one_rollup(spark, sf):
    folder = work_dir(spark, "test-history-store", uuid.uuid4().hex)
    tables = hp.history_tables(spark, data_root(sf))
    for batch in (0, 1, 1, 2):
        part = {r: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == batch) for r, df in tables.items()}
        known = BucketStore(spark, folder).applied
        assert apply_batch(spark, folder, batch, part, bucket_rows=200) == (batch not in known)
    same_rows(read_features(spark, folder), hi.alternate_features(tables).toPandas(), [hi.KEY])
    assert BucketStore(spark, folder).tables["ids"]["buckets"] > 1


def test_a_small_batch_rewrites_its_own_buckets_only(spark, sf0001):
    folder = work_dir(spark, "test-history-store", uuid.uuid4().hex)
    cards = hp.history_tables(spark, sf0001)["cards"]
    apply_batch(spark, folder, 1, {"cards": cards}, bucket_rows=5)
    before = BucketStore(spark, folder)
    one = cards.limit(1)
    apply_batch(spark, folder, 2, {"cards": one}, bucket_rows=5)
    after = BucketStore(spark, folder)
    old, new = before.tables["applicants"]["files"], after.tables["applicants"]["files"]
    assert len(new) > 4 and sum(old[b] != new[b] for b in new) == 1
    # What was read before the batch is still there, and unfinished work doesn't count.
    assert before.read("applicants").count() == after.read("applicants").count()
    after.merge("applicants", hi.partial_state({"cards": cards}), [hi.KEY], hi.merge_state)
    assert BucketStore(spark, folder).tables["applicants"]["files"] == new


def test_two_writers_at_once(spark):
    folder = work_dir(spark, "test-history-store", uuid.uuid4().hex)
    first, second = BucketStore(spark, folder), BucketStore(spark, folder)
    first.commit(1)
    with pytest.raises(RuntimeError, match="another writer"):
        second.commit(2)
