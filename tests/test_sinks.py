import uuid

from riskframe.session import bounded_broadcast, work_dir
from riskframe.sources.sinks import read_keyed, upsert


def test_upsert_replaces_inserts_and_repeats_cleanly(spark):
    path = work_dir(spark, "test-sinks", uuid.uuid4().hex)
    # Made-up keyed rows.
    upsert(spark, spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "k bigint, v double"), path, ["k"], n_buckets=4)
    upd = spark.createDataFrame([(2, 20.0), (4, 40.0)], "k bigint, v double")
    upsert(spark, upd, path, ["k"], n_buckets=4)
    once = sorted(tuple(r) for r in read_keyed(spark, path).select("k", "v").collect())
    upsert(spark, upd, path, ["k"], n_buckets=4)
    twice = sorted(tuple(r) for r in read_keyed(spark, path).select("k", "v").collect())
    assert once == twice == [(1, 1.0), (2, 20.0), (3, 3.0), (4, 40.0)]


def test_bounded_broadcast_respects_limit(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in str(small.join(bounded_broadcast(small, 10), "id")._jdf.queryExecution().logical()).lower()
    plan = str(big.join(bounded_broadcast(big, 10), "id")._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in plan
