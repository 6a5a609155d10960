"""Scoring requests: parsing, validation and copies across batches.  All bodies are made up."""

import json
from datetime import datetime
from riskframe.streaming import requests


def test_stream_continues_after_a_restart(spark, tmp_path, monkeypatch):
    def ids_only(_, batch, model, cutoffs):
        return batch.where("request_id % 2 = 0").select("request_id"), batch.where("request_id % 2 = 1").select("request_id")

    monkeypatch.setattr(requests, "score_request_batch", ids_only)
    folders = [str(tmp_path / x) for x in ("in", "out", "bad", "state")]
    cutoffs = spark.range(1)
    for rows in ([(1, 20), (2, 20), (2, 20), (3, 20)], [(2, 20), (4, 1), (5, 21), (3, 20)], [(4, 1), (1, 20), (7, 2)]):
        arrived = [(i, datetime(2026, 1, day), None, "/score", "{}") for i, day in rows]
        spark.createDataFrame(arrived, requests.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
        requests.run_request_stream(spark, *folders, None, cutoffs)
    kept = [sorted(r[0] for r in requests.read_outputs(spark, f).collect()) for f in folders[1:3]]
    assert kept == [[2, 4], [1, 3, 5, 7]]
