"""Parameter search: a stopped search ends like an unbroken one."""

import numpy as np
import pytest

from riskframe.operators import modeling as md
from riskframe.plans import enriched as en
from riskframe.plans import models as mm


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows whose label follows the first feature, with some noise.
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    label = x[:, 0] + rng.normal(size=300) > 0
    table = [(i, i % 2, int(label[i]), *map(float, x[i])) for i in range(300)]
    return spark.createDataFrame(table, "id long, fold int, label long, a double, b double")


def test_run_log_keeps_every_run(spark, sf001, tmp_path):
    from riskframe.sources.artifacts import read_run_log

    log = str(tmp_path / "log")
    assert read_run_log(spark, log).count() == 0
    for seed in (1, 2):
        mm.train_primary_model(spark, sf001, n_trees=2, seed=seed, log=log)
        runs = read_run_log(spark, log).collect()
        assert [r.seed for r in runs] == [1, 2][:seed]
    assert runs[0].params["n_trees"] == "2" and 0 < runs[0].metrics["boosted_trees_test_auc_roc"] < 1
    assert [r.saved_at for r in runs] == sorted(r.saved_at for r in runs)


def test_scoring_follows_the_version_of_its_inputs(spark, sf001, monkeypatch):
    monkeypatch.setattr(en, "ENRICHED_PARAMS", md.BoostParams(n_trees=3, max_depth=2))
    stamps = mm._inputs_stamp
    first = en.enriched_model(spark, sf001).path
    # Other inputs make another model; with the earlier inputs back, the earlier model counts again.
    monkeypatch.setattr(mm, "_inputs_stamp", lambda *a: "other" + stamps(*a))
    second = en.enriched_model(spark, sf001).path
    assert second != first and en.enriched_model(spark, sf001).path == second
    monkeypatch.setattr(mm, "_inputs_stamp", stamps)
    assert en.enriched_model(spark, sf001).path == first
