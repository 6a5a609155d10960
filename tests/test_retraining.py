import uuid
from datetime import date, datetime, timezone

import numpy as np

from riskframe.operators import modeling as md
from riskframe.plans import models as mm
from riskframe.plans import retraining as rt
from riskframe.session import work_dir
from riskframe.sources.artifacts import latest_version, read_run_log
from riskframe.sources.tables import borrowers, score_log


def test_latest_decision_counts(spark, sf0001):
    ids = [r[0] for r in borrowers(spark, sf0001).where("age > 0").select("applicant_id").limit(2).collect()]
    day = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in (1, 2)]
    log = [  # made-up decisions
        (1, ids[0], day[1], 0.1, 0), (3, ids[0], day[1], 0.2, 1), (4, ids[0], day[0], 0.3, 0), (3, ids[0], day[1], 0.2, 1),
        (5, ids[1], day[0], 0.4, 0), (6, ids[1], day[1], None, 1), (7, ids[1], day[1], 0.5, None), (8, -1, day[0], 0.6, 1),
    ]
    log = spark.createDataFrame(log, "log_id long, applicant_id long, scored_at timestamp, score double, outcome int")
    got = rt.observed_outcomes(log, borrowers(spark, sf0001))
    assert {(r.applicant_id, r.score, r.label) for r in got.collect()} == {(ids[0], 0.2, 1), (ids[1], 0.4, 0)}
    assert "serious_dlq_2yrs" not in got.columns


def test_later_months_test_the_saved_model(spark, sf001):
    log = work_dir(spark, "test-retraining", uuid.uuid4().hex)
    got = {r.month: r for r in rt.retrain_on_outcomes(spark, sf001, n_trees=5, log=log).collect()}
    rows = rt.observed_outcomes(score_log(spark, sf001), borrowers(spark, sf001)).toPandas()
    rows = rows[rows.scored_at >= "2026-04-01"]
    months = rows.groupby(rows.scored_at.dt.to_period("M"))
    assert {m: r.applicants for m, r in got.items()} == {date(p.year, p.month, 1): len(g) for p, g in months}
    for p, g in months:
        brier = ((g.score - g.label) ** 2).mean()
        assert np.isclose(got[date(p.year, p.month, 1)].logged_brier, brier)
    assert [(r.dataset, r.val_rows) for r in read_run_log(spark, log).collect()] == [("outcomes", len(rows))]
    folder = work_dir(spark, "models", mm.dataset_tag(sf001), "retrained_on_outcomes")
    assert mm.model_stats(md.load_model(spark, latest_version(spark, folder)))
