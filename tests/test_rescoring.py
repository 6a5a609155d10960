import uuid

from pyspark.sql import functions as F

from compare import same_rows
from riskframe.operators import history as hi
from riskframe.operators import modeling as md
from riskframe.plans import enriched as en
from riskframe.plans import history as hp
from riskframe.plans.rescoring import apply_and_rescore, last_changes, stored_scores
from riskframe.session import work_dir
from riskframe.sources.tables import read_table


def test_only_touched_applications_are_scored_again(spark, sf0001, monkeypatch):
    monkeypatch.setattr(en, "ENRICHED_PARAMS", md.BoostParams(n_trees=3, max_depth=3, learning_rate=0.5))
    folder = work_dir(spark, "test-rescoring", uuid.uuid4().hex)
    model = en.enriched_model(spark, sf0001)
    applications, tables = read_table(spark, sf0001, "loan_applications"), hp.history_tables(spark, sf0001)
    late = F.col("MONTHS_BALANCE") == -1
    month = {"cards": tables["cards"].where(late)}
    assert apply_and_rescore(spark, folder, 1, tables | {"cards": tables["cards"].where(~late)}, applications, model)
    before = stored_scores(spark, folder).toPandas().set_index(hi.KEY)
    assert apply_and_rescore(spark, folder, 2, month, applications, model)
    assert not apply_and_rescore(spark, folder, 2, month, applications, model)

    want = en.score_enriched_batch(spark, sf0001).select(hi.KEY, "score", "decision").toPandas()
    same_rows(stored_scores(spark, folder), want, [hi.KEY], abs_tol=1e-6)
    changes = last_changes(spark, folder).toPandas().set_index(hi.KEY)
    counts = month["cards"].toPandas().groupby(hi.KEY).size()
    assert changes.new_rows.to_dict() == counts[counts.index.isin(before.index)].to_dict()
    assert (changes.score_before == before.score.loc[changes.index]).all()
    assert (changes.changed == (changes.decision_before != changes.decision_after)).all()
