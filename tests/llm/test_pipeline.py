"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import hashlib
import random

import pytest

import corpus_pipeline

PASSAGE = "which of these twelve words belongs to a question of the test"


def words(seed, n=40):
    return " ".join(random.Random(seed).choices([f"{a}{b}" for a in ("ka", "lo", "mi", "ru") for b in ("ben", "dor", "fin", "gul")], k=n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    labels = [(i, int(i % 4 == 0)) for i in range(1000, 1200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, root, stage, rows):
    table = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    out = stage(spark, table, root)
    assert out.columns == table.columns
    found = [tuple(r) for r in out.collect()]
    assert all(n == len(t) for _, t, n in found)
    return sorted(((i, t) for i, t, _ in found), key=str)


def test_toxic_documents_go_row_by_row(spark, root):
    # The insult is a word made up for the test.
    labelled = [(i, words(i) + (" you zworgle" if i % 4 == 0 else "")) for i in range(1000, 1200)]
    clean = [(None, words(1)), (None, words(2)), (5, words(3)), (5, words(4)), (6, words(5)), (6, words(5))]
    toxic = [(None, words(6) + " you zworgle"), (5, words(7) + " you zworgle")]
    want = clean + [x for x in labelled if "zworgle" not in x[1]]
    assert kept(spark, root, corpus_pipeline.drop_toxic, labelled + clean + toxic) == sorted(want, key=str)


def test_one_of_each_group_of_near_duplicates_stays(spark, root):
    single = [(None, words(1)), (None, words(2)), (5, words(3)), (5, words(4))]
    groups = [(6, words(5)), (6, words(5)), (None, words(6)), (None, words(6)), (None, words(7)), (9, words(7)), (-8, words(7))]
    want = single + [(6, words(5)), (None, words(6)), (-8, words(7))]
    assert kept(spark, root, corpus_pipeline.drop_near_duplicates, single + groups) == sorted(want, key=str)


def test_lines_go_whatever_the_id(spark, root):
    line = "A line that is repeated in many documents."
    rows = [(None, f"{line}\n{words(1)}"), (None, f"{words(2)}\n{line}"), (5, f"{line}\n{words(3)}"), (5, line), (6, "short\nshort")]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    out = corpus_pipeline.drop_lines(spark, table, root).collect()
    assert len(out) == 5 and sum(r.text.count(line) for r in out) == 1
    assert all(r.n_chars == len(r.text) for r in out)
    assert sorted(r.text.replace(line, "").strip("\n") for r in out) == sorted(t.replace(line, "").strip("\n") for _, t in rows)


def test_every_row_finds_its_sequence(spark, root):
    rows = [(None, words(1)), (None, words(2)), (5, words(3)), (5, words(4)), (6, None)]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_chars long")
    packed = corpus_pipeline.pack_sequences(spark, table, root).collect()
    found = sorted(((r.doc_id, r.text_sha256) for r in packed), key=str)
    assert found == sorted(((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=str)


def test_all_stages_in_a_row(spark, root, tmp_path):
    folder = str(tmp_path / "all")
    line = "This notice stands in very many documents."
    labelled = [(i, words(i) + (" you zworgle" if i % 4 == 0 else "")) for i in range(1000, 1200)]
    rows = [*labelled, *((i, f"{line}\n{words(i)}") for i in range(5)), (7, words(1)), (8, f"{words(8)} {PASSAGE}"), (9, None)]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {i for i, t in labelled if "zworgle" not in t} | {0, 1, 2, 3, 4, 9}


def test_documents_with_benchmark_passages_go_row_by_row(spark, root):
    clean = [(None, words(1)), (None, words(2)), (5, words(3)), (6, words(4)), (6, words(4))]
    leaks = [(None, f"{words(5)} {PASSAGE}"), (5, f"{PASSAGE} {words(6)}")]
    assert kept(spark, root, corpus_pipeline.drop_contaminated, clean + leaks) == sorted(clean, key=str)
