"""Passages: what many documents share, what one repeats, very long texts, and equal hashes."""

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.repeats import drop_repeated_passages, extended_matches, maximal, pieces, without

PASSAGE = " ".join(f"common{i}" for i in range(20))


def removed(df):
    return {r.doc_id: [(s.start, s.end) for s in r.repeats] for r in df.collect()}


def test_first_holder_may_come_in_any_batch(spark):
    rows = [(i, f"own{i} {PASSAGE} end{i}") for i in reversed(range(30_000))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    kept = drop_repeated_passages(documents)
    assert {(r.n_removed, r.n) for r in kept.groupBy("n_removed").agg({"doc_id": "count"}).toDF("n_removed", "n").collect()} == {
        (0, 1),
        (20, 29_999),
    }
    assert [r.doc_id for r in kept.where("n_removed = 0").collect()] == [0]


def test_words_repeated_within_a_document_go_everywhere_or_nowhere(spark):
    rows = [(1, "tick tock " * 30), (2, f"a {'tick tock ' * 40} b {'tick tock ' * 10} c"), (3, "tick tock " * 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert removed(drop_repeated_passages(documents)) == {1: [], 2: [(1, 81), (82, 102)], 3: []}


def test_text_of_many_blocks(spark):
    # Over ten megabytes, so the text is cut; the passage lies across the cut after the first four.
    before = [f"w{i}" for i in range(520_000)]
    cut = len(" ".join(before).encode()[: 4 << 20].split())
    words = [*before[: cut - 10], *PASSAGE.split(), *before[cut - 10 :], *(f"v{i}" for i in range(800_000))]
    rows = [(1, PASSAGE), (2, " ".join(words)), (3, " ".join(words[700_000:700_050]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_repeated_passages(documents)
    assert removed(kept) == {1: [], 2: [(cut - 10, cut + 10)], 3: [(0, 50)]}
    assert kept.where("doc_id = 2").head().n_words == len(words)


def test_odd_rows(spark):
    rows = [(None, PASSAGE), (5, None), (5, PASSAGE), (5, f"x y {PASSAGE}"), (7, PASSAGE), (7, f"z {PASSAGE}"), (7, PASSAGE), (8, "")]
    documents = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as meet", "2 as _doc", "3 as n_words")
    kept = drop_repeated_passages(documents)
    assert kept.schema["doc_id"].dataType.simpleString() == "int"
    got = sorted((r.doc_id or 0, r.text, r.n_words, r.n_removed) for r in kept.collect())
    assert got == sorted(
        [(0, PASSAGE, 20, 0), (5, "", 0, 0), (5, PASSAGE, 20, 0), (5, f"x y {PASSAGE}", 22, 0)]
        + [(7, "", 20, 20), (7, "z", 21, 20), (7, "", 20, 20), (8, "", 0, 0)]
    )
    assert drop_repeated_passages(documents.limit(0)).collect() == []


def test_needs_more_words_than_an_anchor(spark):
    with pytest.raises(ValueError):
        drop_repeated_passages(spark.createDataFrame([(1, "a")], "doc_id long, text string"), length=4)


def test_meeting_is_no_match():
    # Three documents under one key, as if their anchors had equal hashes; only two share words.
    one, other = (" ".join(f"{c}{i}" for i in range(14)).encode() for c in "ab")
    place = (100).to_bytes(4, "little")
    rows = [(9, 1, 0, 2, place, one), (9, 2, 0, 2, place, other), (9, 3, 0, 2, place, b"x " + one.split(b" ", 1)[1])]
    names = ["meet", "doc", "mark", "runs", "places", "words"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    batches = [pa.RecordBatch.from_arrays([pa.array([r[i]], types[i]) for i in range(6)], names) for r in rows]
    found = [r for b in extended_matches(iter(batches), 13) for r in b.to_pylist()]
    assert [r["_doc"] for r in found] == [3]
    assert list(memoryview(found[0]["matches"]).cast("i")) == [0, 101, 114]


def test_pieces_hold_each_run_once():
    texts = ["", "one two", " ".join(f"w{i}" for i in range(1_500_000))]
    runs = []
    for group in pieces(texts, 13):
        runs += [(number, first + i) for number, first, piece in group for i in range(len(piece.split()) - 12)]
    assert runs == [(2, i) for i in range(1_500_000 - 12)]


def test_spans_join_and_leave_the_rest():
    spans = maximal(np.array([[5, 18], [0, 13], [18, 31], [40, 53]]))
    assert spans == [(0, 31), (40, 53)]
    text = " ".join(str(i) for i in range(60)).encode()
    assert without(text, spans) == (" ".join(str(i) for i in [*range(31, 40), *range(53, 60)]).encode(), 60)
