"""Vector codes against plain nearest-entry search with whole numbers."""

import os

import numpy as np
import pandas as pd
import pytest

from riskframe.llm.queries import vector_codes
from riskframe.llm.vector_codes import compress_vectors, nearest_entries


def plain(vectors, parts=4, entries=256, rounds=4):
    """(codes, errors, codebooks) of {id: vector}."""
    ids = sorted(vectors)
    whole = np.floor(np.array([vectors[i] for i in ids], np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            gaps = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            index = gaps.argmin(axis=1)
            for e in set(index.tolist()) if not last else ():
                own = part[index == e]
                book[e] = own.sum(axis=0) // len(own)
        codes.append(index)
        errors = errors + gaps.min(axis=1)
        books.append(book)
    return {i: "".join(f"{c[n]:02x}" for c in codes) for n, i in enumerate(ids)}, dict(zip(ids, errors.tolist())), books


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_vectors(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    table = pd.read_parquet(f"{root}/embeddings.parquet")
    fits = [v is not None and np.isfinite(np.array(v, np.float64)).all() for v in table.embedding]
    table = table[fits].drop_duplicates("vec_id")
    codes, errors, _ = plain(dict(zip(table.vec_id, table.embedding)))
    got = vector_codes(spark, root).collect()
    assert {r.vec_id: r.code for r in got} == codes
    assert {r.vec_id: r.error for r in got} == errors
    totals = {}
    for r in got:
        totals[r.label_error] = totals.get(r.label_error, 0) + r.error
    assert all(total % label == 0 for label, total in totals.items())


def test_search_tries_every_entry_that_may_be_nearest():
    rng = np.random.default_rng(1)
    for spread in (2, 50, 3000):
        parts = rng.integers(-spread, spread, (1500, 3)).astype(float)
        entries = rng.integers(-spread, spread, (200, 3)).astype(float)
        index, distance = nearest_entries(parts, entries)
        gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (index == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(i, [i % 5 / 7, -0.3, i / 9, 0.0], "a", None) for i in range(20)] + [(3, [3 / 7, -0.3, 3 / 9, 0.0], "b", 1)]
    rows += [(None, [0.1, 0.2, 0.3, 0.4], "c", 2), (50, [1.0], "d", 3), (51, None, "e", 4), (52, [nan, 1.0, 1.0, 1.0], "f", 5)]
    rows += [(53, [None, 1.0, 1.0, 1.0], "g", 6), (54, [0.0] * 4, "h", 7), (55, [], "i", 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, part int")
    codes, books = compress_vectors(table, entries=8)
    got = codes.collect()
    assert codes.columns == ["vec_id", "part", "code", "error"]
    assert sorted(r.part for r in got if r.part) == [1, 2, 3, 7, 8]
    assert {r.vec_id for r in got if r.code is None} == {50, 55}
    assert [b.shape for b in books] == [(8, 1)] * 4
    assert len({bytes(r.code) for r in got if r.vec_id == 3}) == 1


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert compress_vectors(table)[0].count() == compress_vectors(table.limit(0))[0].count() == 0
    no_ids = spark.createDataFrame([(None, [1.0, 2.0, 3.0, 4.0])], "vec_id long, embedding array<float>")
    assert [(r.code, r.error) for r in compress_vectors(no_ids)[0].collect()] == [(None, None)]
