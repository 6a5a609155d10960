"""Compare a Spark DataFrame with the result of a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "borrowers",
    "loan_applications",
    "instalment_payments",
    "card_statements",
    "pos_cash_balances",
    "prior_applications",
    "bureau_records",
    "score_requests",
    "score_log",
]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def same_rows(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9, ignore=()):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(list(keys), na_position="first").reset_index(drop=True)
    expected = expected.sort_values(list(keys), na_position="first").reset_index(drop=True)
    for c in got.columns:
        if c in ignore:
            continue
        for i, (a, b) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)
