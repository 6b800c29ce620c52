"""Shared fixtures: one local Spark session, the data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from payscope.session import build_session

TABLES = ("transactions", "embedding_batches", "fraud_queries", "labeled_pairs", "justification_log", "incoming_transactions", "example_ratings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="payscope-tests-")
    session = build_session(
        "local[4]",
        "payscope-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, (bool, np.bool_)):
        return ("b", bool(v))
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return ("nan",)
        if float(v).is_integer() and abs(v) < 2**53:
            return ("n", int(v))
        return ("n", float(f"{float(v):.10g}"))
    if isinstance(v, (int, np.integer)):
        return ("n", int(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("l", tuple(_norm(x) for x in list(v)))
    if isinstance(v, pd.Timestamp) or hasattr(v, "timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value // 1000)
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns=None) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
    return rows_of(pdf, columns or df.columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    return rows_of(con.execute(sql).df(), columns)


def same(a, b) -> bool:
    """Equal values; numbers may differ in the last digits, as sums taken in another order do."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9)


def assert_same_rows(df, con, sql: str):
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same(g, w), f"row {i}: {g!r} != {w!r}"
