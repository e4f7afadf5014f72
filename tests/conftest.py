"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ghgframe.session import build_session
from ghgframe.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="ghgframe-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="ghgframe-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    return v


def _key(row, keys):
    return tuple("\x00null" if row[k] is None else str(row[k]) for k in keys)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, keys: list[str] | None = None,
                     rel: float = 1e-9):
    """Compare a Spark result with a DuckDB query: same columns, same rows (as multisets)."""
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    keys = keys or cols
    got.sort(key=lambda r: _key(r, keys))
    want.sort(key=lambda r: _key(r, keys))
    for g, w in zip(got, want):
        for c in cols:
            assert close(g[c], w[c], rel=rel), (c, g, w)
