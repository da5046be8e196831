"""Shared fixtures: one local Spark session, table folders, DuckDB comparison."""

from __future__ import annotations

import math
import os

import pytest

from tickflow.session import local_session

TABLES = ("market_polls", "tick_messages", "tick_store", "tick_store_month", "dashboard_requests", "chart_sessions")


def data_dir(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    s = local_session("tickflow-tests", cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_dir("sf0.01")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, root: str, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Compare a Spark result with DuckDB SQL: same columns, keys and values."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(root, sql)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert sorted(scols) == sorted(dcols), (scols, dcols)
    order = [dcols.index(c) for c in scols]
    drows = [tuple(r[i] for i in order) for r in drows]
    kidx = [scols.index(k) for k in key]

    def keyof(r):
        return tuple((x is None, x) for x in (r[i] for i in kidx))

    smap = {}
    for r in srows:
        assert keyof(r) not in smap, f"duplicate key {keyof(r)}"
        smap[keyof(r)] = r
    dmap = {keyof(r): r for r in drows}
    assert len(dmap) == len(drows), "expected-result SQL repeats a key"
    missing = set(dmap) - set(smap)
    extra = set(smap) - set(dmap)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3], len(missing), len(extra))
    bad = [(smap[k], dmap[k]) for k in dmap if not _close(smap[k], dmap[k], rel)]
    assert not bad, (len(bad), bad[:3], scols)
    return len(srows)
