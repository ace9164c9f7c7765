"""Shared test helpers: a DuckDB reference runner and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payments", "ledger_lines", "wire_batches", "wire_store", "wire_archive"]


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.001``, ``sf0.01``,
    ``sf0.1`` or ``odd``), under the folder named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ignore=()) -> None:
    """Same column names and order, same multiset of rows; floats compared
    with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    keep = [c for c in actual.columns if c not in ignore]
    a = sorted(rows_of(actual[keep]), key=_key)
    e = sorted(rows_of(expected[keep]), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(keep, ra, re_):
            assert _close(x, y, rel), (c, ra, re_)


def _close(x, y, rel) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def spark_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def plan_text(df):
    """The physical plan of a frame, as text."""
    return df._jdf.queryExecution().executedPlan().toString()
