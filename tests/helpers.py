"""Comparison of a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_bars", "ticks", "securities", "industries", "universe_members", "fundamentals",
          "index_levels", "strategy_specs", "nav_exports"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under ``TEST_DATA_DIR`` (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for v in r:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if v is pd.NaT:
                v = None
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "date") and not hasattr(b, "date"):
        return False
    if type(a).__name__ == "datetime" and type(b).__name__ == "date":
        return a.date() == b
    if type(b).__name__ == "datetime" and type(a).__name__ == "date":
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-6, columns=None) -> int:
    """Assert a Spark DataFrame and a DuckDB query return the same multiset of rows."""
    expected = duckdb_frame(sql, folder)
    cols = columns or list(spark_df.columns)
    assert list(expected.columns)[:len(cols)] == cols, (list(expected.columns), cols)
    got = sorted(spark_rows(spark_df.select(*cols)), key=_key)
    exp = sorted(pandas_rows(expected[cols]), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        for j, (a, b) in enumerate(zip(g, e)):
            if not _close(a, b, tol):
                raise AssertionError(f"row {i} col {cols[j]}: spark={g} duckdb={e}")
    return len(got)
