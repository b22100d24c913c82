"""Helpers that compare a Spark result with plain-SQL statement run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["recording_files", "sensor_samples", "model_scores", "search_scores"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _plain(value):
    """Python value with NaN, NA and timestamps made comparable."""
    if value is None or value is pd.NaT:
        return None
    if hasattr(value, "toArray"):
        value = list(value.toArray())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, (float, np.floating)):
        return "NaN" if math.isnan(value) else float(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, pd.Timestamp) or (hasattr(value, "isoformat") and not isinstance(value, str)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _sort_key(row, places):
    def one(x):
        if isinstance(x, float):
            return (1, f"{round(x, places):.{places}f}")
        if isinstance(x, tuple):
            return (2, str(tuple(one(v) for v in x)))
        return (0 if x is None else 3, str(x))
    return tuple(one(x) for x in row)


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df, places: int = 6) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    got = [tuple(_plain(r[c]) for c in columns) for r in df.collect()]
    return columns, sorted(got, key=lambda r: _sort_key(r, places))


def sql_rows(base_dir: str, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    cur = duck(base_dir).execute(sql)
    columns = [d[0] for d in cur.description]
    want = [tuple(_plain(v) for v in rec) for rec in cur.fetchall()]
    return columns, sorted(want, key=lambda r: _sort_key(r, places))


def assert_same_rows(got_cols, got, want_cols, want, tol: float = 1e-6) -> None:
    assert want_cols == got_cols, (want_cols, got_cols)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(close(x, y, tol) for x, y in zip(g, w))]
    assert not bad, bad[:3]


def assert_matches_sql(df, base_dir: str, sql: str, places: int = 6) -> None:
    """The Spark result and the SQL result hold the same rows (doubles to ~1e-6)."""
    got_cols, got = spark_rows(df, places)
    want_cols, want = sql_rows(base_dir, sql, places)
    assert_same_rows(got_cols, got, want_cols, want)
