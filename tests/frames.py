"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "sensor_vars", "station_links", "export_cells", "later_cells", "forecast_log", "gauges")


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    # Through Arrow: pandas conversion of nested lists would turn inner NULLs into 0.
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    """A comparable plain-Python value: None for null/NaN, tuples for arrays,
    naive datetimes for timestamps."""
    if v is None:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6,
            abs_: float = 1e-8) -> list[str]:
    """Differences between two results matched on ``keys`` (empty when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        return problems
    a_rows = {tuple(_norm(r[k]) for k in keys): r for r in actual.to_dict("records")}
    e_rows = {tuple(_norm(r[k]) for k in keys): r for r in expected.to_dict("records")}
    if len(a_rows) != len(actual):
        problems.append(f"duplicate keys in actual ({len(actual) - len(a_rows)})")
    if len(e_rows) != len(expected):
        problems.append(f"duplicate keys in expected ({len(expected) - len(e_rows)})")
    missing = set(e_rows) - set(a_rows)
    extra = set(a_rows) - set(e_rows)
    if missing:
        problems.append(f"{len(missing)} expected keys missing, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {sorted(extra, key=str)[:3]}")
    bad = 0
    for k in set(a_rows) & set(e_rows):
        for c in actual.columns:
            x, y = _norm(a_rows[k][c]), _norm(e_rows[k][c])
            if not _close(x, y, rel, abs_):
                bad += 1
                if bad <= 5:
                    problems.append(f"key {k} column {c}: {x!r} vs {y!r}")
    if bad > 5:
        problems.append(f"... {bad} differing cells in all")
    return problems
