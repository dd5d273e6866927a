"""Helpers that compare a Spark result with the rows of a DuckDB query.

Both sides are turned into lists of plain Python values (structs as dicts, arrays as
lists, timestamps as naive UTC datetimes), sorted, and compared with a small
relative tolerance on doubles, so that sums taken in a different order still match.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row

TABLES = ("points", "field_records", "devices", "alert_queue", "alert_replies", "detect_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of ``tables_dir``, session zone UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if isinstance(value, Row):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_plain(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, f"{value:.6e}")
    if isinstance(value, (dict, list)):
        return (3, repr(_canon(value)))
    return (4, repr(value))


def _canon(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.8e}")
    if isinstance(value, dict):
        return {k: _canon(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canon(v) for v in value]
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(_close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; empty when they match."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    ls = sorted(left, key=lambda r: tuple(_sort_key(v) for v in r))
    rs = sorted(right, key=lambda r: tuple(_sort_key(v) for v in r))
    out = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"{a!r}\n  != {b!r}")
            if len(out) >= limit:
                break
    return out
