"""Helpers to compare a Spark result with an SQL answer as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory connection with every table of ``root`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
