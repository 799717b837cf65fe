"""Comparing a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("order_lines", "products", "shoppers", "flat_txns")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in map(_norm, row))


def assert_same_rows(df: DataFrame, expected_names, expected_rows, ordered: bool = False):
    """Same columns (by name, in order) and the same multiset of rows.

    With ``ordered`` the row order must match too.
    """
    assert df.columns == list(expected_names), (df.columns, expected_names)
    got = [tuple(r) for r in df.collect()]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
