"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("market_docs", "lmp_rows", "site_pages")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, folder: str, sql: str, tol: float = 1e-9):
    """The Spark frame and the SQL give the same bag of rows, columns matched by name."""
    names, expected = duckdb_rows(folder, sql)
    got_rows = df.collect()
    assert got_rows is not None
    spark_cols = df.columns
    assert sorted(spark_cols) == sorted(names), (spark_cols, names)
    idx = [spark_cols.index(n) for n in names]
    got = sorted((tuple(_norm(r[i]) for i in idx) for r in got_rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
