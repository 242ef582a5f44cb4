"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, key=None, rel=1e-9, abs_tol=1e-9, ordered=False):
    names, expected = duckdb_rows(data_dir, sql)
    assert list(names) == list(spark_df.columns), (names, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        idx = [names.index(k) for k in key] if key else list(range(len(names)))

        def sort_key(row):
            return tuple((v is None, str(type(v)), v if v is not None else 0) for v in (row[i] for i in idx))

        got.sort(key=sort_key)
        expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        for name, a, b in zip(names, g, e):
            assert _close(a, b, rel, abs_tol), f"{name}: spark={a!r} duckdb={b!r} row={g} expected={e}"
