"""Comparing a Spark result with a DuckDB statement over the same tables."""

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, tol=1e-6):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, tol):
            return False, f"row {i}: {x} != {y}"
    return True, ""


def _close(x, y, tol):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
    return x == y


def assert_matches(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, expected)
    assert ok, msg
