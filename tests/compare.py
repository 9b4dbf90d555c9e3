"""Bag-of-rows comparison between a Spark result and an SQL statement of the same result, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path).split(".")[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_rows, duck_rows, places: int = 6, limit: int = 5) -> list[str]:
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark={x} duck={y}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, sql: str, tables_dir: str, places: int = 6) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when they agree)."""
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    duck_rows = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    problems = []
    if [c.lower() for c in df.columns] != [n.lower() for n in names]:
        problems.append(f"columns {df.columns} != {names}")
    return problems + diff(spark_rows, duck_rows, places)
