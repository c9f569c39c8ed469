"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def spark_bag(df, columns=None):
    columns = columns or df.columns
    return bag([r.asDict(recursive=False) for r in df.collect()], columns)


def duck_bag(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return bag(rows, columns)


def duck_views(con, root, names):
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
