"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str) -> str:
    """Empty when the Spark result equals the DuckDB result (names and rows); else a report."""
    names, expected = duck_rows(sql, data_dir)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} duckdb {names}"
    got = multiset(spark_df.collect())
    want = multiset(expected)
    if got == want:
        return ""
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return (f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}")
