"""Compare query results as multisets of normalised rows, and run DuckDB statements."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = ("view_records", "view_requests", "hourly_views", "videos", "hourly_batches",
          "count_deltas")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (v - epoch) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(values) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in row) for row in values)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], collections.Counter]:
    return df.columns, rows_of(df.collect())


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
