"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from docmirror.schemas import TABLES


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def mismatch(spark_df, folder: str, sql: str) -> str | None:
    """None when both give the same bag of rows by column name, else a description."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if sorted(cols) != sorted(got_cols):
        return f"columns differ: spark {got_cols} duckdb {cols}"
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    a, b = Counter(got), Counter(want)
    if a == b:
        return None
    extra, missing = list((a - b).elements()), list((b - a).elements())
    return (
        f"{len(got)} rows vs {len(want)}; only in spark {len(extra)}: {extra[:3]}; "
        f"only in duckdb {len(missing)}: {missing[:3]}"
    )
