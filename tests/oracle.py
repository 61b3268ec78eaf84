"""Run a plain-SQL statement on DuckDB over the input tables and compare it
with a Spark result as a multiset of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

INPUT_TABLES = [
    "song_records", "listen_log", "event_csv_rows", "i94_arrivals",
    "code_lines", "airport_rows", "city_demographics", "city_temperatures",
]


def run_sql(folder: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def differences(spark_df, folder: str, sql: str, ordered: bool = False) -> str | None:
    """None when the Spark result equals the SQL result, else a description."""
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want_rows, want_cols = run_sql(folder, sql)
    want = [tuple(_norm(x) for x in r) for r in want_rows]
    if list(spark_df.columns) != want_cols:
        return f"columns {spark_df.columns} != {want_cols}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got, want):
        if a != b:
            return f"first difference: {a} != {b}"
    return None
