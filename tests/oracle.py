"""Comparing a job's rows with the rows of its reference SQL, run by DuckDB on the same
Parquet tables. Floats are compared to 6 decimal places; NaN and null stay distinct."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "movies", "landing_files", "user_api_pages", "api_users", "employees", "person", "departments",
]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == int(value) and abs(value) < 2**53:
            return float(int(value))
        return round(value, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return value


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple(map(repr, r)))


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_result(tables_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = _sorted(got), _sorted(exp)
    if got != exp:
        diff = [(a, b) for a, b in zip(got, exp) if a != b][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")
