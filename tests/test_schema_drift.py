"""Inferred types of landed exports, against a plain loop over Python's own parsers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest

from marquee.plans.landing import export_schemas, landed_export_schemas
from marquee.sources.tables import MOVIE_COLUMNS, read_table

SCHEMA = "path string, modified_at timestamp, content binary"


def strict(read, text: str) -> bool:
    try:
        read(text)
        return True
    except ValueError:
        return False


def python_type(values: list[str]) -> str | None:
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"
    whole = lambda bits: lambda v: bool(re.fullmatch("[+-]?[0-9]+", v)) and -(2**bits) <= int(v) < 2**bits
    tests = {
        "int": whole(31),
        "bigint": whole(63),
        "double": lambda v: bool(re.fullmatch(number, v)),
        "date": lambda v: len(v) == 10 and strict(lambda t: dt.datetime.strptime(t, "%Y-%m-%d"), v),
        "timestamp": lambda v: len(v) == 19 and strict(lambda t: dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), v),
    }
    return next((name for name, fits in tests.items() if all(map(fits, values))), "string") if values else None


def python_schemas(files) -> list[tuple]:
    found = []
    for f in files:
        name = f.path.rsplit("/", 1)[-1]
        if not name.endswith(".csv") or name[0] in "_." or not f.content:
            continue
        try:
            text = bytes(f.content).decode("utf-8").removeprefix("﻿")
        except UnicodeDecodeError:
            continue
        header, *rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        for k, column in enumerate(header):
            values = [r[k] for r in rows if len(r) == len(header) and r[k] not in ("", "NA")]
            status = "known" if column in MOVIE_COLUMNS else "extra"
            found.append((f.path, k + 1, column, status, python_type(values), len(values)))
        found += [(f.path, None, c, "missing", None, 0) for c in MOVIE_COLUMNS if c not in header]
    return sorted(found, key=repr)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_schemas_of_all_landed_exports(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = python_schemas(read_table(spark, tables_dir, "landing_files").collect())
    assert rows_of(landed_export_schemas(spark, tables_dir)) == expected and len(expected) > 50


COLUMNS = {
    "votes": ["1", "-7", "+3", "NA"], "year": ["2147483648", "1", "", "5"], "a": ["1", "2.5", "1e3", "NaN"],
    "b": ["9223372036854775808", "1", "1", "1"], "c": ["2024-02-29", "", "", "2023-12-31"], "d": ["2023-02-29", "", "", ""],
    "e": ["2024-01-01 23:59:59", "", "", ""], "f": ["2024-01-01 24:00:00", "", "", ""], "g": [" 97 ", "1", "", ""],
    "h": ["", "NA", "", ""], "i": ["5\n", "", "", ""], "j": ["2024-01-01", "2024-01-01 00:00:00", "", ""], "k": ["٣", "", "", ""],
    "l": ["Infinity", "1d", "0x1", "1"],
}
TYPES = ["int", "bigint", "double", "double", "date", "string", "timestamp", "string", "string", None, "string", "string", "string", "string"]


def test_column_order_changes_only_the_position(spark):
    def file(path: str, names: list[str]):
        out = io.StringIO()
        csv.writer(out).writerows([names, *zip(*[COLUMNS[n] for n in names]), ["ragged"]])
        return (path, None, out.getvalue().encode())

    names = list(COLUMNS)
    empty = [("x/empty.csv", None, b""), ("x/bad.csv", None, b"votes\n\xff"), ("x/_part.csv", None, b"votes\n1")]
    files = spark.createDataFrame([file("x/1.csv", names), file("x/2.csv", names[::-1]), *empty], SCHEMA)
    found = {(r.source_path, r.column_name): r for r in export_schemas(files).collect()}
    assert [found["x/1.csv", n].data_type for n in names] == TYPES
    assert {path for path, _ in found} == {"x/1.csv", "x/2.csv"}
    for name in found:
        one, two = found["x/1.csv", name[1]], found["x/2.csv", name[1]]
        assert one[2:] == two[2:] and (one.position is None or one.position + two.position == len(names) + 1)
