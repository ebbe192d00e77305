"""Landed files: CSV parsing rules, saved API pages, raw copies and the landing inventory."""

from __future__ import annotations

import hashlib
import os

import pytest


from marquee.sources.landing import (
    parse_csv_exports,
    parse_export,
    parse_page_files,
    quarantined_exports,
    split_records,
    typed_export_rows,
)
from marquee.sinks.files import copy_objects
from marquee.sources.tables import LANDING_FILE_SCHEMA, MOVIE_COLUMNS

HEADER = ",".join(MOVIE_COLUMNS)


def _row(title_id, title, year="2019", updated="2024-05-01 10:00:00", reviews="NA"):
    values = [title_id, title, title, year, "2019-01-01", "Drama", "97", "USA", "English", "D", "W",
              "P", '"A, B"', "desc", "7.1", "1200", "NA", "", "", reviews, "3", updated]
    return ",".join(values)


def test_split_records_keeps_quoted_line_breaks_and_drops_crlf():
    text = 'h1,h2\r\n"a\r\nb",c\r\n"x ""y"", z",w\nlast,row'
    assert split_records(text) == ['h1,h2', '"a\r\nb",c', '"x ""y"", z",w', "last,row"]


def test_parse_export_rules():
    # File contents made up for the test: BOM, CRLF, a quoted field with a newline,
    # doubled quotes, NA and empty nulls, a short row and no final newline.
    body = (
        "\ufeff" + HEADER + "\r\n"
        + _row("tt1", '"Film ""One"", deo Š"') + "\r\n"
        + _row("tt2", '"two\nlines"', reviews="NaN") + "\r\n"
        + "tt3,short,row\r\n"
        + _row("tt4", "", year="NA")
    )
    rows = list(parse_export("landing/a/x.csv", body.encode("utf-8")))
    assert [r["status"] for r in rows] == ["ok", "ok", "ragged", "ok"]
    assert rows[0]["title"] == 'Film "One", deo Š'
    assert rows[1]["title"] == "two\nlines"
    assert rows[1]["reviews_from_users"] == "NaN"
    assert rows[0]["reviews_from_users"] is None
    assert rows[2]["raw"] == "tt3,short,row"
    assert rows[3]["title"] is None and rows[3]["year"] is None


def test_parse_export_rejects_non_utf8_and_skips_empty():
    cp1250 = (HEADER + "\n" + _row("tt1", "Čovek")).encode("cp1250")
    assert [r["status"] for r in parse_export("p.csv", cp1250)] == ["undecodable"]
    assert list(parse_export("p.csv", b"")) == []


def _files(spark, entries):
    return spark.createDataFrame(entries, LANDING_FILE_SCHEMA)


def test_typed_rows_and_quarantine(spark):
    import datetime as dt

    now = dt.datetime(2024, 1, 1)
    good = (HEADER + "\n" + _row("tt1", "A", reviews="NaN") + "\n" + "bad,row\n").encode()
    entries = [
        ("landing/b/movies_export_1.csv", now, bytearray(good)),
        ("landing/b/_movies_export_2.csv", now, bytearray(good)),
        ("landing/b/movies_export_3.csv", now, bytearray("Č".encode("cp1250"))),
        ("landing/b/notes.txt", now, bytearray(b"hello")),
    ]
    parsed = parse_csv_exports(_files(spark, entries))
    rows = typed_export_rows(parsed).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["source_path"] == "landing/b/movies_export_1.csv"
    assert row["year"] == 2019 and row["votes"] == 1200
    assert row["reviews_from_users"] != row["reviews_from_users"]  # NaN
    assert row["updated_at"].replace(tzinfo=None) == dt.datetime(2024, 5, 1, 10, 0)
    bad = sorted((r["source_path"], r["status"]) for r in quarantined_exports(parsed).collect())
    assert bad == [
        ("landing/b/movies_export_1.csv", "ragged"),
        ("landing/b/movies_export_3.csv", "undecodable"),
    ]


def test_landed_pages(spark):
    import datetime as dt

    now = dt.datetime(2024, 1, 1)
    # Pages made up for the test.
    page = b'[{"id": "12", "name": "A", "address": {"city": " Oslo "}}, {"id": 7, "email": null}]'
    entries = [
        ("landing/p/users_page_1.json", now, bytearray(page)),
        ("landing/p/users_page_2.json", now, bytearray(b'{"error": "rate limited"}')),
        ("landing/p/users_page_3.json", now, bytearray(b"[]")),
        ("landing/p/.users_page_4.json", now, bytearray(page)),
    ]
    files = _files(spark, entries)
    rows = parse_page_files(files).collect()
    users = [(r.source_path, r.id, r.name, r.city) for r in rows if r.accepted and r.pos is not None]
    assert sorted(users) == [("landing/p/users_page_1.json", 7, None, None), ("landing/p/users_page_1.json", 12, "A", " Oslo ")]
    assert [r.source_path for r in rows if not r.accepted] == ["landing/p/users_page_2.json"]


def test_copy_objects_writes_exact_bytes(spark, scratch):
    import datetime as dt

    now = dt.datetime(2024, 1, 1)
    entries = [
        ("landing/c/bilješke – 1.txt", now, bytearray("ćao".encode())),
        ("landing/c/_SUCCESS", now, bytearray(b"")),
        ("landing/c/.tmp.bin", now, bytearray(bytes(range(256)))),
    ]
    manifest = copy_objects(_files(spark, entries), scratch).collect()
    assert {r["status"] for r in manifest} == {"copied"}
    for path, _, content in entries:
        key = f"raw_data/{path}"
        stored = open(os.path.join(scratch, key), "rb").read()
        assert stored == bytes(content)
        row = next(r for r in manifest if r["object_key"] == key)
        assert row["n_bytes"] == len(content)
        assert row["checksum"] == hashlib.sha256(bytes(content)).hexdigest()


def test_copy_failure_is_reported_per_file(spark, scratch):
    import datetime as dt

    now = dt.datetime(2024, 1, 1)
    blocker = os.path.join(scratch, "raw_data", "landing")
    os.makedirs(os.path.dirname(blocker), exist_ok=True)
    open(blocker, "w").close()  # a file where a folder must go makes that copy fail
    entries = [("landing/x/a.txt", now, bytearray(b"a")), ("other/b.txt", now, bytearray(b"b"))]
    statuses = {r["object_key"]: r["status"] for r in copy_objects(_files(spark, entries), scratch).collect()}
    assert statuses == {"raw_data/landing/x/a.txt": "failed", "raw_data/other/b.txt": "copied"}


def _rule_failures(row: dict) -> tuple:
    """The catalog's field rules written out in plain Python, for comparison."""
    import datetime as dt
    import math
    import re

    number = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def decimal(text):
        if text is None:
            return None
        text = text.strip(" \t\n\r\f\v")
        if not number.match(text):
            return None
        value = float(text)
        return value if math.isfinite(value) else None

    def valid_date(text):
        for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{2}\.\d{2}\.\d{4}$", "%d.%m.%Y")):
            if re.match(pattern, text):
                try:
                    dt.datetime.strptime(text, fmt)
                    return True
                except ValueError:
                    return False
        return bool(re.match(r"^\d{4}$", text))

    d, v = decimal(row["duration"]), decimal(row["avg_vote"])
    try:
        year = int(row["year"]) if row["year"] is not None else None
    except ValueError:
        year = None
    return (
        row["duration"] is not None and not (d is not None and d > 0),
        row["avg_vote"] is not None and not (v is not None and 1 <= v <= 10),
        year is None,
        row["date_published"] is not None and not valid_date(row["date_published"]),
    )


def test_quarantine_report_matches_a_direct_parse(spark, sf01):
    import pyarrow.parquet as pq

    from marquee.plans.landing import landing_quarantine_report

    table = pq.read_table(os.path.join(sf01, "landing_files.parquet")).to_pylist()
    expected = {}
    for f in table:
        name = f["path"].rsplit("/", 1)[-1]
        if not f["path"].endswith(".csv") or name[0] in "_.":
            continue
        rows = list(parse_export(f["path"], f["content"]))
        statuses = [r["status"] for r in rows]
        failures = [_rule_failures(r) for r in rows if r["status"] == "ok"]
        expected[f["path"]] = (
            statuses.count("ok"), statuses.count("ragged"), "undecodable" in statuses,
            *[sum(1 for x in failures if x[i]) for i in range(4)],
        )
    got = {
        r.source_path: (r.n_rows, r.n_ragged, r.undecodable, r.n_duration_invalid, r.n_vote_invalid,
                        r.n_year_missing, r.n_date_invalid)
        for r in landing_quarantine_report(spark, sf01).collect()
    }
    assert got == expected


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_ingest_matches_a_whole_file_parse(spark, request, tables, scratch):
    """Brute force: Python's csv module over each whole file gives the same accepted rows."""
    import csv
    import io

    import pyarrow.parquet as pq

    from marquee.plans.landing import landing_csv_ingest

    tables_dir = request.getfixturevalue(tables)
    expected = []
    for f in pq.read_table(os.path.join(tables_dir, "landing_files.parquet")).to_pylist():
        name = f["path"].rsplit("/", 1)[-1]
        if not f["path"].endswith(".csv") or name[0] in "_." or not f["content"]:
            continue
        try:
            text = f["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        rows = [r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r]
        header = rows[0]
        for r in rows[1:]:
            if len(r) == len(header):
                values = {h: (None if v in ("", "NA") else v) for h, v in zip(header, r)}
                expected.append((f["path"], values["title_id"], values["title"], values["description"]))
    got = landing_csv_ingest(spark, tables_dir, scratch).select(
        "source_path", "title_id", "title", "description"
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_land_raw_files_rerun_gives_the_same_manifest(spark, sf01, scratch):
    from marquee.plans.landing import land_raw_files

    first = sorted(map(tuple, land_raw_files(spark, sf01, scratch).collect()))
    second = sorted(map(tuple, land_raw_files(spark, sf01, scratch).collect()))
    assert first == second
    assert {row[3] for row in first} == {"copied"}
    files = spark.read.parquet(os.path.join(sf01, "landing_files.parquet")).count()
    assert len(first) == files


def test_catalog_merge_matches_a_direct_merge(spark, sf01, scratch):
    """Brute force: newest version per title over the catalog and the landed rows, with the
    landed row winning a tie on updated_at."""
    import csv
    import datetime as dt
    import io

    import pyarrow.parquet as pq

    from marquee.plans.landing import catalog_merge_landed_exports

    best: dict = {}

    def offer(title_id, updated_at, source):
        rank = (updated_at, source == "landing")
        if title_id not in best or rank > best[title_id][0]:
            best[title_id] = (rank, source)

    for row in pq.read_table(os.path.join(sf01, "movies.parquet"), columns=["title_id", "updated_at"]).to_pylist():
        offer(row["title_id"], row["updated_at"].replace(tzinfo=None), "catalog")
    for f in pq.read_table(os.path.join(sf01, "landing_files.parquet")).to_pylist():
        name = f["path"].rsplit("/", 1)[-1]
        if not f["path"].endswith(".csv") or name[0] in "_." or not f["content"]:
            continue
        try:
            text = f["content"].decode("utf-8").removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = rows[0]
        for r in rows[1:]:
            if len(r) != len(header):
                continue
            values = dict(zip(header, r))
            stamp = dt.datetime.strptime(values["updated_at"], "%Y-%m-%d %H:%M:%S")
            offer(values["title_id"], stamp, "landing")
    got = {
        r.title_id: (r.updated_at.replace(tzinfo=None), r.source)
        for r in catalog_merge_landed_exports(spark, sf01, scratch).collect()
    }
    assert got == {k: (v[0][0], v[1]) for k, v in best.items()}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_one_pass_page_parse_equals_the_separate_ones(spark, request, tables):
    from marquee.sources.api_pages import (
        parse_pages,
        records_of,
        rejected_pages,
        rejections_of,
        user_records,
    )

    pages = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "user_api_pages.parquet"))
    parsed = parse_pages(pages)
    assert records_of(parsed).exceptAll(user_records(pages)).count() == 0
    assert user_records(pages).exceptAll(records_of(parsed)).count() == 0
    assert sorted(map(tuple, rejections_of(parsed).collect()), key=repr) == sorted(
        map(tuple, rejected_pages(pages).collect()), key=repr
    )
