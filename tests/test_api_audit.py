"""What the users API sent, and which of it was loaded. All pages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marquee.plans.users import load_users_from_api, trace_loads
from marquee.sources.api_pages import field_inventory, user_records
from marquee.sources.tables import USER_API_PAGE_SCHEMA

LOADS = "id long, name string, username string, email string, city string, import_date date"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def pages(spark, *rows):
    return spark.createDataFrame([(k, f"u{k}", *row) for k, row in enumerate(rows)], USER_API_PAGE_SCHEMA)


def test_bodies_that_are_not_one_array_are_rejected(spark):
    bad = ['[{"id":1}], "b":[2]', '[{"id":2}], "a":[{"id":9}]', "[1] [2]", "[1],[2]", "[{'id':1}]", '{"a":[]}', "[1]]", "", None, '"[]"']
    good = ['[{"id":7}]', ' [{"id":"8"}]\n', "[]", "[3]"]
    found = user_records(pages(spark, *[(at(1), 200, body) for body in bad + good])).collect()
    assert sorted((r.page_id - len(bad), r.id) for r in found) == [(0, 7), (1, 8), (3, None)]


def test_every_field_is_counted_with_its_type(spark):
    found = field_inventory(
        pages(
            spark,
            (at(1), 200, '[{"a":{"b":{"c":1}},"x":[{"y":1}]}, {"a":null,"a.b":{}}, 5, {"a":{"b":2.5}}]'),
            (at(1), 200, '[{"a":{"b":{"c":true}}}, {"A":"1","k":1,"k":"last"}, {"\\ud800":0, "n":' + "9" * 900 + "}]"),
            (at(1), 200, "[]"), (at(1), 500, '[{"z":1}]'), (at(1), 200, '{"z":1}'), (None, None, None),
        )
    )
    assert sorted(map(tuple, found.collect())) == [
        ("?", "number", 1, 1), ("A", "string", 1, 1), ("a", "null", 1, 1), ("a", "object", 3, 2), ("a.b", "number", 1, 1),
        ("a.b", "object", 3, 2), ("a.b.c", "boolean", 1, 1), ("a.b.c", "number", 1, 1), ("k", "string", 1, 1),
        ("n", "number", 1, 1), ("x", "array", 1, 1),
    ]


def test_loads_are_traced_to_the_last_record_of_their_day(spark):
    body = lambda *names: "[" + ",".join(f'{{"id":1,"name":"{n}"}}' for n in names) + "]"
    fetched = pages(
        spark, (at(2, 5), 200, body("first", "tie")), (at(2, 5), 200, body("later page", "last")), (at(2, 4), 200, body("earlier")),
        (at(3, 0), 200, body("next day")), (at(9), 500, body("failed")),
    )
    load = lambda user, name, day: (user, name, None, None, None, dt.date(2024, 5, day))
    loads = [load(1, "x", 1), load(1, "last", 2), load(1, "last", 2), load(1, "Next day", 3), load(1, "next day", 20), load(2, "last", 9)]
    found = trace_loads(spark.createDataFrame(loads, LOADS), fetched).collect()
    assert sorted((r.id, r.import_date.day, -1 if r.page_id is None else r.page_id, r.status) for r in found) == [
        (1, 1, -1, "no_source"), (1, 2, 1, "same"), (1, 3, 3, "different"), (1, 20, 3, "same"), (2, 9, -1, "no_source"),
    ]


def test_requests_are_repeated_until_an_answer_is_final(spark, scratch):
    answers = {
        "late": [(None, None), (429, "wait"), (503, None), (200, '[{"id":1}]'), (200, '[{"id":99}]')],
        "gone": [(404, "[]"), (200, '[{"id":98}]')], "broken": [(200, "[{")], "silent": [(None, None)] * 2, "busy": [(500, "[]"), (599, "[]")],
    }
    rows = [(url, n, at(1), *answer) for url, found in answers.items() for n, answer in enumerate(found, start=1)]
    recorded = spark.createDataFrame(rows, "url string, attempt int, fetched_at timestamp, status int, body string")
    urls = spark.createDataFrame([(url,) for url in [*answers, "late"]], "url string")
    warehouse = os.path.join(scratch, "warehouse")
    for most, loaded in ((None, [1]), (3, [])):
        users = load_users_from_api(urls, warehouse + str(most), lambda asked: asked.join(recorded, ["url", "attempt"]), None, most, 0)
        assert [r.id for r in users.collect()] == loaded
        rejects = spark.read.parquet(f"{warehouse}{most}/api_url_rejects").collect()
        expected = {("gone", 404, "http_error"), ("broken", 200, "bad_body"), ("silent", None, "no_response"), ("busy", 599, "unavailable")}
        assert {tuple(r) for r in rejects} == expected | ({("late", 503, "unavailable")} if most else set())
        kept = spark.read.parquet(f"{warehouse}{most}/api_responses")
        assert kept.groupBy().agg(F.count("*")).first()[0] == (4 if most is None else 3) + 1 + 1 + 2 + 2
