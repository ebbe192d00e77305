"""Sources that reach outside the tables: API pages fetched in the tasks and CSV exports."""

from __future__ import annotations

import os


from marquee.plans.movies import longest_movie_per_year_from_export
from marquee.plans.users import load_users_from_api
from marquee.sinks.files import write_csv
from marquee.sources.rest import fetch_pages, page_urls
from marquee.sources.tables import MOVIE_COLUMNS, read_movie_export, read_table


def test_pages_are_fetched_in_tasks_and_loaded(spark, scratch):
    # Page bodies made up for the test, served from local files through file:// URLs.
    bodies = {
        1: '[{"id": 1, "name": "Ana", "username": "ana", "email": "a@x.org", "address": {"city": "Novi Sad"}}]',
        2: "[]",
        3: '[{"id": "2", "name": "Bo"',
    }
    for page, body in bodies.items():
        with open(os.path.join(scratch, f"page{page}.json"), "w") as f:
            f.write(body)
    template = "file://" + scratch + "/page%d.json"
    fetched = fetch_pages(page_urls(spark, template, 4)).collect()
    assert {r.url.rsplit("/", 1)[-1]: r.status for r in fetched} == {
        "page1.json": 200, "page2.json": 200, "page3.json": 200, "page4.json": None,
    }
    users = load_users_from_api(page_urls(spark, template, 4), os.path.join(scratch, "wh"), max_attempts=2, pause=0)
    assert [(r.id, r.name, r.city, str(r.import_date)) for r in users.collect()] == [
        (1, "Ana", "Novi Sad", "2025-07-01")
    ]
    rejects = spark.read.parquet(os.path.join(scratch, "wh", "api_url_rejects")).collect()
    assert sorted((r.url[-6], r.reason) for r in rejects) == [("3", "bad_body"), ("4", "no_response")]
    responses = spark.read.parquet(os.path.join(scratch, "wh", "api_responses")).collect()
    assert sorted((r.url[-6], r.attempt) for r in responses) == [("1", 1), ("2", 1), ("3", 1), ("4", 1), ("4", 2)]


def test_flagship_reads_a_csv_export(spark, odd, scratch):
    export = os.path.join(scratch, "export")
    write_csv(read_table(spark, odd, "movies"), export)
    back = read_movie_export(spark, export)
    original = read_table(spark, odd, "movies")
    assert back.count() == original.count()
    assert back.select(*MOVIE_COLUMNS).exceptAll(original).count() == 0
    out = longest_movie_per_year_from_export(spark, export, os.path.join(scratch, "out"))
    from marquee.plans.movies import longest_movie_per_year

    expected = longest_movie_per_year(spark, odd, os.path.join(scratch, "out2"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_paged_api_data_source(spark, scratch):
    from marquee.sources.rest import register_sources

    # Page bodies made up for the test.
    for page in range(1, 6):
        with open(os.path.join(scratch, f"p{page}.json"), "w") as f:
            f.write(f'[{{"id": {page}, "name": "user {page}"}}]')
    register_sources(spark)
    pages = (
        spark.read.format("paged_json_api")
        .option("url_template", "file://" + scratch + "/p%d.json")
        .option("pages", 6)
        .option("pages_per_partition", 2)
        .load()
    )
    rows = sorted((r.page_id, r.status) for r in pages.collect())
    assert rows == [(0, 200), (1, 200), (2, 200), (3, 200), (4, 200), (5, None)]
    from marquee.sources.api_pages import user_records

    assert sorted(r.id for r in user_records(pages).collect()) == [1, 2, 3, 4, 5]


def test_jobs_fail_loudly_when_reading_or_writing_fails(spark, sf01, scratch):
    import pytest

    from marquee.plans.users import export_user_lines

    with pytest.raises(Exception):
        longest_movie_per_year_from_export(spark, os.path.join(scratch, "no_such_export"), os.path.join(scratch, "o"))
    blocker = os.path.join(scratch, "not_a_folder")
    with open(blocker, "w") as f:
        f.write("x")
    with pytest.raises(Exception):
        export_user_lines(spark, sf01, os.path.join(blocker, "lines")).collect()
