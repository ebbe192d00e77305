"""Inputs as they come: late files, odd JSON, shuffled columns, broken or very long fields."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marquee.plans.movies import longest_movie_per_year_from_export, movie_sample_by_year
from marquee.sinks.files import store_options
from marquee.sinks.tables import commit_table, current_version, read_versioned
from marquee.sources.api_pages import is_json_array, user_records
from marquee.sources.landing import parse_export
from marquee.sources.tables import MOVIE_COLUMNS


@pytest.mark.parametrize("extra", [[], ["shelf"]])
def test_export_columns_are_found_by_name(spark, scratch, extra):
    names = [*reversed(MOVIE_COLUMNS), *extra]
    values = {"year": "1999", "title": "A, b", "director": "D", "title_id": "tt1", "duration": "90"}
    frame = spark.createDataFrame([tuple(values.get(c) for c in names)], ", ".join(f"{c} string" for c in names))
    frame.write.option("header", True).csv(f"{scratch}/in")
    result = longest_movie_per_year_from_export(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r.year, r.title, r.duration) for r in result] == [(1999, "A, b", 90)]


def test_a_missing_export_column_raises(spark, scratch):
    spark.createDataFrame([("1999",)], "year string").write.option("header", True).csv(f"{scratch}/in")
    with pytest.raises(ValueError, match="title"):
        longest_movie_per_year_from_export(spark, f"{scratch}/in", f"{scratch}/out")


def test_every_array_element_gives_a_record_and_tails_are_rejected(spark):
    bodies = ['[{"id":1},7,null,{"id":3}]', '[{"id":1}] <html>', "[]"]
    pages = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "page_id long, body string").selectExpr(
        "*", "'u' url", "timestamp'2025-01-01' fetched_at", "200 status"
    )
    assert [r.ok for r in pages.orderBy("page_id").select(is_json_array(F.col("body")).alias("ok")).collect()] == [True, False, True]
    assert sorted((r.pos, r.id) for r in user_records(pages).collect()) == [(0, 1), (1, None), (2, None), (3, 3)]


def test_long_fields_load_and_broken_records_are_set_aside():
    long = "x" * 200_000
    rows = list(parse_export("a.csv", f"title_id,title\ntt1,{long}\ntt2,a\rb\ntt3,c\n".encode()))
    assert [r["status"] for r in rows] == ["ok", "ragged", "ok"]
    assert rows[0]["title"] == long and rows[1]["raw"] == "tt2,a\rb"


def test_a_sample_does_not_depend_on_the_layout(spark, sf001, scratch):
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    samples = []
    for n in (1, 8):
        movies.repartition(n).write.parquet(f"{scratch}/{n}/movies.parquet")
        samples.append(sorted(map(str, movie_sample_by_year(spark, f"{scratch}/{n}", 0.2).collect())))
    assert samples[0] == samples[1] and samples[0]


def test_a_commit_on_a_stale_version_raises(spark, scratch):
    frame = spark.range(1)
    base = commit_table(frame, f"{scratch}/t", base=0)
    newer = commit_table(frame, f"{scratch}/t", base=base)
    with pytest.raises(RuntimeError, match="newer"):
        commit_table(frame, f"{scratch}/t", base=base)
    assert current_version(spark, f"{scratch}/t") == newer


def test_of_two_writers_with_one_base_only_one_commits(spark, scratch):
    wait = F.udf(lambda n: time.sleep(3) or n, "long")
    with ThreadPoolExecutor(1) as other:
        slow = other.submit(commit_table, spark.range(1).select(wait("id").alias("id")), f"{scratch}/t", 0)
        time.sleep(0.5)
        assert commit_table(spark.range(5), f"{scratch}/t", base=0) == 1
        with pytest.raises(RuntimeError, match="newer"):
            slow.result()
    assert current_version(spark, f"{scratch}/t") == 1 and read_versioned(spark, f"{scratch}/t").count() == 5


def test_copies_go_to_the_configured_store():
    settings = {"fs.s3a.endpoint": "http://store:9000", "fs.s3a.path.style.access": "true", "fs.s3a.access.key": "made-up"}
    options = store_options(settings)
    assert options["endpoint_override"] == "store:9000" and options["scheme"] == "http"
    assert options["force_virtual_addressing"] is False and options["access_key"] == "made-up"
