"""Jobs whose output is an estimate, a sample or a report, checked against exact versions."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.functions import clean_duration
from marquee.plans import landing, movies, users


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_distinct_directors_estimate_is_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = {
        r["year"]: (r["n"], r["d"])
        for r in spark.read.parquet(f"{tables_dir}/movies.parquet")
        .groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("director").alias("d"))
        .collect()
    }
    for r in movies.approx_distinct_directors_per_year(spark, tables_dir).collect():
        n, d = exact[r["year"]]
        assert r["n_rows"] == n
        assert abs(r["n_directors"] - d) <= 0.05 * d


def test_distinct_users_estimate_is_within_five_percent(spark, sf01):
    exact = {r["import_date"]: (r["n_rows"], r["n_users"]) for r in users.imports_per_day(spark, sf01).collect()}
    for r in users.approx_distinct_users_per_day(spark, sf01).collect():
        n, d = exact[r["import_date"]]
        assert r["n_rows"] == n and abs(r["n_users_est"] - d) <= 0.05 * d


def test_duration_quantiles_meet_the_rank_target(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/movies.parquet").select(
        "year", clean_duration("duration").alias("d")
    ).filter(F.col("d").isNotNull()).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["year"], []).append(r["d"])
    for r in movies.approx_duration_quantiles_per_year(spark, sf01).collect():
        values = sorted(groups[r["year"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_near_one_percent(spark, sf01):
    first = movies.movie_sample_by_year(spark, sf01)
    second = movies.movie_sample_by_year(spark, sf01)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
    table = spark.read.parquet(f"{sf01}/movies.parquet").select("title_id", "year", "updated_at")
    assert first.exceptAll(table).count() == 0
    counts = {r["year"]: r["n"] for r in table.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r["year"]: r["n"] for r in first.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    for year, n in counts.items():
        assert abs(kept.get(year, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_landed_pages_match_a_json_parse(spark, request, tables, scratch):
    tables_dir = request.getfixturevalue(tables)
    expected, rejected = [], []
    for f in pq.read_table(os.path.join(tables_dir, "landing_files.parquet")).to_pylist():
        name = f["path"].rsplit("/", 1)[-1]
        if not f["path"].endswith(".json") or name[0] in "_.":
            continue
        try:
            body = json.loads(f["content"].decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            body = None
        if not isinstance(body, list):
            rejected.append(f["path"])
            continue
        for u in body:
            address = u.get("address") or {}
            expected.append((f["path"], int(u["id"]) if u.get("id") is not None else None,
                             u.get("name"), u.get("username"), u.get("email"), address.get("city")))
    got = landing.landing_json_pages_ingest(spark, tables_dir, scratch)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    quarantined = spark.read.parquet(os.path.join(scratch, "landed_pages_quarantine"))
    assert sorted(r["source_path"] for r in quarantined.collect()) == sorted(rejected)
