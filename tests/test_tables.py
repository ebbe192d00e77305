"""Table sinks and the jobs that update tables in place: commits, reruns and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import landing, staff, users
from marquee.sinks.tables import commit_table, current_version, read_versioned, replace_table


def test_commit_makes_a_snapshot_current_only_when_finished(spark, scratch):
    path = os.path.join(scratch, "t")
    assert read_versioned(spark, path) is None
    commit_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    first = current_version(spark, path)
    failing = spark.range(5).select(F.raise_error(F.lit("write fails midway")).cast("int").alias("x"))
    with pytest.raises(Exception):
        commit_table(failing, path)
    assert current_version(spark, path) == first
    assert sorted(r.x for r in read_versioned(spark, path).collect()) == [1, 2]


def test_commit_may_read_its_own_target(spark, scratch):
    path = os.path.join(scratch, "t")
    commit_table(spark.createDataFrame([(1,)], "x int"), path)
    current = read_versioned(spark, path)
    commit_table(current.select((F.col("x") + 1).alias("x")), path)
    assert [r.x for r in read_versioned(spark, path).collect()] == [2]


def test_replace_table_reading_its_target_keeps_rows(spark, scratch):
    path = os.path.join(scratch, "plain")
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    replace_table(spark.read.parquet(path).withColumn("x", F.col("x") * 10), path, reads_target=True)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [10, 20]


def _rows(df):
    def clean(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(clean(v) for v in r) for r in df.collect()), key=repr)


def test_api_users_merge_rerun_changes_nothing(spark, sf01, scratch):
    first = _rows(users.api_users_merge(spark, sf01, scratch, run_date="2025-07-01"))
    second = _rows(users.api_users_merge(spark, sf01, scratch, run_date="2025-07-01"))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_api_users_merge_never_deletes_ids(spark, sf01, scratch):
    merged = users.api_users_merge(spark, sf01, scratch, run_date=dt.date(2025, 7, 1))
    before = spark.read.parquet(os.path.join(sf01, "api_users.parquet")).select("id").distinct()
    assert before.join(merged, "id", "left_anti").count() == 0


def test_person_dedup_is_idempotent(spark, odd, scratch):
    once = _rows(staff.person_dedup_keep_lowest_id(spark, odd, scratch))
    twice = _rows(staff.person_dedup_keep_lowest_id(spark, odd, scratch))
    assert once == twice


def test_catalog_merge_rerun_is_idempotent_and_landing_wins_ties(spark, sf01, scratch):
    once = _rows(landing.catalog_merge_landed_exports(spark, sf01, scratch))
    twice = _rows(landing.catalog_merge_landed_exports(spark, sf01, scratch))
    assert once == twice
    landed = landing.landing_csv_ingest(spark, sf01, os.path.join(scratch, "bronze"))
    merged = landing.catalog_merge_landed_exports(spark, sf01, scratch)
    newest_landed = landed.groupBy("title_id").agg(F.max("updated_at").alias("t"))
    check = newest_landed.join(merged, "title_id")
    assert check.filter(F.col("updated_at") < F.col("t")).count() == 0


def test_user_api_load_atomic_keeps_old_table_on_failure(spark, sf01, scratch):
    loaded = users.user_api_load_atomic(spark, sf01, scratch)
    before = loaded.count()
    path = os.path.join(scratch, "api_users")
    version = current_version(spark, path)
    broken = spark.range(3).select(F.raise_error(F.lit("source fails")).cast("long").alias("id"))
    with pytest.raises(Exception):
        commit_table(broken, path)
    assert current_version(spark, path) == version
    assert read_versioned(spark, path).count() == before
