"""The growing profile of landed exports and the layout for filters, against exact figures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans.catalog import catalog_filter_layout, in_filter_blocks
from marquee.plans.export_profiles import QUANTILE_COLUMNS, profile_new_exports, stored_profile
from marquee.plans.landing import landing_csv_ingest
from marquee.sources.tables import read_table


def assert_close_to_exact(spark, profile, rows):
    found = {r.column_name: r for r in profile.collect()}
    for name in rows.columns:
        values = sorted(v for v in (r[0] for r in rows.select(name).collect()) if v is not None and v == v)
        got = found.pop(name)
        assert (got.n_rows, got.n_missing) == (rows.count(), rows.count() - len(values)), name
        assert abs(got.n_distinct - len(set(values))) <= 0.05 * len(set(values)), name
        for q, value in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
            if name not in QUANTILE_COLUMNS or not values:
                assert value is None
                continue
            first, last = values.index(value), len(values) - values[::-1].index(value)
            assert first - 0.02 * len(values) <= q * len(values) <= last + 0.02 * len(values), (name, q)
    assert not found


def test_profiles_of_files_one_by_one_equal_one_of_all(spark, sf01, scratch):
    files = read_table(spark, sf01, "landing_files")
    rows = landing_csv_ingest(spark, sf01, os.path.join(scratch, "warehouse")).drop("source_path").cache()
    paths = [r.path for r in files.select("path").orderBy(F.col("modified_at").desc()).collect()]
    store = os.path.join(scratch, "profiles")
    assert sum(profile_new_exports(files.filter(F.col("path") == path), store) for path in paths) > 1
    before = stored_profile(spark, store).orderBy("column_name").collect()
    assert_close_to_exact(spark, stored_profile(spark, store), rows)
    # Nothing is read or written again, and a file without rows isn't either.
    written = sorted(os.listdir(store))
    assert profile_new_exports(files, store) == 0 and sorted(os.listdir(store)) == written
    assert stored_profile(spark, store).orderBy("column_name").collect() == before
    at_once = os.path.join(scratch, "at once")
    profile_new_exports(files, at_once)
    assert_close_to_exact(spark, stored_profile(spark, at_once), rows)


@pytest.mark.parametrize("column", ["year", "vote", "votes"])
def test_filters_skip_most_blocks(spark, column):
    # One year holds a third of the rows, votes are few or missing.
    rows = spark.range(24_000).select(
        F.col("id").cast("string").alias("title_id"),
        F.when(F.col("id") % 3 == 0, 2019).otherwise(1950 + F.col("id") % 71).alias("year"),
        F.when(F.col("id") % 11 > 0, F.xxhash64("id") % 90 / 10).alias("vote"),
        F.abs(F.hash("id") % 100_000).cast("bigint").alias("votes"),
    )
    blocks = in_filter_blocks(rows, ["year", "vote", "votes"], "title_id").cache()
    assert blocks.count() == 24_000 and 100 <= blocks.select("block").distinct().count() <= 1000
    ranges = blocks.groupBy("block").agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("n"))
    hits = blocks.groupBy(F.col(column).alias("v")).count().filter("v IS NOT NULL").join(ranges, F.expr("v BETWEEN low AND high"))
    inside = blocks.groupBy("block", F.col(column).alias("v")).agg(F.count("*").alias("same"))
    others = hits.join(inside, ["block", "v"], "left").groupBy("v").agg(F.sum(F.col("n") - F.coalesce("same", F.lit(0))).alias("other"))
    assert others.agg(F.max("other")).first()[0] <= 12_000


def test_the_stored_catalog_can_be_filtered(spark, sf001, scratch):
    titles = catalog_filter_layout(spark, sf001, scratch)
    assert titles.count() == read_table(spark, sf001, "movies").select("title_id").distinct().count()
    stored = spark.read.parquet(os.path.join(scratch, "catalog_by_filter"))
    assert {"description", "vote", "block"} <= set(stored.columns)
    assert stored.filter("votes > 1000").count() == titles.filter("votes > 1000").count()
