"""Film groups, people and quality shares on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators.linkage import connected_groups, linked_groups
from marquee.plans.catalog import catalog_quality_by_source, film_groups, people_star_schema
from marquee.sources.tables import read_table

TITLES = "title_id string, title string, year int, director string"


def test_a_long_chain_of_shared_directors_is_one_group(spark):
    chain = [(f"t{k:04}", " The  LONG\tone" if k % 2 else "the long one ", 2001, f"D{k}, d{k + 1}") for k in range(1000)]
    random.Random(1).shuffle(chain)
    others = [
        ("u1", "the long one", 2002, "D5"), ("u2", "the long one", None, "D5"), ("u3", "the long one", None, "D5"),
        ("u4", "the long one", 2001, None), ("u5", "the long one", 2001, " , "), ("u6", "another", 2001, "D5"),
    ]
    found = {r.title_id: (r.group_id, r.n_titles) for r in film_groups(spark.createDataFrame(chain + others, TITLES)).collect()}
    assert found == {t[0]: ("t0000", 1000) for t in chain} | {t[0]: (t[0], 1) for t in others}


@pytest.mark.parametrize("hot_key_rows", [2, 1_000_000])
def test_groups_match_a_search_whatever_keys_are_frequent(spark, hot_key_rows):
    choose = random.Random(hot_key_rows)
    keys = [(k, choose.choice([None, "all", *range(60)]) if k > 60 else "all") for k in range(120) for _ in range(2)]
    keys = [(k, None if key is None else str(key)) for k, key in keys]
    members, neighbours = defaultdict(set), defaultdict(set)
    for k, key in keys:
        members[key].add(k)
    for key, found in members.items():
        for k in found if key is not None else ():
            neighbours[k] |= found
    expected = {}
    for start in range(121):
        seen, todo = {start}, [start]
        while todo:
            new = neighbours[todo.pop()] - seen
            seen |= new
            todo += new
        expected[start] = (min(seen), len(seen))
    records = spark.range(121)
    got = linked_groups(records, spark.createDataFrame(keys, "id long, key string"), hot_key_rows)
    assert {r.id: (r.group_id, r.group_size) for r in got.collect()} == expected


def test_many_records_with_one_key_make_no_pairs(spark):
    keys = spark.range(20_000).withColumn("key", F.lit("same"))
    got = linked_groups(keys.select("id"), keys, hot_key_rows=100)
    assert got.groupBy("group_id", "group_size").count().collect() == [(0, 20_000, 20_000)]


def test_groups_of_no_links(spark):
    assert connected_groups(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_the_bridge_has_a_row_per_role(spark, sf001, scratch):
    people = people_star_schema(spark, sf001, scratch)
    bridge = spark.read.parquet(os.path.join(scratch, "title_people"))
    assert bridge.count() == bridge.distinct().count() == people.agg(F.sum(F.expr("n_directed + n_written + n_acted"))).first()[0]
    assert bridge.select("person").distinct().count() == people.count()


def merged_shares(movies, landed, names):
    """Row by row: the last of equal (updated_at, landed, path, record) wins."""
    sources = defaultdict(list)
    catalog = {}
    for r in movies:
        catalog[r.title_id] = max(catalog.get(r.title_id, ((),)), ((r.updated_at, False, "", 0), r), key=lambda x: x[0])
    sources["catalog", "before"] = [r for _, r in catalog.values()]
    for r in landed:
        sources["landing", r.source_path].append(r)
        if r.title_id is not None and r.updated_at is not None:
            new = ((r.updated_at, True, r.source_path, r.record_no), r)
            catalog[r.title_id] = max(catalog.get(r.title_id, ((),)), new, key=lambda x: x[0])
    sources["catalog", "after"] = [r for _, r in catalog.values()]
    share = lambda rows, name: round(sum(r[name] for r in rows) / len(rows), 9)
    return {key: (len(rows), *[share(rows, name) for name in names]) for key, rows in sources.items() if rows}


def test_quality_without_exports(spark, sf001, scratch):
    for name in ("movies", "landing_files"):
        read_table(spark, sf001, name).filter("false").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert catalog_quality_by_source(spark, scratch).count() == 0
