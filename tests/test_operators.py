"""Reusable operators checked against brute-force versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.hierarchy import chain_tops, subtree_sizes
from marquee.operators.history import classify_changes, version_periods
from marquee.operators.latest import latest_per_key
from marquee.operators.profile import column_info, null_counts, numeric_summary, table_shape
from marquee.operators.ranking import number_within_groups, top_n_per_group


def test_number_within_groups_matches_a_window_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        # One group holds about a third of the rows; null is a group too.
        group = 2019 if rng.random() < 0.35 else rng.choice([None, 1999, 2000, 2001, 2002])
        score = rng.choice([None, *range(40)])
        rows.append((group, score, f"t{rng.randrange(500):04d}"))
    rows += [rows[0]] * 5  # exact repeats
    df = spark.createDataFrame(rows, "g int, score int, name string")
    order = [F.col("score").desc_nulls_last(), F.col("name").asc()]
    got = number_within_groups(df, ["g"], order, "rn", num_partitions=7)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "score", "name", "rn").collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )


def test_top_n_per_group_is_planned_as_a_group_limit(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 1), (None, 3)], "g int, v int")
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 1, keep_rank=False)
    assert sorted(map(tuple, top.collect()), key=repr) == sorted([(1, 7), (2, 1), (None, 3)], key=repr)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dense_rank_keeps_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 10.0), (1, 9.0), (1, 8.0), (1, 7.0)], "g int, s double")
    kept = top_n_per_group(df, ["g"], [F.col("s").desc()], 3, rank_col="r", ranker="dense_rank")
    assert sorted(r["r"] for r in kept.collect()) == [1, 1, 2, 3]


def test_latest_per_key_uses_the_whole_ordering_tuple(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        (1, ts, 1, 0, "old"), (1, ts + dt.timedelta(hours=1), 1, 0, "new"),
        (2, ts, 5, 1, "later position"), (2, ts, 5, 0, "earlier position"), (2, ts, 4, 9, "lower page"),
    ]
    df = spark.createDataFrame(rows, "id int, at timestamp, page int, pos int, v string")
    got = latest_per_key(df, ["id"], ["at", "page", "pos"], ["v", "at"])
    assert sorted((r["id"], r["v"]) for r in got.collect()) == [(1, "new"), (2, "later position")]


def _brute_chain(parents: dict):
    out = {}
    for node in parents:
        depth, cur = 0, node
        while parents.get(cur) is not None and parents[cur] in parents:
            cur, depth = parents[cur], depth + 1
        out[node] = (cur, depth, parents.get(cur) is not None and parents[cur] not in parents)
    return out


def _forest():
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 999, 7: 6, 8: None}
    for i in range(100, 160):  # a long chain under 3
        parents[i] = i - 1 if i > 100 else 3
    return parents


def test_chain_tops_matches_a_walk(spark):
    parents = _forest()
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r["id"]: (r["top_id"], r["depth"], r["broken"]) for r in chain_tops(df).collect()}
    assert got == _brute_chain(parents)


def _random_forest(seed: int, n: int):
    rng = random.Random(seed)
    parents = {}
    for i in range(1, n + 1):
        roll = rng.random()
        if i == 1 or roll < 0.03:
            parents[i] = None
        elif roll < 0.05:
            parents[i] = 10_000 + i  # points at no node
        elif roll < 0.35:
            parents[i] = i - 1  # long chains
        else:
            parents[i] = rng.randint(1, max(1, i // 50))  # a few managers with many reports
    return parents


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 5])
@pytest.mark.parametrize("forest", ["fixed", "random"])
def test_subtree_sizes_match_brute_force(spark, forest, hot_key_rows):
    parents = _forest() if forest == "fixed" else _random_forest(3, 400)
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    result = subtree_sizes(df, hot_key_rows=hot_key_rows)
    got = {r["id"]: (r["n_direct"], r["n_total"]) for r in result.collect()}
    for node in parents:
        direct = sum(1 for c, p in parents.items() if p == node)
        below = 0
        for other in parents:
            cur = other
            while parents.get(cur) is not None and parents[cur] in parents:
                cur = parents[cur]
                if cur == node:
                    below += 1
                    break
        assert got[node] == (direct, below), node
    tree_of_1 = [n for n, (top, _, _) in _brute_chain(parents).items() if top == 1]
    assert got[1][1] == len(tree_of_1) - 1
    assert len(got) == len(parents)


def test_change_history(spark):
    d = dt.date
    rows = [
        (1, d(2024, 1, 1), "a", None), (1, d(2024, 1, 1), "a", None), (1, d(2024, 1, 2), "a", None),
        (1, d(2024, 1, 3), "b", None), (1, d(2024, 1, 4), "a", None), (2, d(2024, 1, 2), "x", "Oslo"),
        (2, d(2024, 1, 5), "x", " Oslo"),
    ]
    df = spark.createDataFrame(rows, "id int, day date, name string, city string")
    changes = {(r["id"], r["day"]): r["change"] for r in classify_changes(df, "id", "day", ["name", "city"]).collect()}
    assert changes == {
        (1, d(2024, 1, 1)): "new", (1, d(2024, 1, 2)): "unchanged", (1, d(2024, 1, 3)): "changed",
        (1, d(2024, 1, 4)): "changed", (2, d(2024, 1, 2)): "new", (2, d(2024, 1, 5)): "changed",
    }
    periods = sorted(map(tuple, version_periods(df, "id", "day", ["name", "city"]).collect()))
    assert periods == [
        (1, d(2024, 1, 1), d(2024, 1, 3), False, "a", None),
        (1, d(2024, 1, 3), d(2024, 1, 4), False, "b", None),
        (1, d(2024, 1, 4), None, True, "a", None),
        (2, d(2024, 1, 2), d(2024, 1, 5), False, "x", "Oslo"),
        (2, d(2024, 1, 5), None, True, "x", " Oslo"),
    ]


def test_profiles(spark):
    df = spark.createDataFrame(
        [(1.0, "a", 1), (2.0, None, 2), (3.0, "", None), (10.0, "x", 4), (float("nan"), "y", 5), (None, "z", 6)],
        "x double, s string, n int",
    )
    summary = {r["column_name"]: r for r in numeric_summary(df, ["x", "n"]).collect()}
    x = summary["x"]
    assert (x["n"], x["mean"], x["min"], x["max"]) == (4, 4.0, 1.0, 10.0)
    assert (x["p25"], x["p50"], x["p75"]) == (1.75, 2.5, 4.75)
    assert x["std"] == pytest.approx(4.082483, abs=1e-6)
    nulls = {r["column_name"]: r["n_null"] for r in null_counts(df).collect()}
    assert nulls == {"x": 2, "s": 1, "n": 1}
    info = {r["column_name"]: (r["data_type"], r["n_present"]) for r in column_info(df).collect()}
    assert info == {"x": ("double", 4), "s": ("string", 5), "n": ("int", 5)}
    assert tuple(table_shape(df).first()) == (6, 3)
    one = numeric_summary(df.limit(1), ["n"]).first()
    assert one["n"] == 1 and one["std"] is None


def test_number_within_groups_splits_a_run_of_identical_rows(spark):
    # One row repeated many times: every partition of the range sort gets a share of it.
    rows = [(2019, 100, "hot")] * 4000 + [(2019, 90, f"t{i}") for i in range(50)] + [(None, 1, "n")]
    df = spark.createDataFrame(rows, "g int, score int, name string").repartition(6)
    numbered = number_within_groups(df, ["g"], [F.col("score").desc()], "rn", num_partitions=8)
    hot = numbered.filter(F.col("name") == "hot")
    assert sorted(r.rn for r in hot.collect()) == list(range(1, 4001))
    per_partition = hot.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_partition) < 4000
    assert sorted(r.rn for r in numbered.filter(F.col("g") == 2019).collect()) == list(range(1, 4051))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_serves_hot_keys_by_broadcast(spark, how):
    from marquee.operators.joins import lookup_join

    # One key holds most rows; null keys and keys without a lookup row are included.
    many = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 7 if i % 5 else None)) for i in range(3000)] + [(9999, 42)],
        "row long, k long",
    )
    one = spark.createDataFrame([(k, f"v{k}") for k in range(1, 7)], "key long, v string")
    got = lookup_join(many, one, "k", "key", how=how, hot_key_rows=100)
    expected = many.join(one, many["k"] == one["key"], how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_lookup_join_never_broadcasts_more_keys_than_its_bound(spark, monkeypatch):
    from marquee.operators import joins

    # Ten keys of 30 rows each: at most four of them may be hot, so none is.
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    many = spark.createDataFrame([(i, i % 10) for i in range(300)] + [(-1, None)], "row long, k long")
    one = spark.createDataFrame([(k, f"v{k}") for k in range(9)], "key long, v string")
    got = joins.lookup_join(many, one, "k", "key", how="left", hot_key_rows=2)
    expected = many.join(one, many["k"] == one["key"], "left")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_chain_tops_with_hot_managers(spark):
    parents = _random_forest(9, 500)
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r["id"]: (r["top_id"], r["depth"], r["broken"]) for r in chain_tops(df, hot_key_rows=5).collect()}
    assert got == _brute_chain(parents)


def test_exact_quantiles_match_numpy_with_many_partitions(spark):
    import numpy as np

    from marquee.operators.quantiles import quantiles_from_ranked, ranked_value_counts

    rng = random.Random(21)
    a = [rng.choice([None, float("nan"), rng.gauss(50, 20)]) for _ in range(2000)] + [7.0] * 700
    b = [rng.randint(0, 30) for _ in range(2700)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b int")
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    found = quantiles_from_ranked(ranked_value_counts(df, ["a", "b"], 9), ["column_name"], probabilities)
    got = {(r.column_name, r.p): r.value for r in found.collect()}
    for name, data in (("a", a), ("b", b)):
        clean = np.array([x for x in data if x is not None and x == x], dtype=float)
        for p in probabilities:
            assert got[(name, p)] == pytest.approx(float(np.quantile(clean, p)), abs=1e-9)


def test_group_quantiles_match_numpy_with_null_groups(spark):
    import numpy as np

    from marquee.operators.quantiles import quantiles_from_ranked, rank_values

    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, 1, 2]), rng.choice([None, rng.randint(0, 500)]))
            for _ in range(3000)]
    rows += [("a", 1, 42)] * 900  # one group holds many copies of one value
    df = spark.createDataFrame(rows, "c string, y int, v long")
    found = quantiles_from_ranked(rank_values(df, ["c", "y"], "v", 6), ["c", "y"], [0.5, 0.9])
    got = {(r.c, r.y, r.p): r.value for r in found.collect()}
    groups: dict = {}
    for c, y, v in rows:
        if v is not None:
            groups.setdefault((c, y), []).append(v)
    assert {(c, y) for c, y, _ in got} == set(groups)
    for (c, y), values in groups.items():
        for p in (0.5, 0.9):
            assert got[(c, y, p)] == pytest.approx(float(np.quantile(values, p)))


def test_number_without_groups_is_a_global_row_number(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "a int, b int")
    numbered = number_within_groups(df, [], [F.col("a").desc(), F.col("b").asc()], "rn", num_partitions=5)
    got = [(r.a, r.b) for r in numbered.orderBy("rn").collect()]
    assert got == sorted(((a, b) for a, b in ((i % 7, i) for i in range(500))), key=lambda x: (-x[0], x[1]))
