"""Physical plans: the shapes the jobs rely on to scale."""

from __future__ import annotations

from marquee.plans import movies, staff, users
from marquee.plans.movies import _movies, longest_per_year


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_limits_each_year_before_and_after_the_shuffle(spark, sf01):
    plan = plan_text(longest_per_year(_movies(spark, sf01, ["year", "title", "title_id", "duration"])))
    assert plan.count("WindowGroupLimit") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf01):
    plan = plan_text(movies.movies_genre_equals(spark, sf01))
    assert "PushedFilters: [IsNotNull(genre), EqualTo(genre,Drama)]" in plan
    plan = plan_text(movies.recent_movie_scores(spark, sf01))
    assert "GreaterThan(year,2015)" in plan
    assert "ReadSchema: struct<title:string,year:int,avg_vote:string>" in plan


def test_json_parsing_stays_in_the_jvm(spark, sf01):
    plan = plan_text(users.user_records_flatten(spark, sf01))
    assert "JsonToStructs" in plan or "from_json" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_latest_versions_aggregate_partially(spark, sf01):
    plan = plan_text(users.users_latest_state(spark, sf01))
    assert "partial_max" in plan


def test_top_salaries_limit_each_department(spark, sf01):
    plan = plan_text(staff.top_salaries_per_department(spark, sf01))
    assert "WindowGroupLimit" in plan and "dense_rank" in plan


def test_facts_and_current_rows_come_from_one_aggregation(spark, sf01):
    plan = plan_text(users.star_join_imports_by_city(spark, sf01))
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1


def test_first_rows_query_is_a_top_k(spark, sf01, scratch):
    spark.read.parquet(f"{sf01}/employees.parquet").createOrReplaceTempView("warehouse_employees")
    df = spark.sql(staff.FIRST_EMPLOYEES_QUERY.format(table="warehouse_employees", n=100))
    assert "TakeOrderedAndProject" in plan_text(df)
