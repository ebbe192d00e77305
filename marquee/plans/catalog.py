"""Jobs over the catalog as a whole: films held twice, the people behind them, where bad
values come from, and a layout for filters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import split_list, strip_ws, vote_value
from marquee.operators.latest import latest_movie_versions, latest_per_key
from marquee.operators.linkage import linked_groups
from marquee.operators.ranking import number_within_groups
from marquee.plans.profiling import field_rule_checks
from marquee.session import ensure_checkpoint_dir, new_run_dir
from marquee.sinks.tables import replace_table
from marquee.sources.landing import parse_csv_exports, typed_export_rows
from marquee.sources.tables import MOVIE_COLUMNS, read_table


# The characters that strip_ws removes, in SQL.
_SQL_BLANKS = "(E' \\t\\n\\r\\f' || chr(11))"


def _current_titles(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``title_id`` and ``columns`` of the latest version of each title."""
    return latest_movie_versions(read_table(spark, tables_dir, "movies", ["title_id", *columns, "updated_at"]), columns)


def _comparable(text: Column) -> Column:
    """Text without outer and repeated white space, in lower case."""
    return F.regexp_replace(F.lower(strip_ws(text)), r"\s+", " ")


def film_groups(titles: DataFrame) -> DataFrame:
    """Titles that are one film, from their title, year and directors.

    Two titles match if title and year are equal and they share a director; matches chain. Without a year
    or a director a title matches none. Returns title_id, group_id (the smallest title_id of the group)
    and n_titles, the group's size."""
    director = F.explode(F.transform(split_list("director"), _comparable))
    named = titles.filter("year IS NOT NULL").select("title_id", "title", "year", director.alias("name"))
    # No part holds a line break, so the joined key is unambiguous.
    key = F.concat_ws("\n", F.col("year").cast("string"), "name", _comparable(F.col("title")))
    groups = linked_groups(
        titles.select(F.col("title_id").alias("id")), named.select(F.col("title_id").alias("id"), key.alias("key"))
    )
    return groups.select(F.col("id").alias("title_id"), "group_id", F.col("group_size").alias("n_titles"))


def same_film_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that the catalog holds under several title ids, brought together under one."""
    return film_groups(_current_titles(spark, tables_dir, ["title", "year", "director"]))


SAME_FILM_GROUPS_SQL = f"""
WITH RECURSIVE
latest AS (SELECT title_id, title, year, director FROM movies
           QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1),
plain AS (SELECT title_id, year, lower(regexp_replace(trim(title, {_SQL_BLANKS}), '\\s+', ' ', 'g')) AS title,
                 unnest(string_split(director, ',')) AS part FROM latest),
keys AS (SELECT DISTINCT title_id, year, title,
                lower(regexp_replace(trim(part, {_SQL_BLANKS}), '\\s+', ' ', 'g')) AS director
         FROM plain WHERE year IS NOT NULL AND trim(part, {_SQL_BLANKS}) <> ''),
matches AS (SELECT DISTINCT a.title_id AS a, b.title_id AS b FROM keys a JOIN keys b USING (year, title, director)),
reached AS (SELECT title_id AS a, title_id AS b FROM latest
            UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a)
SELECT a AS title_id, min(b) AS group_id, count(*) AS n_titles FROM reached GROUP BY a
"""


CREDITS = {"director": "director", "writer": "writer", "actor": "actors"}


def title_credits(titles: DataFrame) -> DataFrame:
    """One row per title and person named in it, with a flag for each role."""
    named = {role: F.coalesce(split_list(column), F.array().cast("array<string>")) for role, column in CREDITS.items()}
    lists = titles.select("title_id", "year", *[names.alias(role) for role, names in named.items()])
    people = lists.withColumn("person", F.explode(F.array_distinct(F.concat(*CREDITS))))
    return people.select("title_id", "year", "person", *[F.array_contains(role, F.col("person")).alias(role) for role in CREDITS])


def people_star_schema(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the dimension ``dim_people`` and the bridge ``title_people`` (title_id, person, role) that links
    it with titles; returns the dimension. Both come from one pass over the titles."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    ensure_checkpoint_dir(spark)
    titles = _current_titles(spark, tables_dir, ["year", *CREDITS.values()])
    credits = title_credits(titles).checkpoint(eager=True)
    roles = F.explode(F.array_compact(F.array(*[F.when(F.col(role), F.lit(role)) for role in CREDITS])))
    replace_table(credits.select("title_id", "person", roles.alias("role")), f"{warehouse}/title_people")
    people = credits.groupBy("person").agg(
        F.count("*").alias("n_titles"),
        F.count_if("director").alias("n_directed"),
        F.count_if("writer").alias("n_written"),
        F.count_if("actor").alias("n_acted"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    replace_table(people, f"{warehouse}/dim_people")
    return spark.read.parquet(f"{warehouse}/dim_people")


PEOPLE_STAR_SCHEMA_SQL = f"""
WITH latest AS (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1),
named AS (SELECT title_id, year, 'director' AS role, unnest(string_split(director, ',')) AS part FROM latest
          UNION ALL SELECT title_id, year, 'writer', unnest(string_split(writer, ',')) FROM latest
          UNION ALL SELECT title_id, year, 'actor', unnest(string_split(actors, ',')) FROM latest),
bridge AS (SELECT DISTINCT title_id, year, role, trim(part, {_SQL_BLANKS}) AS person FROM named
           WHERE trim(part, {_SQL_BLANKS}) <> '')
SELECT person, count(DISTINCT title_id) AS n_titles, count(*) FILTER (WHERE role = 'director') AS n_directed,
       count(*) FILTER (WHERE role = 'writer') AS n_written, count(*) FILTER (WHERE role = 'actor') AS n_acted,
       min(year) AS first_year, max(year) AS last_year
FROM bridge GROUP BY person
"""


def quality_by_source(movies: DataFrame, files: DataFrame) -> DataFrame:
    """The share of rows that fail each field rule, per landed export and for the catalog before and after
    the exports are merged into it.

    In the merge the greatest updated_at wins; on a tie a landed row, then the greater path, then the later
    record. Rows are reduced to the outcomes of the rules before anything is shuffled."""
    ensure_checkpoint_dir(movies.sparkSession)
    rules = field_rule_checks()
    failed = [F.coalesce(fails, F.lit(False)).cast("double").alias(rule) for rule, fails, _ in rules]
    names = [rule for rule, _, _ in rules]
    place = ("source_path", "record_no")
    landed = typed_export_rows(parse_csv_exports(files), place).select(*place, "title_id", "updated_at", *failed)
    landed = landed.checkpoint(eager=True)
    stored = movies.select("title_id", "updated_at", *failed)
    before = latest_per_key(stored, ["title_id"], ["updated_at"], ["updated_at", *names]).checkpoint(eager=True)
    both = before.unionByName(landed.filter("title_id IS NOT NULL AND updated_at IS NOT NULL"), allowMissingColumns=True)
    # Stored rows have no path, and null is less than any path.
    after = latest_per_key(both, ["title_id"], ["updated_at", *place], names)

    def shares(rows: DataFrame, kind: str, source: Column) -> DataFrame:
        grouped = rows.groupBy(F.lit(kind).alias("source_kind"), source.alias("source"))
        return grouped.agg(F.count("*").alias("n_rows"), *[F.avg(rule).alias(rule) for rule in names])

    of_exports = shares(landed, "landing", F.col("source_path"))
    return of_exports.unionByName(shares(before, "catalog", F.lit("before"))).unionByName(shares(after, "catalog", F.lit("after")))


def catalog_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where bad values come from: rule failures of every landed export and of the catalog around their merge."""
    columns = ["title_id", "updated_at", "duration", "avg_vote", "year", "date_published"]
    return quality_by_source(read_table(spark, tables_dir, "movies", columns), read_table(spark, tables_dir, "landing_files"))


def in_filter_blocks(titles: DataFrame, columns: list[str], key: str, cuts: int = 8) -> DataFrame:
    """``titles`` with ``block``, such that each block spans a small range of every one of ``columns``.

    Rows are cut into ``cuts`` equal parts along the first column, each part along the second, and so on.
    A value lies in at most two parts that hold other values too, so a filter on any one column needs at
    most ``2 / cuts`` of the other rows. Parts are cut by row number, not by value, so a frequent value
    fills several blocks instead of making a large one. ``key`` is unique."""
    ensure_checkpoint_dir(titles.sparkSession)
    placed = titles.select(key, *columns, F.lit(0).cast("bigint").alias("block")).checkpoint(eager=True)
    size = placed.count()
    for column in columns:
        size = max(1, math.ceil(size / cuts))
        numbered = number_within_groups(placed, ["block"], [F.col(column).asc_nulls_last(), F.col(key)], "n")
        part = F.floor((F.col("n") - 1) / size)
        placed = numbered.withColumn("block", F.col("block") * cuts + part).drop("n")
    return titles.join(placed.select(key, "block"), key)


def catalog_filter_layout(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the current catalog so that a filter on year, vote or votes reads only part of it.

    Table ``catalog_by_filter`` has a folder per block, and readers skip files by the ranges in their
    footers. It holds all columns; those that filters use are returned."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    titles = _current_titles(spark, tables_dir, [c for c in MOVIE_COLUMNS if c != "title_id"])
    titles = titles.withColumn("vote", vote_value("avg_vote"))
    blocks = in_filter_blocks(titles, ["year", "vote", "votes"], "title_id")
    replace_table(blocks.repartition("block"), f"{warehouse}/catalog_by_filter", partition_by=["block"])
    stored = spark.read.parquet(f"{warehouse}/catalog_by_filter")
    return stored.select("title_id", "year", "vote", "votes", F.col("block").cast("bigint").alias("block"))
