"""Jobs over the movie catalog export: filters, per-year and per-genre reports, rankings.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; jobs with a write step
also take an output location (defaulting to a fresh folder under the shared work folder)
and return what they read back from it. Reference SQL constants (DuckDB dialect, over a
``movies`` view) state the result of the jobs whose output is exact; tests compare them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from marquee.functions import (
    budget_amount,
    budget_currency,
    clean_duration,
    duration_number,
    nan_to_null,
    split_list,
    vote_value,
)
from marquee.operators.latest import latest_movie_versions
from marquee.operators.quantiles import quantiles_from_ranked, rank_values
from marquee.operators.ranking import number_within_groups, top_n_per_group
from marquee.session import new_run_dir
from marquee.sinks.files import read_csv_folder, write_csv
from marquee.sinks.tables import replace_table
from marquee.sources.tables import read_movie_export, read_table

log = logging.getLogger(__name__)

# Shared DuckDB expressions of the reference SQL: the cleaned duration and the numeric vote.
_SQL_DECIMAL = (
    "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    " THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
SQL_VOTE = _SQL_DECIMAL.format(c="avg_vote")
SQL_CLEAN_DURATION = (
    f"CASE WHEN ({_SQL_DECIMAL.format(c='duration')}) > 0"
    f" THEN TRY_CAST(trunc({_SQL_DECIMAL.format(c='duration')}) AS INTEGER) END"
)


def _movies(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "movies", columns)


# --- the flagship job -------------------------------------------------------------------


def longest_per_year(movies: DataFrame) -> DataFrame:
    """year, title, duration: each year's longest movie with a valid duration.

    Ties go to the smallest title_id; a null year is its own group.
    """
    cleaned = movies.select("year", "title", "title_id", clean_duration("duration").alias("duration"))
    valid = cleaned.filter(F.col("duration").isNotNull())
    best = top_n_per_group(
        valid, ["year"], [F.col("duration").desc(), F.col("title_id").asc()], 1, keep_rank=False
    )
    return best.select("year", "title", "duration")


LONGEST_MOVIE_PER_YEAR_SQL = f"""
SELECT year, title, duration FROM (
  SELECT year, title, duration,
         row_number() OVER (PARTITION BY year ORDER BY duration DESC, title_id) AS rn
  FROM (SELECT year, title, title_id, {SQL_CLEAN_DURATION} AS duration FROM movies)
  WHERE duration IS NOT NULL)
WHERE rn = 1
"""


def _write_longest(spark: SparkSession, movies: DataFrame, output: str, label: str) -> DataFrame:
    observed = Observation(label)
    counted = movies.observe(observed, F.count(F.lit(1)).alias("rows_read"))
    write_csv(longest_per_year(counted), output)
    log.info("%s: %s rows read, result written to %s", label, observed.get["rows_read"], output)
    return read_csv_folder(spark, output, "year INT, title STRING, duration INT")


def longest_movie_per_year(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Find each year's longest movie and write (year, title, duration) as CSV with a header.

    The row count of the input is reported through an observation of the same pass that
    computes the result, so the input is read once. The output folder is replaced; the
    returned DataFrame reads it back.
    """
    output = output or new_run_dir(spark, "longest_movie_per_year")
    movies = _movies(spark, tables_dir, ["year", "title", "title_id", "duration"])
    return _write_longest(spark, movies, output, "longest_movie_per_year")


def longest_movie_per_year_from_export(
    spark: SparkSession, export_path: str, output: str, fmt: str = "csv"
) -> DataFrame:
    """The same job over an export file or folder, for example on an object store
    (``s3a://bucket/exports/``), read with a header and the declared schema (no inference
    pass). Store endpoint and keys come from the session's ``spark.hadoop.fs.s3a.*``
    settings. A failed read or write raises."""
    movies = read_movie_export(spark, export_path, fmt, columns=["year", "title", "title_id", "duration"])
    return _write_longest(spark, movies, output, "longest_movie_per_year")


# --- filters and projections ------------------------------------------------------------


def recent_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies released after 2015 with the numeric vote and the vote times ten."""
    movies = _movies(spark, tables_dir, ["title", "year", "avg_vote"])
    vote = vote_value("avg_vote")
    return movies.filter(F.col("year") > 2015).select(
        "title", "year", vote.alias("avg_vote"), (vote * 10).alias("vote_x10")
    )


RECENT_MOVIE_SCORES_SQL = f"""
SELECT title, year, {SQL_VOTE} AS avg_vote, ({SQL_VOTE}) * 10 AS vote_x10
FROM movies WHERE year > 2015
"""

_LISTED = ["title_id", "title", "year", "genre", "updated_at"]


def movies_genre_equals(spark: SparkSession, tables_dir: str, value: str = "Drama") -> DataFrame:
    """Movies whose genre text is exactly ``value`` (case-sensitive, untrimmed)."""
    return _movies(spark, tables_dir, _LISTED).filter(F.col("genre") == value)


MOVIES_GENRE_EQUALS_SQL = """
SELECT title_id, title, year, genre, updated_at FROM movies WHERE genre = 'Drama'
"""


def movies_genre_contains(
    spark: SparkSession, tables_dir: str, pattern: str = "Action"
) -> DataFrame:
    """Movies whose genre text contains a match of the unanchored regex ``pattern``."""
    return _movies(spark, tables_dir, _LISTED).filter(F.col("genre").rlike(pattern))


MOVIES_GENRE_CONTAINS_SQL = """
SELECT title_id, title, year, genre, updated_at FROM movies WHERE regexp_matches(genre, 'Action')
"""


def usa_recent_high_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies after 2015 with a vote above 8.0 whose country is exactly 'USA'."""
    movies = _movies(spark, tables_dir, ["title_id", "title", "year", "avg_vote", "country", "updated_at"])
    typed = movies.withColumn("avg_vote", vote_value("avg_vote"))
    kept = typed.filter(
        (F.col("year") > 2015) & (F.col("avg_vote") > 8.0) & (F.col("country") == "USA")
    )
    return kept.select("title_id", "title", "year", "avg_vote", "country", "updated_at")


USA_RECENT_HIGH_RATED_SQL = f"""
SELECT title_id, title, year, avg_vote, country, updated_at
FROM (SELECT * EXCLUDE (avg_vote), {SQL_VOTE} AS avg_vote FROM movies)
WHERE year > 2015 AND avg_vote > 8.0 AND country = 'USA'
"""


def movie_age(spark: SparkSession, tables_dir: str, ref_year: int = 2025) -> DataFrame:
    """Each movie's age in years counted from the fixed year ``ref_year``."""
    movies = _movies(spark, tables_dir, ["title_id", "title", "year"])
    return movies.withColumn("movie_age", (F.lit(ref_year) - F.col("year")).cast("int"))


MOVIE_AGE_SQL = "SELECT title_id, title, year, CAST(2025 - year AS INTEGER) AS movie_age FROM movies"


def fill_user_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-review counts with null and NaN replaced by 0.0."""
    movies = _movies(spark, tables_dir, ["title_id", "updated_at", "reviews_from_users"])
    filled = F.coalesce(nan_to_null("reviews_from_users"), F.lit(0.0))
    return movies.select("title_id", "updated_at", filled.alias("reviews_from_users"))


FILL_USER_REVIEWS_SQL = """
SELECT title_id, updated_at,
       CASE WHEN reviews_from_users IS NULL OR isnan(reviews_from_users) THEN 0.0
            ELSE reviews_from_users END AS reviews_from_users
FROM movies
"""


# --- counts per year ----------------------------------------------------------------------


def movies_count_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year, the null year being one group."""
    return (
        _movies(spark, tables_dir, ["year"])
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


MOVIES_COUNT_PER_YEAR_SQL = "SELECT year, count(*) AS n_movies FROM movies GROUP BY year"


MOVIES_PER_YEAR_QUERY = """
SELECT year, count(*) AS n_movies
FROM {view}
WHERE year IS NOT NULL
GROUP BY year
ORDER BY year DESC
"""


def movies_per_year_sql(
    spark: SparkSession, tables_dir: str, view: str = "movie_export"
) -> DataFrame:
    """Movies per non-null year, latest first, through SQL over a registered temporary view."""
    _movies(spark, tables_dir, ["year"]).createOrReplaceTempView(view)
    return spark.sql(MOVIES_PER_YEAR_QUERY.format(view=view))


MOVIES_PER_YEAR_SQL = MOVIES_PER_YEAR_QUERY.format(view="movies")


def latest_ten_years_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Movie counts of the ``k`` latest years (null year last), latest first."""
    counts = movies_count_per_year(spark, tables_dir)
    return counts.orderBy(F.col("year").desc_nulls_last()).limit(k)


LATEST_TEN_YEARS_COUNTS_SQL = """
SELECT year, count(*) AS n_movies FROM movies GROUP BY year ORDER BY year DESC NULLS LAST LIMIT 10
"""


def mean_vote_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean numeric vote per non-null year, sorted by year."""
    movies = _movies(spark, tables_dir, ["year", "avg_vote"]).filter(F.col("year").isNotNull())
    return (
        movies.groupBy("year")
        .agg(F.avg(vote_value("avg_vote")).alias("mean_vote"))
        .orderBy("year")
    )


MEAN_VOTE_PER_YEAR_SQL = f"""
SELECT year, avg({SQL_VOTE}) AS mean_vote FROM movies WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


def movies_sorted_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by year descending (nulls last), then title_id, then updated_at.

    The global sort range-partitions on its keys. Exact repeats tie on every key, and a
    range partitioner cannot cut a run of equal keys, so a row id taken at the scan is the
    last key: a heavily repeated row is spread over several tasks.
    """
    movies = _movies(spark, tables_dir, ["title_id", "year", "updated_at"])
    tagged = movies.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tagged.orderBy(F.col("year").desc_nulls_last(), "title_id", "updated_at", "_tie")
    return ordered.drop("_tie")


MOVIES_SORTED_BY_YEAR_SQL = """
SELECT title_id, year, updated_at FROM movies ORDER BY year DESC NULLS LAST, title_id, updated_at
"""


def duration_rank_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row numbered within its year by duration descending (nulls last), title_id and
    updated_at. Numbering does not put a whole year into one task (see
    :func:`marquee.operators.ranking.number_within_groups`)."""
    movies = _movies(spark, tables_dir, ["title_id", "year", "duration", "updated_at"])
    typed = movies.withColumn("duration", duration_number("duration"))
    numbered = number_within_groups(
        typed,
        ["year"],
        [F.col("duration").desc_nulls_last(), F.col("title_id").asc(), F.col("updated_at").asc()],
        "rn",
    )
    return numbered.select("title_id", "year", "duration", "updated_at", "rn")


DURATION_RANK_PER_YEAR_SQL = f"""
SELECT title_id, year, duration, updated_at,
       row_number() OVER (PARTITION BY year
                          ORDER BY duration DESC NULLS LAST, title_id, updated_at) AS rn
FROM (SELECT title_id, year, updated_at,
             TRY_CAST(trunc({_SQL_DECIMAL.format(c='duration')}) AS INTEGER) AS duration
      FROM movies)
"""


def _with_median(stats: DataFrame, medians: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Attach the ``value`` of ``medians`` as ``name``, matching null keys too."""
    m = medians.select(*[F.col(k).alias(f"_m_{k}") for k in keys], F.col("value").alias(name))
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_m_{k}"))
    return stats.join(m, match, "left").drop(*[f"_m_{k}" for k in keys])


def duration_stats_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: count, min, max, mean and exact median of valid durations.

    The durations are read once into counts per (year, duration), ranked without holding a
    year in one task (see :mod:`marquee.operators.quantiles`); every figure comes from them.
    """
    movies = _movies(spark, tables_dir, ["year", "duration"])
    d = movies.select("year", clean_duration("duration").alias("d")).filter(F.col("d").isNotNull())
    ranked = rank_values(d, ["year"], "d")
    stats = ranked.groupBy("year").agg(
        F.sum("n").alias("n"),
        F.min("v").alias("min_duration"),
        F.max("v").alias("max_duration"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean_duration"),
    )
    medians = quantiles_from_ranked(ranked, ["year"], [0.5])
    return _with_median(stats, medians, ["year"], "median_duration")


DURATION_STATS_PER_YEAR_SQL = f"""
SELECT year, count(*) AS n, min(d) AS min_duration, max(d) AS max_duration,
       avg(d) AS mean_duration, median(d)::DOUBLE AS median_duration
FROM (SELECT year, {SQL_CLEAN_DURATION} AS d FROM movies) WHERE d IS NOT NULL GROUP BY year
"""


def approx_duration_quantiles_per_year(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of valid durations per year.

    ``percentile_approx`` keeps a fixed-size sketch per group and task, so memory does not
    grow with the data; the rank error is at most about 1/accuracy of the group size.
    """
    movies = _movies(spark, tables_dir, ["year", "duration"])
    d = movies.select("year", clean_duration("duration").alias("d")).filter(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (
        d.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("year", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_distinct_directors_per_year(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Exact rows and an estimate (HyperLogLog++) of distinct director strings per year."""
    movies = _movies(spark, tables_dir, ["year", "director"])
    return movies.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("director", rsd).alias("n_directors"),
    )


def movie_sample_by_year(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability ``fraction``, so every
    year is sampled independently at the same rate. The same seed and rows give the same
    sample, however they are stored: a hash of the row and of its number among equal rows
    decides."""
    row = ["title_id", "year", "updated_at"]
    counted = _movies(spark, tables_dir, row).groupBy(*row).agg(F.count("*").cast("int").alias("n"))

    def is_drawn(copy: Column) -> Column:
        return F.xxhash64(F.lit(seed), *row, copy).bitwiseAND(F.lit(2**53 - 1)) / float(2**53) < fraction

    return counted.withColumn("copy", F.explode(F.filter(F.sequence(F.lit(1), "n"), is_drawn))).select(*row)


def hourly_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct titles per UTC hour of export time."""
    movies = _movies(spark, tables_dir, ["title_id", "updated_at"])
    seconds = F.unix_seconds("updated_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return (
        movies.withColumn("window_start", hour)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("title_id").alias("n_titles"))
    )


HOURLY_EXPORT_COUNTS_SQL = """
SELECT date_trunc('hour', updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n_records, count(DISTINCT title_id) AS n_titles
FROM movies GROUP BY 1
"""


def decade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release decade: movie count, mean clean duration and mean vote."""
    movies = _movies(spark, tables_dir, ["year", "duration", "avg_vote"]).filter(
        F.col("year").isNotNull()
    )
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return movies.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg(clean_duration("duration")).alias("mean_duration"),
        F.avg(vote_value("avg_vote")).alias("mean_vote"),
    )


DECADE_SUMMARY_SQL = f"""
SELECT CAST(year - (year % 10) AS INTEGER) AS decade, count(*) AS n_movies,
       avg({SQL_CLEAN_DURATION}) AS mean_duration, avg({SQL_VOTE}) AS mean_vote
FROM movies WHERE year IS NOT NULL GROUP BY 1
"""


# --- lists inside text columns ------------------------------------------------------------


def _list_counts(movies: DataFrame, column: str, out: str) -> DataFrame:
    parts = movies.select(F.explode(split_list(column)).alias(out))
    return parts.groupBy(out).agg(F.count(F.lit(1)).alias("n_movies"))


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per single genre of the comma-joined genre lists."""
    return _list_counts(_movies(spark, tables_dir, ["genre"]), "genre", "genre")


def _sql_list_counts(column: str, out: str) -> str:
    return f"""
SELECT {out}, count(*) AS n_movies FROM (
  SELECT DISTINCT rid, trim(x) AS {out}
  FROM (SELECT rid, unnest(string_split({column}, ',')) AS x
        FROM (SELECT row_number() OVER () AS rid, {column} FROM movies))
  WHERE trim(x) <> '')
GROUP BY {out}
"""


GENRE_COUNTS_SQL = _sql_list_counts("genre", "genre")


def country_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per single country of the comma-joined country lists."""
    return _list_counts(_movies(spark, tables_dir, ["country"]), "country", "country")


COUNTRY_MOVIE_COUNTS_SQL = _sql_list_counts("country", "country")


def mean_vote_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single genre: rows listing it, rows with a vote, and their mean vote."""
    movies = _movies(spark, tables_dir, ["genre", "avg_vote"])
    parts = movies.select(F.explode(split_list("genre")).alias("genre"), vote_value("avg_vote").alias("v"))
    return parts.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("v").alias("n_voted"),
        F.avg("v").alias("mean_vote"),
    )


MEAN_VOTE_PER_GENRE_SQL = f"""
SELECT genre, count(*) AS n_movies, count(v) AS n_voted, avg(v) AS mean_vote FROM (
  SELECT DISTINCT rid, trim(x) AS genre, v
  FROM (SELECT rid, {SQL_VOTE} AS v, unnest(string_split(genre, ',')) AS x
        FROM (SELECT row_number() OVER () AS rid, * FROM movies))
  WHERE trim(x) <> '')
GROUP BY genre
"""


def language_vote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single language of the comma-joined language lists: rows listing it, rows with a
    vote and their mean vote (a language counts once per row; case matters)."""
    movies = _movies(spark, tables_dir, ["language", "avg_vote"])
    parts = movies.select(
        F.explode(split_list("language")).alias("language"), vote_value("avg_vote").alias("v")
    )
    return parts.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_movies"), F.count("v").alias("n_voted"), F.avg("v").alias("mean_vote")
    )


LANGUAGE_VOTE_SUMMARY_SQL = f"""
SELECT language, count(*) AS n_movies, count(v) AS n_voted, avg(v) AS mean_vote FROM (
  SELECT DISTINCT rid, trim(x) AS language, v
  FROM (SELECT rid, {SQL_VOTE} AS v, unnest(string_split(language, ',')) AS x
        FROM (SELECT row_number() OVER () AS rid, * FROM movies))
  WHERE trim(x) <> '')
GROUP BY language
"""


# --- jobs over the latest version of each title -------------------------------------------

LATEST_COLUMNS = [
    "title_id", "title", "year", "duration", "avg_vote", "votes", "reviews_from_users", "updated_at",
]


def movies_latest_version(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """The latest exported version of each title, written as the current catalog table."""
    output = output or new_run_dir(spark, "catalog_current")
    movies = _movies(spark, tables_dir, LATEST_COLUMNS)
    replace_table(latest_movie_versions(movies, LATEST_COLUMNS), output)
    return spark.read.parquet(output).select(*LATEST_COLUMNS)


LATEST_VERSION_SQL = """
SELECT title_id, title, year, duration, avg_vote, votes, reviews_from_users, updated_at
FROM movies QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1
"""
MOVIES_LATEST_VERSION_SQL = LATEST_VERSION_SQL


def title_export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: how often it was re-exported and how its vote drifted between the first
    and the latest export (exact repeats collapse first).

    Columns: title_id, n_versions, first_export, last_export, first_vote, last_vote,
    vote_change (latest minus first, null when either vote is missing).
    """
    movies = _movies(spark, tables_dir, ["title_id", "updated_at", "avg_vote"])
    versions = movies.groupBy("title_id", "updated_at").agg(F.max(vote_value("avg_vote")).alias("vote"))
    history = versions.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("updated_at", "vote")).alias("first"),
        F.max(F.struct("updated_at", "vote")).alias("last"),
    )
    return history.select(
        "title_id",
        "n_versions",
        F.col("first.updated_at").alias("first_export"),
        F.col("last.updated_at").alias("last_export"),
        F.col("first.vote").alias("first_vote"),
        F.col("last.vote").alias("last_vote"),
        (F.col("last.vote") - F.col("first.vote")).alias("vote_change"),
    )


TITLE_EXPORT_HISTORY_SQL = f"""
WITH v AS (SELECT title_id, updated_at, max({SQL_VOTE}) AS vote FROM movies GROUP BY title_id, updated_at),
w AS (SELECT title_id, updated_at, vote,
             count(*) OVER t AS n_versions,
             first_value(updated_at) OVER t AS first_export, last_value(updated_at) OVER t AS last_export,
             first_value(vote) OVER t AS first_vote, last_value(vote) OVER t AS last_vote
      FROM v WINDOW t AS (PARTITION BY title_id ORDER BY updated_at
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT DISTINCT title_id, n_versions, first_export, last_export, first_vote, last_vote,
       last_vote - first_vote AS vote_change
FROM w
"""


def top_rated_per_year(
    spark: SparkSession, tables_dir: str, n: int = 3, min_votes: int = 1000
) -> DataFrame:
    """The ``n`` best-rated titles of each year among titles with at least ``min_votes``."""
    movies = _movies(spark, tables_dir, ["title_id", "title", "year", "avg_vote", "votes", "updated_at"])
    latest = latest_movie_versions(movies, ["title_id", "title", "year", "avg_vote", "votes"])
    rated = latest.withColumn("avg_vote", vote_value("avg_vote")).filter(
        F.col("year").isNotNull() & F.col("avg_vote").isNotNull() & (F.col("votes") >= min_votes)
    )
    ranked = top_n_per_group(
        rated,
        ["year"],
        [F.col("avg_vote").desc(), F.col("votes").desc(), F.col("title_id").asc()],
        n,
    )
    return ranked.select(
        "year", F.col("rank").cast("int").alias("rank"), "title_id", "title", "avg_vote", "votes"
    )


TOP_RATED_PER_YEAR_SQL = f"""
WITH latest AS ({LATEST_VERSION_SQL}),
rated AS (SELECT title_id, title, year, {SQL_VOTE} AS avg_vote, votes FROM latest)
SELECT year, CAST(rank AS INTEGER) AS rank, title_id, title, avg_vote, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_vote DESC, votes DESC, title_id) AS rank
  FROM rated WHERE year IS NOT NULL AND avg_vote IS NOT NULL AND votes >= 1000)
WHERE rank <= 3
"""


def director_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per director of the latest versions: titles, mean vote, longest clean duration."""
    movies = _movies(spark, tables_dir, ["title_id", "director", "avg_vote", "duration", "updated_at"])
    latest = latest_movie_versions(movies, ["title_id", "director", "avg_vote", "duration"])
    parts = latest.select(
        F.explode(split_list("director")).alias("director"),
        vote_value("avg_vote").alias("v"),
        clean_duration("duration").alias("d"),
    )
    return parts.groupBy("director").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg("v").alias("mean_vote"),
        F.max("d").alias("max_duration"),
    )


DIRECTOR_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1),
parts AS (
  SELECT DISTINCT title_id, trim(x) AS director, v, d FROM (
    SELECT title_id, {SQL_VOTE} AS v, {SQL_CLEAN_DURATION} AS d,
           unnest(string_split(director, ',')) AS x FROM latest)
  WHERE trim(x) <> '')
SELECT director, count(*) AS n_titles, avg(v) AS mean_vote, max(d) AS max_duration
FROM parts GROUP BY director
"""


def budget_by_currency_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency and release year of the latest versions: titles with a stated budget,
    total (null beyond a BIGINT) and exact median amount (from ranked value counts, so no group is held by one
    task). Currencies are never converted."""
    movies = _movies(spark, tables_dir, ["title_id", "year", "budget", "updated_at"])
    latest = latest_movie_versions(movies, ["title_id", "year", "budget"])
    stated = latest.select(
        budget_currency("budget").alias("currency"),
        "year",
        budget_amount("budget").alias("amount"),
    ).filter(F.col("currency").isNotNull() & F.col("amount").isNotNull())
    ranked = rank_values(stated, ["currency", "year"], "amount")
    stats = ranked.groupBy("currency", "year").agg(
        F.sum("n").alias("n_titles"),
        F.sum(F.col("v").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)"))
        .try_cast("bigint")
        .alias("total_amount"),
    )
    medians = quantiles_from_ranked(ranked, ["currency", "year"], [0.5])
    return _with_median(stats, medians, ["currency", "year"], "median_amount")


BUDGET_BY_CURRENCY_YEAR_SQL = """
WITH latest AS (
  SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1),
stated AS (
  SELECT regexp_extract(budget, '^(\\S+) ([0-9]+)$', 1) AS currency, year,
         TRY_CAST(regexp_extract(budget, '^(\\S+) ([0-9]+)$', 2) AS BIGINT) AS amount
  FROM latest WHERE regexp_matches(budget, '^(\\S+) ([0-9]+)$'))
SELECT currency, year, count(*) AS n_titles, CAST(sum(amount) AS BIGINT) AS total_amount,
       median(amount)::DOUBLE AS median_amount
FROM stated WHERE amount IS NOT NULL GROUP BY currency, year
"""


def company_box_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production company of the latest versions (null company a group): titles, titles
    with a stated gross income, total gross income in dollars and mean vote. Gross income is
    '$ <amount>' text; anything else counts as not stated."""
    movies = _movies(
        spark, tables_dir, ["title_id", "production_company", "gross_income", "avg_vote", "updated_at"]
    )
    latest = latest_movie_versions(movies, ["title_id", "production_company", "gross_income", "avg_vote"])
    gross = F.when(budget_currency("gross_income") == "$", budget_amount("gross_income"))
    return (
        latest.select("production_company", gross.alias("gross"), vote_value("avg_vote").alias("v"))
        .groupBy("production_company")
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.count("gross").alias("n_with_gross"),
            F.sum(F.col("gross").cast("decimal(19,0)")).try_cast("bigint").alias("total_gross"),
            F.avg("v").alias("mean_vote"),
        )
    )


COMPANY_BOX_OFFICE_SQL = f"""
WITH latest AS (
  SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1),
g AS (
  SELECT production_company, {SQL_VOTE} AS v,
         CASE WHEN regexp_matches(gross_income, '^(\\S+) ([0-9]+)$')
                   AND regexp_extract(gross_income, '^(\\S+) ([0-9]+)$', 1) = '$'
              THEN TRY_CAST(regexp_extract(gross_income, '^(\\S+) ([0-9]+)$', 2) AS BIGINT) END AS gross
  FROM latest)
SELECT production_company, count(*) AS n_titles, count(gross) AS n_with_gross,
       CAST(sum(gross) AS BIGINT) AS total_gross, avg(v) AS mean_vote
FROM g GROUP BY production_company
"""


def top_actors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` actors credited on the most titles (latest versions), by count then name.

    Counting is a partial aggregation; only the final ``k`` rows are ranked in one task.
    """
    movies = _movies(spark, tables_dir, ["title_id", "actors", "updated_at"])
    latest = latest_movie_versions(movies, ["title_id", "actors"])
    counts = (
        latest.select(F.explode(split_list("actors")).alias("actor"))
        .groupBy("actor")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )
    order = [F.col("n_titles").desc(), F.col("actor").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "actor", "n_titles")


TOP_ACTORS_SQL = """
WITH latest AS (
  SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC) = 1),
parts AS (
  SELECT DISTINCT title_id, trim(x) AS actor
  FROM (SELECT title_id, unnest(string_split(actors, ',')) AS x FROM latest) WHERE trim(x) <> ''),
counts AS (SELECT actor, count(*) AS n_titles FROM parts GROUP BY actor)
SELECT CAST(row_number() OVER (ORDER BY n_titles DESC, actor COLLATE C) AS INTEGER) AS rank, actor, n_titles
FROM counts ORDER BY n_titles DESC, actor COLLATE C LIMIT 100
"""
