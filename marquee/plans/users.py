"""Jobs of the user import: loading API pages, the star schema, and the user history.

Users come from a paged API. Its recorded responses (``user_api_pages``) are parsed in Spark;
:mod:`marquee.sources.rest` fetches live pages on the executors into the same shape. Loaded
users accumulate in ``api_users``, one row per user and load day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import email_problem, strip_ws
from marquee.operators.history import classify_changes, version_periods
from marquee.operators.latest import latest_per_key
from marquee.session import ensure_checkpoint_dir, new_run_dir
from marquee.sinks.files import write_text
from marquee.sinks.tables import commit_table, current_version, read_versioned, replace_table
from marquee.sources.api_pages import (
    field_inventory,
    parse_pages,
    records_of,
    rejected_pages,
    rejections_of,
    user_records,
    with_rejection_reason,
)
from marquee.sources.rest import Requests, fetch_until_final, is_final
from marquee.sources.tables import read_table

# The logical date a load is stamped with when the caller names none. A fixed default keeps a
# rerun with the same inputs identical; schedulers pass the real logical date of each run.
DEFAULT_RUN_DATE = "2025-07-01"

USER_ATTRIBUTES = ["name", "username", "email", "city"]


def resolve_run_date(spark: SparkSession, run_date: str | dt.date | None) -> dt.date:
    """The run date, resolved once per run: the argument, else the session setting
    ``marquee.run_date``, else :data:`DEFAULT_RUN_DATE`."""
    if run_date is None:
        run_date = spark.conf.get("marquee.run_date", None) or DEFAULT_RUN_DATE
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_api_pages")


def _api_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_users")


# --- parsing API pages ---------------------------------------------------------------------


def user_records_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user record of every accepted page, with page_id, pos and fetched_at."""
    return user_records(_pages(spark, tables_dir))


_SQL_PAGE_ACCEPTED = (
    "status = 200 AND body IS NOT NULL"
    " AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END"
)

USER_RECORDS_SQL = f"""
WITH accepted AS (SELECT page_id, fetched_at, body FROM user_api_pages WHERE {_SQL_PAGE_ACCEPTED}),
elements AS (
  SELECT page_id, fetched_at, CAST(i - 1 AS INTEGER) AS pos, json_extract(body, '$[' || (i - 1) || ']') AS u
  FROM accepted, range(1, CAST(json_array_length(body) AS BIGINT) + 1) r(i))
SELECT page_id, pos, fetched_at,
       TRY_CAST(json_extract_string(u, '$.id') AS BIGINT) AS id,
       json_extract_string(u, '$.name') AS name,
       json_extract_string(u, '$.username') AS username,
       json_extract_string(u, '$.email') AS email,
       json_extract_string(u, '$.address.city') AS city
FROM elements
"""
USER_RECORDS_FLATTEN_SQL = USER_RECORDS_SQL


def api_page_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Responses that cannot be loaded, with the reason, written to a quarantine table."""
    output = output or new_run_dir(spark, "api_page_quarantine")
    replace_table(rejected_pages(_pages(spark, tables_dir)), output)
    return spark.read.parquet(output)


API_PAGE_QUARANTINE_SQL = """
SELECT page_id, url, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM user_api_pages
WHERE NOT (status IS NOT NULL AND status = 200 AND body IS NOT NULL
           AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
"""


def api_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of the users API per UTC fetch day: calls, accepted pages, rejections by reason
    and user records delivered, to spot rate limiting or outages."""
    pages = with_rejection_reason(_pages(spark, tables_dir))
    # The UTC day from epoch seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("fetch_day")
    n_users = F.when(F.col("reason").isNull(), F.json_array_length("body")).otherwise(F.lit(0))
    return pages.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("reason") == "no_response").alias("n_no_response"),
        F.count_if(F.col("reason") == "http_error").alias("n_http_error"),
        F.count_if(F.col("reason") == "bad_body").alias("n_bad_body"),
        F.sum(n_users).cast("bigint").alias("n_user_records"),
    )


API_STATUS_BY_DAY_SQL = f"""
WITH p AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, body,
         CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
              WHEN NOT ({_SQL_PAGE_ACCEPTED}) THEN 'bad_body' END AS reason
  FROM user_api_pages)
SELECT fetch_day, count(*) AS n_calls, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'no_response') AS n_no_response,
       count(*) FILTER (WHERE reason = 'http_error') AS n_http_error,
       count(*) FILTER (WHERE reason = 'bad_body') AS n_bad_body,
       CAST(coalesce(sum(CASE WHEN reason IS NULL THEN json_array_length(body) ELSE 0 END), 0) AS BIGINT)
         AS n_user_records
FROM p GROUP BY fetch_day
"""


def _parse_once(pages: DataFrame, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Loaded rows and rejected pages from one read and parse of the responses (the parsed
    records, much smaller than the bodies, are checkpointed for the two writes)."""
    ensure_checkpoint_dir(pages.sparkSession)
    parsed = parse_pages(pages).checkpoint(eager=True)
    rows = records_of(parsed).select(
        "id", *USER_ATTRIBUTES, F.lit(run_date).cast("date").alias("import_date")
    )
    return rows, rejections_of(parsed)


def user_api_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Load every accepted page into ``api_users`` (replacing it) and report rejected pages
    in ``api_page_rejects``. Returns the loaded table as read back."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    day = resolve_run_date(spark, run_date)
    rows, rejected = _parse_once(_pages(spark, tables_dir), day)
    replace_table(rejected, f"{warehouse}/api_page_rejects")
    replace_table(rows, f"{warehouse}/api_users")
    return spark.read.parquet(f"{warehouse}/api_users")


USER_API_LOAD_SQL = f"""
SELECT id, name, username, email, city, DATE '2025-07-01' AS import_date FROM ({USER_RECORDS_SQL})
"""


def user_api_load_atomic(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """The same load, but ``api_users`` is a versioned table: the new rows are staged as a
    full snapshot and swapped in by one commit, so readers see the old table whole until
    then, and a failure leaves it current."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    day = resolve_run_date(spark, run_date)
    rows, rejected = _parse_once(_pages(spark, tables_dir), day)
    replace_table(rejected, f"{warehouse}/api_page_rejects")
    commit_table(rows, f"{warehouse}/api_users")
    return read_versioned(spark, f"{warehouse}/api_users")


USER_API_LOAD_ATOMIC_SQL = USER_API_LOAD_SQL


def load_users_from_api(
    urls: DataFrame,
    warehouse: str,
    request: Requests | None = None,
    run_date: str | dt.date | None = None,
    max_attempts: int | None = 5,
    pause: float = 1.0,
) -> DataFrame:
    """Ask a users API for every ``url`` of ``urls`` until it answers, and replace ``api_users`` with the users.

    Every response goes to ``api_responses``, failed attempts too, beside those of earlier loads.
    ``api_url_rejects`` lists the urls that gave no users, with the last status and the reason:
    ``no_response`` or ``unavailable`` if all attempts failed, ``http_error`` or ``bad_body`` if the answer
    can't be loaded. Neither stops the load."""
    spark = urls.sparkSession
    day = resolve_run_date(spark, run_date)
    responses = fetch_until_final(urls, f"{warehouse}/api_responses/load={uuid.uuid4().hex}", request, max_attempts, pause)
    last = latest_per_key(responses, ["url"], ["attempt"], ["attempt", "fetched_at", "status", "body"])
    answered = last.filter(is_final("status")).withColumn("page_id", F.lit(None).cast("bigint"))
    rows, rejected = _parse_once(answered, day)
    gave_up = F.when(F.col("status").isNull(), "no_response").otherwise("unavailable")
    failed = last.filter(~is_final("status")).select("url", "status", gave_up.alias("reason"))
    replace_table(rejected.drop("page_id").unionByName(failed), f"{warehouse}/api_url_rejects")
    replace_table(rows, f"{warehouse}/api_users")
    return spark.read.parquet(f"{warehouse}/api_users")


def latest_user_state(pages: DataFrame) -> DataFrame:
    """Per id, the record of the latest fetch (ties: greater page_id, then later position)."""
    records = user_records(pages)
    return latest_per_key(
        records, ["id"], ["fetched_at", "page_id", "pos"], [*USER_ATTRIBUTES, "fetched_at"]
    )


def users_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile of every user seen by the API."""
    return latest_user_state(_pages(spark, tables_dir))


USERS_LATEST_STATE_SQL = f"""
SELECT id, name, username, email, city, fetched_at FROM ({USER_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
"""


def merge_latest_users(current: DataFrame, latest: DataFrame, run_date: dt.date) -> DataFrame:
    """Upsert by id: ids in ``latest`` take its attributes and ``run_date``; other ids keep
    their most recent ``current`` row. No id is deleted."""
    incoming = latest.select("id", *USER_ATTRIBUTES, F.lit(run_date).cast("date").alias("import_date"))
    kept = latest_per_key(current, ["id"], ["import_date"], [*USER_ATTRIBUTES, "import_date"])
    untouched = kept.join(incoming.select("id"), "id", "left_anti")
    return incoming.unionByName(untouched)


def api_users_merge(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Upsert the latest API profile of each user into the versioned ``api_users`` table.

    The table starts from the loaded history in ``tables_dir`` when the warehouse has none.
    A rerun on the same day commits the same content again.
    """
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    day = resolve_run_date(spark, run_date)
    target = f"{warehouse}/api_users"
    base = current_version(spark, target)
    current = read_versioned(spark, target)
    if current is None:
        current = _api_users(spark, tables_dir)
    merged = merge_latest_users(current, latest_user_state(_pages(spark, tables_dir)), day)
    commit_table(merged, target, base=base)
    return read_versioned(spark, target)


API_USERS_MERGE_SQL = f"""
WITH latest AS ({USERS_LATEST_STATE_SQL}),
kept AS (SELECT * FROM api_users
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY import_date DESC) = 1)
SELECT id, name, username, email, city, DATE '2025-07-01' AS import_date FROM latest
UNION ALL
SELECT id, name, username, email, city, import_date FROM kept
WHERE id NOT IN (SELECT id FROM latest WHERE id IS NOT NULL)
"""


def invalid_user_emails(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """API records whose e-mail is missing or malformed, written to a quarantine table."""
    output = output or new_run_dir(spark, "invalid_user_emails")
    records = user_records(_pages(spark, tables_dir))
    failing = records.select("page_id", "pos", "id", "email", email_problem("email").alias("reason"))
    replace_table(failing.filter(F.col("reason").isNotNull()), output)
    return spark.read.parquet(output)


INVALID_USER_EMAILS_SQL = f"""
SELECT page_id, pos, id, email,
       CASE WHEN email IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM ({USER_RECORDS_SQL})
WHERE email IS NULL
   OR NOT regexp_full_match(regexp_replace(email, '^\\s+|\\s+$', '', 'g'),
                            '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
"""


def trace_loads(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """The API record behind every loaded user row, and whether the two agree.

    A load's source is the latest record of its id (ties: greater page_id, then later position) fetched
    before the end of the load day in UTC. ``status`` is ``same``, ``different`` or ``no_source``.

    Only the last record of a day can be a source, so an id has at most one row per day on either side,
    however often it is fetched, and the two are matched in one pass over its days."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    records = user_records(pages).filter("id IS NOT NULL").withColumn("day", day)
    found = ["page_id", "fetched_at", *USER_ATTRIBUTES]
    daily = latest_per_key(records, ["id", "day"], ["fetched_at", "page_id", "pos"], found)
    daily = daily.select("id", "day", F.lit(0).alias("is_load"), F.struct(*found).alias("record"))
    loaded = loads.select("id", "import_date", *USER_ATTRIBUTES).distinct()
    loaded = loaded.select("id", F.col("import_date").alias("day"), F.lit(1).alias("is_load"), F.struct(*USER_ATTRIBUTES).alias("row"))
    # On one day the record comes before the load, so a load sees it.
    until_now = Window.partitionBy("id").orderBy("day", "is_load").rowsBetween(Window.unboundedPreceding, 0)
    both = daily.unionByName(loaded, allowMissingColumns=True)
    traced = both.withColumn("source", F.last("record", ignorenulls=True).over(until_now)).filter("is_load = 1")
    agree = F.lit(True)
    for name in USER_ATTRIBUTES:
        agree = agree & F.col(f"row.{name}").eqNullSafe(F.col(f"source.{name}"))
    status = F.when(F.col("source").isNull(), "no_source").when(agree, "same").otherwise("different")
    return traced.select("id", F.col("day").alias("import_date"), "source.page_id", "source.fetched_at", status.alias("status"))


def user_load_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every loaded user row to the API record it should come from."""
    return trace_loads(_api_users(spark, tables_dir), _pages(spark, tables_dir))


USER_LOAD_LINEAGE_SQL = f"""
WITH loads AS (SELECT DISTINCT id, import_date, name, username, email, city FROM api_users),
records AS ({USER_RECORDS_SQL}),
sources AS (
  SELECT l.id, l.import_date, r.* EXCLUDE (id) FROM loads l JOIN records r
    ON l.id = r.id AND r.fetched_at < (l.import_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY l.id, l.import_date ORDER BY r.fetched_at DESC, r.page_id DESC, r.pos DESC) = 1)
SELECT l.id, l.import_date, s.page_id, s.fetched_at,
       CASE WHEN s.page_id IS NULL THEN 'no_source'
            WHEN (l.name, l.username, l.email, l.city) IS NOT DISTINCT FROM (s.name, s.username, s.email, s.city) THEN 'same'
            ELSE 'different' END AS status
FROM loads l LEFT JOIN sources s ON l.id = s.id AND l.import_date = s.import_date
"""


def api_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field the API delivers, with its JSON types and how often each occurs, to notice changes."""
    return field_inventory(_pages(spark, tables_dir))


# --- the star schema over api_users ------------------------------------------------------

DIM_USERS_QUERY = "SELECT id AS user_id, name, username, email, city FROM {table}"
FACT_IMPORTS_QUERY = (
    "SELECT id AS user_id, import_date, CAST(1 AS BIGINT) AS record_count FROM {table}"
)


def _query_table(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    view = "warehouse_api_users"
    _api_users(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(query.format(table=view))


def star_dimension(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Table ``dim_users``: one row per api_users row under the key user_id (no dedup)."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    replace_table(_query_table(spark, tables_dir, DIM_USERS_QUERY), f"{warehouse}/dim_users")
    return spark.read.parquet(f"{warehouse}/dim_users")


STAR_DIMENSION_SQL = DIM_USERS_QUERY.format(table="api_users")


def star_fact(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Table ``fact_imports``: one fact with measure 1 per api_users row."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    replace_table(_query_table(spark, tables_dir, FACT_IMPORTS_QUERY), f"{warehouse}/fact_imports")
    return spark.read.parquet(f"{warehouse}/fact_imports")


STAR_FACT_SQL = FACT_IMPORTS_QUERY.format(table="api_users")


def current_user_rows(api_users: DataFrame) -> DataFrame:
    """Each id's row of the greatest import_date, with the number of distinct load days."""
    per_day = api_users.dropDuplicates(["id", "import_date"])
    latest = F.max(F.struct("import_date", *USER_ATTRIBUTES)).alias("_w")
    return per_day.groupBy("id").agg(latest, F.count(F.lit(1)).alias("n_loads")).select(
        "id", *[F.col(f"_w.{a}").alias(a) for a in USER_ATTRIBUTES],
        F.col("_w.import_date").alias("last_import_date"), "n_loads",
    )


def dim_users_current(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Table ``dim_users_current``: one current row per user from the load history."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    current = current_user_rows(_api_users(spark, tables_dir))
    dim = current.select(F.col("id").alias("user_id"), *USER_ATTRIBUTES, "last_import_date", "n_loads")
    replace_table(dim, f"{warehouse}/dim_users_current")
    return spark.read.parquet(f"{warehouse}/dim_users_current")


DIM_USERS_CURRENT_SQL = """
SELECT id AS user_id, name, username, email, city, import_date AS last_import_date,
       count(DISTINCT import_date) OVER (PARTITION BY id) AS n_loads
FROM api_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY import_date DESC) = 1
"""


def dim_users_scd2(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Table ``dim_users_history``: one row per period of unchanged user attributes."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    periods = version_periods(_api_users(spark, tables_dir), "id", "import_date", USER_ATTRIBUTES)
    history = periods.select(
        F.col("id").alias("user_id"), "valid_from", "valid_to", "is_current", *USER_ATTRIBUTES
    )
    replace_table(history, f"{warehouse}/dim_users_history")
    return spark.read.parquet(f"{warehouse}/dim_users_history")


_SQL_FLAGGED_LOADS = """
WITH loads AS (SELECT DISTINCT id, import_date, name, username, email, city FROM api_users),
flagged AS (
  SELECT *, lag(import_date) OVER w AS prev_date,
         lag(name) OVER w AS p_name, lag(username) OVER w AS p_username,
         lag(email) OVER w AS p_email, lag(city) OVER w AS p_city
  FROM loads WINDOW w AS (PARTITION BY id ORDER BY import_date)),
marked AS (
  SELECT *, prev_date IS NULL AS is_first,
         prev_date IS NOT NULL AND (name IS DISTINCT FROM p_name OR username IS DISTINCT FROM p_username
           OR email IS DISTINCT FROM p_email OR city IS DISTINCT FROM p_city) AS is_change
  FROM flagged)
"""

DIM_USERS_SCD2_SQL = _SQL_FLAGGED_LOADS + """
SELECT id AS user_id, import_date AS valid_from,
       lead(import_date) OVER (PARTITION BY id ORDER BY import_date) AS valid_to,
       lead(import_date) OVER (PARTITION BY id ORDER BY import_date) IS NULL AS is_current,
       name, username, email, city
FROM marked WHERE is_first OR is_change
"""


def user_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (id, import_date) classified as new, changed or unchanged."""
    return classify_changes(_api_users(spark, tables_dir), "id", "import_date", USER_ATTRIBUTES)


USER_CHANGES_BETWEEN_LOADS_SQL = _SQL_FLAGGED_LOADS + """
SELECT id, import_date,
       CASE WHEN is_first THEN 'new' WHEN is_change THEN 'changed' ELSE 'unchanged' END AS change
FROM marked
"""


def user_city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How users move: per (from_city, to_city), the number of loads whose city differs from
    the same user's previous load (exact repeats collapse; null is a city value, and text is
    compared as stored). The window is per user, whose distinct loads are one per day."""
    loads = _api_users(spark, tables_dir).select("id", "import_date", "city").distinct()
    w = Window.partitionBy("id").orderBy("import_date")
    with_previous = loads.select(
        "city", F.lag("city").over(w).alias("from_city"), F.lag("import_date").over(w).alias("prev")
    )
    moves = with_previous.filter(F.col("prev").isNotNull() & ~F.col("city").eqNullSafe(F.col("from_city")))
    return moves.groupBy("from_city", F.col("city").alias("to_city")).agg(
        F.count(F.lit(1)).alias("n_moves")
    )


USER_CITY_MOVES_SQL = """
WITH loads AS (SELECT DISTINCT id, import_date, city FROM api_users),
prev AS (SELECT city, lag(city) OVER w AS from_city, lag(import_date) OVER w AS prev_date
         FROM loads WINDOW w AS (PARTITION BY id ORDER BY import_date))
SELECT from_city, city AS to_city, count(*) AS n_moves FROM prev
WHERE prev_date IS NOT NULL AND city IS DISTINCT FROM from_city
GROUP BY from_city, city
"""


def load_quality_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows loaded, and rows with a missing e-mail, a malformed e-mail, a
    missing city and an empty or blank city, to watch the quality of the user source."""
    users = _api_users(spark, tables_dir)
    problem = email_problem("email")
    city = strip_ws("city")
    return users.groupBy("import_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(problem == "missing").alias("n_email_missing"),
        F.count_if(problem == "malformed").alias("n_email_malformed"),
        F.count_if(F.col("city").isNull()).alias("n_city_missing"),
        F.count_if(city == "").alias("n_city_blank"),
    )


LOAD_QUALITY_PER_DAY_SQL = """
SELECT import_date, count(*) AS n_rows,
       count(*) FILTER (WHERE email IS NULL) AS n_email_missing,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(
           regexp_replace(email, '^\\s+|\\s+$', '', 'g'), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')) AS n_email_malformed,
       count(*) FILTER (WHERE city IS NULL) AS n_city_missing,
       count(*) FILTER (WHERE regexp_replace(city, '^\\s+|\\s+$', '', 'g') = '') AS n_city_blank
FROM api_users GROUP BY import_date
"""


def imports_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows loaded and distinct users loaded."""
    return _api_users(spark, tables_dir).groupBy("import_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_users")
    )


IMPORTS_PER_DAY_SQL = """
SELECT import_date, count(*) AS n_rows, count(DISTINCT id) AS n_users FROM api_users GROUP BY import_date
"""


def approx_distinct_users_per_day(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Per load day: exact rows and a HyperLogLog++ estimate of distinct users."""
    return _api_users(spark, tables_dir).groupBy("import_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id", rsd).alias("n_users_est")
    )


def _city_key(city: str) -> F.Column:
    key = F.lower(strip_ws(city))
    return F.when(key != "", key)


def users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per city of their most recent load; city compared trimmed and lower-cased.
    Each user's current city comes from one partial aggregation by user id."""
    current = _api_users(spark, tables_dir).groupBy("id").agg(
        F.max(F.struct("import_date", "city")).alias("_current")
    )
    return current.groupBy(_city_key("_current.city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_users")
    )


USERS_PER_CITY_SQL = """
SELECT nullif(lower(trim(city)), '') AS city, count(*) AS n_users FROM (
  SELECT * FROM api_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY import_date DESC) = 1)
GROUP BY 1
"""


def star_join_imports_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import facts joined to each user's current dimension row, counted per city.

    Facts and the current dimension row are both per user, so one aggregation by user id
    gives each user's fact count and current city (a partial aggregation: the few users
    holding many facts never gather in one task), and a second one sums them per city. The
    fact-to-dimension join is thereby done inside the first aggregation.
    """
    per_user = _api_users(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.max(F.struct("import_date", "city")).alias("_current"),
    )
    return per_user.groupBy(F.col("_current.city").alias("city")).agg(
        F.sum("n_facts").cast("bigint").alias("n_imports"), F.count(F.lit(1)).alias("n_users")
    )


STAR_JOIN_IMPORTS_BY_CITY_SQL = """
WITH dim AS (SELECT id, city FROM api_users
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY import_date DESC) = 1)
SELECT d.city, count(*) AS n_imports, count(DISTINCT f.id) AS n_users
FROM api_users f JOIN dim d ON f.id = d.id GROUP BY d.city
"""


def export_user_lines(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    run_at: str | dt.datetime | None = None,
) -> DataFrame:
    """One text line per loaded user, ``<name> exported <run timestamp>``, written as UTF-8
    text files into a replaced folder. The timestamp is resolved once per run (default:
    midnight of the run date). A failing write raises."""
    output = output or new_run_dir(spark, "export_user_lines")
    if run_at is None:
        run_at = dt.datetime.combine(resolve_run_date(spark, None), dt.time())
    if isinstance(run_at, str):
        run_at = dt.datetime.fromisoformat(run_at)
    stamp = run_at.strftime("%Y-%m-%dT%H:%M:%S")
    lines = _api_users(spark, tables_dir).select(
        F.concat(F.col("name"), F.lit(f" exported {stamp}")).alias("value")
    )
    write_text(lines, output)
    return spark.read.text(output)


EXPORT_USER_LINES_SQL = "SELECT name || ' exported 2025-07-01T00:00:00' AS value FROM api_users"
