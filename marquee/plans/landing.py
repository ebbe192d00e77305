"""Jobs over the landing folder: inventory, raw copies, and ingesting landed exports.

The landing table has one row per file with its bytes. Every job keeps the files spread over
tasks; nothing is gathered on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import file_extension
from marquee.operators.inference import narrowest_type, type_bits
from marquee.operators.latest import latest_per_key
from marquee.plans.profiling import field_rule_checks
from marquee.session import ensure_checkpoint_dir, new_run_dir
from marquee.sinks.files import copy_objects
from marquee.sinks.tables import commit_table, current_version, read_versioned, replace_table
from marquee.sources.landing import (
    NULL_TOKENS,
    csv_exports,
    parse_csv_exports,
    parse_page_files,
    quarantined_exports,
    read_export_fields,
    typed_export_rows,
)
from marquee.sources.tables import MOVIE_COLUMNS, read_table


def _files(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files", columns)


def landing_manifest_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and empty files per lower-cased file extension."""
    files = _files(spark, tables_dir, ["path", "content"])
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    return files.groupBy(file_extension("path").alias("extension")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(size).cast("bigint").alias("n_bytes"),
        F.count_if(size == 0).alias("n_empty"),
    )


LANDING_MANIFEST_BY_KIND_SQL = """
WITH named AS (SELECT regexp_replace(path, '^.*/', '') AS name, octet_length(content) AS size
               FROM landing_files),
stems AS (SELECT regexp_replace(name, '^\\.', '') AS stem, size FROM named)
SELECT CASE WHEN contains(stem, '.') THEN lower(regexp_extract(stem, '\\.([^.]*)$', 1)) ELSE '' END
         AS extension,
       count(*) AS n_files, CAST(sum(size) AS BIGINT) AS n_bytes, count(*) FILTER (WHERE size = 0) AS n_empty
FROM stems GROUP BY 1
"""


def land_raw_files(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Copy every landed file unchanged to ``store_root/raw_data/<path>`` and return the
    manifest (object_key, n_bytes, checksum, status), which is written once next to the
    copies so the copy runs exactly once per job."""
    store_root = store_root or new_run_dir(spark, "object_store")
    manifest = copy_objects(_files(spark, tables_dir, ["path", "content"]), store_root)
    manifest_path = f"{store_root.rstrip('/')}/_manifests/raw_data"
    replace_table(manifest, manifest_path)
    return spark.read.parquet(manifest_path)


LAND_RAW_FILES_SQL = """
SELECT 'raw_data/' || path AS object_key, CAST(octet_length(content) AS BIGINT) AS n_bytes,
       sha256(content) AS checksum, 'copied' AS status
FROM landing_files
"""


def ingest_csv_exports(files: DataFrame, warehouse: str) -> str:
    """Parse landed CSV exports, append good rows to ``bronze_movies`` and bad files and rows
    to ``bronze_movies_quarantine``, both tagged with a new ``ingest_run`` id, which is
    returned.

    The parse runs once: its result is checkpointed before the two writes.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    run_id = uuid.uuid4().hex
    parsed = parse_csv_exports(files).checkpoint(eager=True)
    tag = F.lit(run_id).alias("ingest_run")
    typed_export_rows(parsed).select("*", tag).write.mode("append").parquet(
        f"{warehouse}/bronze_movies"
    )
    quarantined_exports(parsed).select("*", tag).write.mode("append").parquet(
        f"{warehouse}/bronze_movies_quarantine"
    )
    return run_id


def landing_csv_ingest(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Typed movie rows of every landed CSV export (with source_path); bad files and ragged
    rows go to the quarantine table."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    run_id = ingest_csv_exports(_files(spark, tables_dir, ["path", "content"]), warehouse)
    bronze = spark.read.parquet(f"{warehouse}/bronze_movies")
    return bronze.filter(F.col("ingest_run") == run_id).select("source_path", *MOVIE_COLUMNS)


def landing_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV export: records parsed, ragged records quarantined, whether the whole
    file was rejected as undecodable, and how many parsed records break each field rule of
    the catalog (invalid duration or vote, missing year, invalid publication date). One row
    per visible CSV file, empty ones too, so an operator sees which exports need a resend."""
    files = _files(spark, tables_dir, ["path", "content"])
    exports = csv_exports(files).select(F.col("path").alias("source_path"))
    parsed = parse_csv_exports(files)
    rules = field_rule_checks()
    ok = F.col("status") == "ok"
    per_file = parsed.withColumn("year", F.col("year").try_cast("int")).groupBy("source_path").agg(
        F.count_if(ok).alias("n_rows"),
        F.count_if(F.col("status") == "ragged").alias("n_ragged"),
        (F.count_if(F.col("status") == "undecodable") > 0).alias("undecodable"),
        *[F.count_if(ok & failed).alias(f"n_{rule}") for rule, failed, _ in rules],
    )
    report = exports.join(per_file, "source_path", "left")
    counts = ["n_rows", "n_ragged", *[f"n_{rule}" for rule, _, _ in rules]]
    return report.select(
        "source_path",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts[:2]],
        F.coalesce("undecodable", F.lit(False)).alias("undecodable"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts[2:]],
    )


def export_schemas(files: DataFrame) -> DataFrame:
    """The columns of every landed CSV export, by the names in its own header, with inferred types.

    One row per header column, ``known`` to the catalog or ``extra``, and one per catalog column that the
    header lacks (``missing``). ``n_present`` counts values that are neither empty nor ``NA``."""
    rows = read_export_fields(files)
    cells = rows.select("source_path", "record_no", F.posexplode("fields").alias("at", "text"))
    is_header = F.col("record_no") == 0
    value = F.when(~is_header & ~F.col("text").isin(*NULL_TOKENS), F.col("text"))
    columns = cells.groupBy("source_path", (F.col("at") + 1).alias("position")).agg(
        F.max(F.when(is_header, F.col("text"))).alias("column_name"),
        narrowest_type(F.bit_and(type_bits(value))).alias("data_type"),
        F.count(value).alias("n_present"),
    )
    status = F.when(F.col("column_name").isin(*MOVIE_COLUMNS), "known").otherwise("extra")
    found = columns.select("source_path", "position", "column_name", status.alias("status"), "data_type", "n_present")
    lacking = F.array_except(F.array(*map(F.lit, MOVIE_COLUMNS)), "fields")
    missing = rows.filter(is_header).select(
        "source_path",
        F.lit(None).cast("int").alias("position"),
        F.explode(lacking).alias("column_name"),
        F.lit("missing").alias("status"),
        F.lit(None).cast("string").alias("data_type"),
        F.lit(0).cast("bigint").alias("n_present"),
    )
    return found.unionByName(missing)


def landed_export_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landed export holds, matched with the catalog's columns, to notice drift before loading."""
    return export_schemas(_files(spark, tables_dir, ["path", "content"]))


def landing_json_pages_ingest(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """User rows of the API pages saved in the landing folder; files that are not a JSON
    array go to a quarantine table."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    ensure_checkpoint_dir(spark)
    # Read and parse the files once; the parsed rows serve both writes.
    parsed = parse_page_files(_files(spark, tables_dir, ["path", "content"])).checkpoint(eager=True)
    rejected = parsed.filter(~F.col("accepted")).select(
        "source_path", F.lit("not_a_json_array").alias("reason")
    )
    users = parsed.filter(F.col("accepted") & F.col("pos").isNotNull()).select(
        "source_path", "id", "name", "username", "email", "city"
    )
    replace_table(rejected, f"{warehouse}/landed_pages_quarantine")
    replace_table(users, f"{warehouse}/landed_users")
    return spark.read.parquet(f"{warehouse}/landed_users")


LANDING_JSON_PAGES_INGEST_SQL = """
WITH files AS (
  SELECT path AS source_path, decode(content) AS body FROM landing_files
  WHERE ends_with(path, '.json') AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')),
pages AS (
  SELECT source_path, body FROM files
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elements AS (
  SELECT source_path, json_extract(body, '$[' || (i - 1) || ']') AS u
  FROM pages, range(1, CAST(json_array_length(body) AS BIGINT) + 1) r(i))
SELECT source_path,
       TRY_CAST(json_extract_string(u, '$.id') AS BIGINT) AS id,
       json_extract_string(u, '$.name') AS name,
       json_extract_string(u, '$.username') AS username,
       json_extract_string(u, '$.email') AS email,
       json_extract_string(u, '$.address.city') AS city
FROM elements
"""


CATALOG_COLUMNS = [
    "title_id", "title", "year", "duration", "avg_vote", "votes", "reviews_from_users", "updated_at",
]


def merge_catalog(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed rows into the catalog: per title the greatest updated_at wins, and on an
    equal updated_at the landed row does. ``source`` says where the winner came from."""
    both = current.select(*CATALOG_COLUMNS, "source").unionByName(
        landed.select(*CATALOG_COLUMNS, F.lit("landing").alias("source"))
    )
    landing_first = (F.col("source") == "landing").cast("int")
    return latest_per_key(
        both, ["title_id"], ["updated_at", landing_first], [c for c in CATALOG_COLUMNS if c != "title_id"] + ["source"]
    )


def catalog_merge_landed_exports(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the rows of landed CSV exports into the versioned ``catalog`` table.

    When the warehouse has no catalog yet, it starts from the latest version of each title of
    the movie export. Reruns over the same files commit the same content.
    """
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    target = f"{warehouse}/catalog"
    base = current_version(spark, target)
    current = read_versioned(spark, target)
    if current is None:
        movies = read_table(spark, tables_dir, "movies", CATALOG_COLUMNS)
        current = latest_per_key(movies, ["title_id"], ["updated_at"], CATALOG_COLUMNS[1:]).withColumn(
            "source", F.lit("catalog")
        )
    ensure_checkpoint_dir(spark)
    parsed = parse_csv_exports(_files(spark, tables_dir, ["path", "content"])).checkpoint(eager=True)
    replace_table(quarantined_exports(parsed), f"{warehouse}/catalog_merge_quarantine")
    commit_table(merge_catalog(current, typed_export_rows(parsed)), target, base=base)
    return read_versioned(spark, target)
