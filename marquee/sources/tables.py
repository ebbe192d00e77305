"""Reading the raw tables of the movie catalog and user import.

Each raw table is one Parquet dataset named ``<name>.parquet`` inside a tables folder. Reads
are lazy and columnar, so a job that selects a few columns or filters rows gets column pruning
and predicate pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 22 columns of a movie catalog export, in export order.
MOVIE_SCHEMA = StructType(
    [
        StructField("title_id", StringType()),
        StructField("title", StringType()),
        StructField("original_title", StringType()),
        StructField("year", IntegerType()),
        StructField("date_published", StringType()),
        StructField("genre", StringType()),
        StructField("duration", StringType()),
        StructField("country", StringType()),
        StructField("language", StringType()),
        StructField("director", StringType()),
        StructField("writer", StringType()),
        StructField("production_company", StringType()),
        StructField("actors", StringType()),
        StructField("description", StringType()),
        StructField("avg_vote", StringType()),
        StructField("votes", LongType()),
        StructField("budget", StringType()),
        StructField("gross_income", StringType()),
        StructField("metascore", DoubleType()),
        StructField("reviews_from_users", DoubleType()),
        StructField("reviews_from_critics", DoubleType()),
        StructField("updated_at", TimestampType()),
    ]
)
MOVIE_COLUMNS = [f.name for f in MOVIE_SCHEMA.fields]

USER_API_PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

LANDING_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_movie_export(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    multi_line: bool = True,
    null_value: str = "NA",
    columns: list[str] | None = None,
) -> DataFrame:
    """Read ``columns`` (default all) of a movie catalog export with their declared types, so
    there is no inference pass.

    Columns are found by their names in the header, in any order; others are ignored, and a
    missing one raises. All files of a folder must have the same header.

    CSV is read with a header and RFC 4180 quoting (``escape='"'``). ``multi_line`` keeps
    quoted line breaks inside a field, at the price of reading each file in one task; turn it
    off for exports known to have none, so large files split. Empty fields and ``null_value``
    read as null. Any other format (``parquet``, ``orc``, ``json``) is read as is.
    """
    columns = columns or MOVIE_COLUMNS
    if fmt != "csv":
        return spark.read.format(fmt).load(path).select(*columns)
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    header = reader.csv(path).columns
    if missing := [c for c in columns if c not in header]:
        raise ValueError(f"the export at {path} has no column {', '.join(missing)}")
    known = {f.name: f for f in MOVIE_SCHEMA.fields}
    return (
        reader.schema(StructType([known.get(c, StructField(c, StringType())) for c in header]))
        .option("enforceSchema", False)
        .option("nullValue", null_value)
        .option("timestampFormat", "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS][XXX]")
        .option("mode", "FAILFAST")
        .csv(path)
        .select(*columns)
    )
