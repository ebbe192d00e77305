"""A profile of the landed movie exports that grows with each new file.

Every export is read once. What is stored of it are counts and two sketches per column, which merge:
HyperLogLog for the number of distinct values and KLL for quantiles. The profile of all exports comes
from these alone, so it costs the same however long the exports are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType

from marquee.session import new_run_dir, path_exists
from marquee.sources.landing import csv_exports, parse_csv_exports, typed_export_rows
from marquee.sources.tables import MOVIE_COLUMNS, MOVIE_SCHEMA, read_table

QUANTILE_COLUMNS = ["year", "votes", "metascore", "reviews_from_users", "reviews_from_critics"]
# Standard error of the distinct counts about 0.8 percent; quantiles are off by 0.3 percent of the ranks.
HLL_LG_K = 14
KLL_K = 1000

STORED_SCHEMA = "source_path string, column_name string, n_rows bigint, n_missing bigint, distinct binary, quantiles binary"


def _column_profile(name: str) -> Column:
    """Counts and sketches of one column of typed rows, over the values that are not missing."""
    kind = MOVIE_SCHEMA[name].dataType
    value = F.nanvl(F.col(name), F.lit(None).cast("double")) if kind == DoubleType() else F.col(name)
    hashed = F.unix_micros(value) if kind == TimestampType() else value.cast("string")
    quantiles = F.lit(None).cast("binary")
    if name in QUANTILE_COLUMNS:
        quantiles = F.when(F.count(value) > 0, F.call_function("kll_sketch_agg_double", value.cast("double"), F.lit(KLL_K)))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count(value)).alias("n_missing"),
        F.hll_sketch_agg(hashed, HLL_LG_K).alias("distinct"),
        quantiles.alias("quantiles"),
    )


def profile_new_exports(files: DataFrame, store: str) -> int:
    """Add the profile of each export of ``files`` that ``store`` doesn't know yet; returns their number.

    Files are known by their paths. Of known ones only the path is read. One without any accepted row
    is remembered too. The new rows appear all at once, so a failed run is repeated by the next one."""
    spark = files.sparkSession
    new = csv_exports(files)
    if path_exists(spark, store):
        known = spark.read.schema(STORED_SCHEMA).parquet(store).select(F.col("source_path").alias("path")).distinct()
        new = new.join(known, "path", "left_anti")
    n_new = new.select("path").count()
    if n_new:
        rows = typed_export_rows(parse_csv_exports(new))
        profiles = rows.groupBy("source_path").agg(F.array(*map(_column_profile, MOVIE_COLUMNS)).alias("columns"))
        paths = new.select(F.col("path").alias("source_path"))
        paths.join(profiles, "source_path", "left").select("source_path", F.inline_outer("columns")).write.mode("append").parquet(store)
    return n_new


def stored_profile(spark: SparkSession, store: str) -> DataFrame:
    """One row per catalog column over all profiled exports: n_rows, n_missing, n_distinct and, for numbers,
    the quartiles p25, p50 and p75 (null without values)."""
    merged = spark.read.schema(STORED_SCHEMA).parquet(store).groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("n_distinct"),
        F.when(F.count("quantiles") > 0, F.call_function("kll_merge_agg_double", F.col("quantiles"))).alias("sketch"),
    )
    quartiles = F.array(*map(F.lit, (0.25, 0.5, 0.75)))
    found = merged.withColumn("q", F.when(F.col("sketch").isNotNull(), F.call_function("kll_sketch_get_quantile_double", "sketch", quartiles)))
    columns = spark.createDataFrame([(name,) for name in MOVIE_COLUMNS], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_missing", "n_distinct")]
    return columns.join(found, "column_name", "left").select(
        "column_name", *counts, *[F.col("q")[k].alias(name) for k, name in enumerate(("p25", "p50", "p75"))]
    )


def export_profile_incremental(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the stored profile up to date with the landing folder and return it."""
    store = store or new_run_dir(spark, "export_profiles")
    profile_new_exports(read_table(spark, tables_dir, "landing_files"), store)
    if not path_exists(spark, store):
        spark.createDataFrame([], STORED_SCHEMA).write.parquet(store)
    return stored_profile(spark, store)
