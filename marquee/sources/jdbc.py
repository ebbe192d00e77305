"""Reading from and writing to a relational database through Spark's JDBC source.

Connection details (URL, user, password) come from the caller's configuration, never from
code. The JDBC driver jar of the database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _clean_sql(sql: str) -> str:
    # Spark wraps the text in a sub-query, where a trailing semicolon is a syntax error.
    return sql.strip().rstrip(";").strip()


def read_query(
    spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Run ``sql`` in the database and load its result (one connection, one partition).

    Put filters and limits into ``sql`` itself, so the database applies them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", _clean_sql(sql))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_in_id_ranges(
    spark: SparkSession,
    url: str,
    table_or_sql: str,
    column: str,
    num_slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table (or ``(sql) q``) in ``num_slices`` ranges of ``column`` at once.

    The bounds come from one small ``min``/``max`` query. Spark's partitioned JDBC read
    covers every row once: the first range also takes values below the lower bound and
    nulls, the last one everything above.
    """
    source = table_or_sql.strip()
    bounds = read_query(
        spark, url, f"SELECT min({column}) AS lo, max({column}) AS hi FROM {source}", properties
    ).first()
    lo, hi = bounds["lo"], bounds["hi"]
    props = dict(properties or {})
    if lo is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(
        url, source, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, num_slices), properties=props,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``table`` from all tasks in parallel (``overwrite`` replaces it).

    An overwrite drops the old rows before the new ones arrive, so materialize ``df`` first
    (for example with ``checkpoint``) when it is computed from the same table.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
