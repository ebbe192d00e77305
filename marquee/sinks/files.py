"""File sinks: CSV and text folders, and object copies with a manifest."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.session import qualified_path


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with CSV part files, each with a header.

    Fields with commas, quotes or line breaks are quoted with doubled quotes (RFC 4180),
    leading or trailing spaces are kept and timestamps keep microseconds and their offset, so
    values read back exactly.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_csv_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with UTF-8 text files, one line per row of the single
    string column of ``df``. Any failure of the write raises."""
    if len(df.columns) != 1:
        raise ValueError("write_text needs exactly one string column")
    df.write.mode("overwrite").text(path)


COPY_RESULT_SCHEMA = StructType(
    [
        StructField("object_key", StringType()),
        StructField("n_bytes", LongType()),
        StructField("checksum", StringType()),
        StructField("status", StringType()),
    ]
)


def _normalize_root(root: str) -> str:
    # Hadoop writes local URIs as file:/x; pyarrow expects file:///x.
    if root.startswith("file:") and not root.startswith("file://"):
        return "file://" + root[len("file:"):]
    if root.startswith("s3a://"):
        return "s3://" + root[len("s3a://"):]
    return root


def store_options(settings: dict[str, str]) -> dict:
    """Options of ``pyarrow.fs.S3FileSystem`` for the store that ``fs.s3a.*`` settings describe."""
    endpoint = settings.get("fs.s3a.endpoint") or ""
    secure = settings.get("fs.s3a.connection.ssl.enabled", "true") == "true"
    options = {
        "access_key": settings.get("fs.s3a.access.key"),
        "secret_key": settings.get("fs.s3a.secret.key"),
        "session_token": settings.get("fs.s3a.session.token"),
        "region": settings.get("fs.s3a.endpoint.region"),
        "endpoint_override": endpoint.split("://")[-1] or None,
        "scheme": endpoint.split("://")[0] if "://" in endpoint else "https" if secure else "http",
        "force_virtual_addressing": bool(endpoint) and settings.get("fs.s3a.path.style.access") != "true",
    }
    return {name: value for name, value in options.items() if value is not None}


def _store_settings(spark: SparkSession) -> dict[str, str]:
    conf = spark._jsc.hadoopConfiguration()
    names = ("endpoint", "endpoint.region", "connection.ssl.enabled", "path.style.access", "access.key", "secret.key", "session.token")
    found = {f"fs.s3a.{name}": conf.get(f"fs.s3a.{name}") for name in names}
    return {name: value for name, value in found.items() if value}


def _copier(dest_root: str, settings: dict[str, str]):
    def copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        root = _normalize_root(dest_root)
        if root.startswith("s3://"):
            filesystem, base = pafs.S3FileSystem(**store_options(settings)), root[len("s3://"):]
        else:
            filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            statuses = []
            for key, content in zip(batch["object_key"], batch["content"]):
                target = f"{base.rstrip('/')}/{key}"
                try:
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    # Writing the whole object in one stream and overwriting on a retry
                    # keeps the copy idempotent.
                    with filesystem.open_output_stream(target) as out:
                        out.write(bytes(content) if content is not None else b"")
                    statuses.append("copied")
                except Exception:
                    logging.getLogger(__name__).exception("copy of %s failed", key)
                    statuses.append("failed")
            yield pd.DataFrame(
                {
                    "object_key": batch["object_key"],
                    "n_bytes": batch["n_bytes"],
                    "checksum": batch["checksum"],
                    "status": statuses,
                }
            )

    return copy_batches


def copy_objects(files: DataFrame, dest_root: str, prefix: str = "raw_data/") -> DataFrame:
    """Copy every file of ``files`` (``path, content``) unchanged to ``dest_root/prefix/path``.

    The copy runs inside the tasks (``pyarrow.fs`` handles local, HDFS and S3 roots); bytes
    never travel through the driver. A root without a scheme is resolved the way Spark
    resolves it (the cluster's default file system). Returns a lazy manifest: object_key, n_bytes, the
    lower-case hex SHA-256 of the content (computed in the JVM) and status, ``copied`` or
    ``failed``; one failed copy does not stop the others. Materialize the manifest once.
    """
    dest_root = qualified_path(files.sparkSession, dest_root)
    prepared = files.select(
        F.concat(F.lit(prefix), F.col("path")).alias("object_key"),
        F.col("content"),
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.sha2(F.coalesce(F.col("content"), F.lit(b"").cast("binary")), 256).alias("checksum"),
    )
    return prepared.mapInPandas(_copier(dest_root, _store_settings(files.sparkSession)), COPY_RESULT_SCHEMA)
