"""Table sinks: plain replacement, and versioned tables whose replacement is one commit.

A *versioned table* is a folder with a full snapshot per version, named by a number. A snapshot is
written beside them and then renamed to the next number, which fails if another writer took it, so
readers never see a table half written or empty, and no update is lost. Old snapshots are kept; they
are what makes a reader that started earlier safe. This needs a file system whose rename is atomic,
such as HDFS.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from marquee.session import ensure_checkpoint_dir


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    reads_target: bool = False,
) -> None:
    """Replace the table at ``path`` with ``df``.

    When ``df`` is computed from the table it replaces, pass ``reads_target=True``: the rows
    are first materialized in a reliable checkpoint, because an overwrite deletes the old
    files before the new ones are written.
    """
    if reads_target:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the newest snapshot of the versioned table at ``path``; 0 if it has none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(_snapshots(path))
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return max((int(s.getPath().getName()) for s in fs.listStatus(folder)), default=0) if fs.exists(folder) else 0


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The current content of the versioned table at ``path``, or None when it has none."""
    version = current_version(spark, path)
    return spark.read.parquet(f"{_snapshots(path)}/{version}") if version else None


def commit_table(df: DataFrame, path: str, base: int | None = None) -> int:
    """Write ``df`` as the next snapshot of the versioned table at ``path`` and return its number.

    ``base`` is the version that ``df`` was made from (by default the current one when the call starts).
    If another writer has committed since then, this raises, and the table stays as that writer left it."""
    spark = df.sparkSession
    version = (current_version(spark, path) if base is None else base) + 1
    written = f"{path.rstrip('/')}/unfinished/{uuid.uuid4().hex}"
    df.write.parquet(written)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(written), hadoop.Path(f"{_snapshots(path)}/{version}")
    conf = spark._jsc.hadoopConfiguration()
    source.getFileSystem(conf).mkdirs(target.getParent())
    files = hadoop.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(source, target, no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception):
            raise
        raise RuntimeError(f"{path} has a newer version than {version - 1}") from error
    return version
