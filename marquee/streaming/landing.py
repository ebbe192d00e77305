"""Streaming ingest of movie CSV exports as they appear in a landing folder.

The file stream source (``binaryFile``) records every file it has handed out in the query's
checkpoint, so each file is processed exactly once across stops and restarts. Each
micro-batch is parsed by the same rules as the batch ingest and written to
``bronze_movies/epoch=<n>`` (and the quarantine likewise), replaced if the epoch is replayed,
so a file's rows never appear twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql import functions as F

from marquee.streaming import ANY_AGE
from marquee.sources.landing import parse_csv_exports, quarantined_exports, typed_export_rows
from marquee.session import path_exists
from marquee.sources.tables import MOVIE_COLUMNS, MOVIE_SCHEMA

#: The size of a micro-batch unless the caller sets a number of files. Each batch costs planning and
#: commits of its own, so a backlog of many small exports must not become as many batches.
BYTES_PER_BATCH = 1 << 30

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def typed_export_rows_schema():
    """The schema of ingested rows: source_path, then the catalog's columns."""
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType([StructField("source_path", StringType()), *MOVIE_SCHEMA.fields])


def _relative_path(path_col: str, root: str):
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "", root.rstrip("/"))
    return F.regexp_replace(F.col(path_col), "^.*?" + re.escape(bare) + "/", "")


def landing_ingest_writer(
    spark: SparkSession,
    landing_root: str,
    checkpoint_dir: str,
    warehouse: str,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """The landing ingest as an unstarted stream writer over an existing ``landing_root``;
    pick a trigger and start it (see :func:`run_landing_ingest`).

    A micro-batch takes ``files_per_batch`` files, or by default about ``BYTES_PER_BATCH`` bytes."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", ANY_AGE)
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    files = reader.load(landing_root).select(
        _relative_path("path", landing_root).alias("path"), "modificationTime", "content"
    )

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        # Parsed once for both writes; a failed epoch is replayed from its files, so a
        # persisted (not checkpointed) parse is enough here.
        parsed = parse_csv_exports(batch).persist()
        try:
            typed_export_rows(parsed).write.mode("overwrite").parquet(
                f"{warehouse}/bronze_movies/epoch={epoch_id}"
            )
            quarantined_exports(parsed).write.mode("overwrite").parquet(
                f"{warehouse}/bronze_movies_quarantine/epoch={epoch_id}"
            )
        finally:
            parsed.unpersist()

    return files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)


def run_landing_ingest(
    spark: SparkSession,
    landing_root: str,
    checkpoint_dir: str,
    warehouse: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest every ``.csv`` export under ``landing_root`` once; returns the bronze rows.

    ``source_path`` is the file's path relative to ``landing_root``. Processes what has
    landed, stops, and returns every row ingested so far.
    """
    if not path_exists(spark, landing_root):
        # Nothing has landed yet, not even the folder.
        return spark.createDataFrame([], typed_export_rows_schema())
    query = landing_ingest_writer(spark, landing_root, checkpoint_dir, warehouse, files_per_batch).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    bronze = f"{warehouse}/bronze_movies"
    if not path_exists(spark, bronze):
        # No export has arrived yet.
        return spark.createDataFrame([], typed_export_rows_schema())
    return spark.read.parquet(bronze).select("source_path", *MOVIE_COLUMNS)
