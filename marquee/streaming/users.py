"""Streaming the users API: responses arrive as Parquet files of recorded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marquee.sources.api_pages import rejected_pages, user_records
from marquee.sources.tables import USER_API_PAGE_SCHEMA
from marquee.streaming import ANY_AGE
from marquee.streaming.latest import latest_writer, read_latest

USER_STATE = "id BIGINT, name STRING, username STRING, email STRING, city STRING, fetched_at TIMESTAMP"


ORDER = ["fetched_at", "page_id", "pos"]
VALUES = ["name", "username", "email", "city", "fetched_at", "page_id", "pos"]


def users_latest_writer(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    quarantine_dir: str,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """The latest-profile upsert as an unstarted stream writer; pick a trigger and start it
    (see :func:`run_users_latest` for what each micro-batch does)."""
    reader = spark.readStream.schema(USER_API_PAGE_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(source_dir)

    write = latest_writer(table_path, ["id"], ORDER, VALUES)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rejected_pages(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/epoch={epoch_id}")
        write(user_records(batch), epoch_id)

    return pages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)


def run_users_latest(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    quarantine_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest profile per user in a keyed table while pages arrive.

    Per id the record with the greatest (fetched_at, page_id, position) wins over everything
    seen so far, so a late page with an older fetch never overwrites newer data; each
    micro-batch writes only its own rows. Rejected pages of each micro-batch go to
    ``quarantine_dir/epoch=<n>``, replaced on a replay. Processes what has arrived, stops, and
    returns the current table.
    """
    writer = users_latest_writer(
        spark, source_dir, checkpoint_dir, table_path, quarantine_dir, files_per_batch
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_latest(spark, table_path, ["id"], ORDER, VALUES, USER_STATE)
