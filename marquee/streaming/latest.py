"""Keeping the latest row per key while rows arrive.

Every micro-batch writes its own latest rows to a folder of its number, which a repeated batch replaces.
Reading takes the latest row per key over all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.operators.latest import latest_per_key
from marquee.session import path_exists


def latest_writer(path: str, keys: list[str], order: list[str], values: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's latest rows; ``values`` holds ``order`` too."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        latest_per_key(batch, keys, order, values).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def read_latest(
    spark: SparkSession, path: str, keys: list[str], order: list[str], values: list[str], schema: StructType | str
) -> DataFrame:
    """The latest row per key of all batches, with the columns of ``schema``; no rows before the first one."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return latest_per_key(spark.read.parquet(path), keys, order, values).select(*empty.columns)
