"""Intermediate results in the shared folder, so that lost executors cost a read, not a rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage and gives the optimizer the true size of the result."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
