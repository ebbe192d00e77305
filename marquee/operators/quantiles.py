"""Exact quantiles without gathering a column or a group in one task.

Spark's ``percentile`` keeps a map of every distinct value in one aggregation buffer, so an
exact quantile over a column or group with many distinct values ends in a single task
holding them all. Here instead:

1. rows become counts per (group, value) in a partial aggregation, which collapses repeats;
2. those distinct values are range-partitioned, so a group with many of them spreads over
   many tasks, and the counts before each value are added up inside each partition (Arrow
   batches, one pass);
3. each partition is offset by the counts of the partitions before it (a table with one row
   per partition and group), which gives every distinct value its global rank range;
4. for each probability the values at the two ranks around ``p * (n - 1)`` are picked and
   interpolated linearly, as pandas' ``describe`` does.

:func:`rank_values` does the first three steps within groups, :func:`ranked_value_counts` for whole
columns (the group is the column name), and :func:`quantiles_from_ranked` the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.functions.numbers import nan_to_null
from marquee.session import ensure_checkpoint_dir

# A quantile target table (groups x probabilities x 2 rows) up to this size is broadcast.
TARGETS_BROADCAST_ROWS = 200_000


def _running_counts(group_cols: list[str]):
    """Counts of earlier values of the same group within each sorted partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: dict = {}
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[group_cols].astype(object).where(batch[group_cols].notna(), None)
            key_tuples = list(zip(*[keys[c] for c in group_cols]))
            inclusive = batch.groupby(group_cols, sort=False, dropna=False)["n"].cumsum()
            start = pd.Series([carry.get(k, 0) for k in key_tuples], index=batch.index, dtype="int64")
            before = inclusive - batch["n"] + start
            carry.update(zip(key_tuples, (before + batch["n"]).tolist()))
            yield batch.assign(before_in_part=before.astype("int64"))

    return run


def _same(cols: list[str], left: str, right: str) -> Column:
    """Null-safe equality of ``cols`` between frames aliased ``left`` and ``right``."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols],
    )


def rank_values(
    values: DataFrame, group_cols: list[str], value_col: str, num_partitions: int | None = None
) -> DataFrame:
    """group_cols, v, n, first_rank: each distinct non-null value of ``value_col`` within its
    group, its row count and the 0-based rank of its first row in ascending order. The
    result has one row per distinct (group, value); the sorted counts under it are
    checkpointed, so later passes never repeat the scan or the sort."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        values.select(*group_cols, F.col(value_col).alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy(*group_cols, "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sorted_counts = (
        counts.repartitionByRange(num_partitions, *group_cols, "v")
        .sortWithinPartitions(*group_cols, "v")
        .withColumn("_part", F.spark_partition_id())
    )
    schema = StructType([*sorted_counts.schema.fields, StructField("before_in_part", LongType())])
    ranked = sorted_counts.mapInPandas(_running_counts(group_cols), schema).checkpoint(eager=True)
    per_part = ranked.groupBy("_part", *group_cols).agg(F.sum("n").alias("part_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", *group_cols, F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("offset")
    )
    placed = ranked.alias("r").join(
        offsets.alias("o"), (F.col("r._part") == F.col("o._part")) & _same(group_cols, "r", "o")
    )
    return placed.select(
        *[F.col(f"r.{c}").alias(c) for c in group_cols],
        F.col("r.v").alias("v"),
        F.col("r.n").alias("n"),
        (F.col("o.offset") + F.col("r.before_in_part")).alias("first_rank"),
    )


def quantiles_from_ranked(ranked: DataFrame, group_cols: list[str], probabilities: list[float]) -> DataFrame:
    """group_cols, p, value for every group present in ``ranked`` (see :func:`rank_values`)."""
    totals = ranked.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    targets = (
        totals.select(*group_cols, F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("p"), "total")
        .select(*group_cols, "p", (F.col("p") * (F.col("total") - 1)).alias("pos"))
        .select(
            *group_cols, "p", "pos",
            F.explode(F.array(F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint"))).alias("rank"),
        )
    )
    if targets.count() <= TARGETS_BROADCAST_ROWS:
        targets = F.broadcast(targets)
    hits = ranked.alias("r").join(
        targets.alias("t"),
        _same(group_cols, "r", "t")
        & (F.col("t.rank") >= F.col("r.first_rank"))
        & (F.col("t.rank") < F.col("r.first_rank") + F.col("r.n")),
    ).select(*[F.col(f"t.{c}").alias(c) for c in group_cols], "t.p", "t.pos", "t.rank", "r.v")
    lo_hi = hits.groupBy(*group_cols, "p", "pos").agg(
        F.min_by("v", "rank").alias("lo"), F.max_by("v", "rank").alias("hi"), F.min("rank").alias("lo_rank")
    )
    value = F.col("lo") + (F.col("pos") - F.col("lo_rank")) * (F.col("hi") - F.col("lo"))
    return lo_hi.select(*group_cols, "p", value.alias("value"))


def ranked_value_counts(df: DataFrame, columns: list[str], num_partitions: int | None = None) -> DataFrame:
    """column_name, v, n, first_rank for each distinct non-null, non-NaN value of each of
    ``columns`` (as DOUBLE), from one scan of ``df``."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(f"`{c}`")).cast("double").alias("v"))
            for c in columns
        ]
    )
    return rank_values(df.select(F.inline(pairs)), ["column_name"], "v", num_partitions)
