"""Ranking within groups.

* :func:`top_n_per_group` keeps the best ``n`` rows of each group with a ranking window and
  a rank filter. Catalyst turns the filter into a ``WindowGroupLimit`` on both sides of the
  shuffle, so each map task sends only the first ``n`` ranks of each group and a hot group
  costs nothing.
* :func:`number_within_groups` numbers *every* row of its group. A window partitioned by the
  group would put a whole hot group (say one year with a third of the rows) into one task, so
  this numbers rows with a range-partitioned global sort instead: the hot group is spread over
  many partitions, each partition numbers its rows locally, and a small table of per-partition
  counts supplies each partition's offset within the group. A row id as the last sort key
  lets even a run of identical rows be cut between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}

# A table of per-partition group counts up to this many rows is broadcast to the join that
# adds offsets; above it the join shuffles.
OFFSETS_BROADCAST_ROWS = 200_000


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
    ranker: str = "row_number",
    keep_rank: bool = True,
) -> DataFrame:
    """Rows ranked ``1..n`` within each group by ``order``; ``ranker`` decides ties
    (``row_number`` numbers them apart, ``rank`` and ``dense_rank`` let them share)."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, RANKERS[ranker]().over(window))
    kept = ranked.filter(F.col(rank_col) <= n)
    return kept if keep_rank else kept.drop(rank_col)


def _null_safe_match(cols: list[str]) -> Column:
    """Null-safe equality of ``cols`` between the frames aliased ``l`` and ``r``."""
    if not cols:
        return F.lit(True)
    return F.expr(" AND ".join(f"l.`{c}` <=> r.`{c}`" for c in cols))


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out_col: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 1, 2, ... within each group in ``order``, without gaps.

    Rows tied on every ``order`` key take consecutive numbers in any order. The sorted rows
    are materialized in a reliable checkpoint, so the two passes over them see the same
    partitions, and a lost executor does not change the numbering.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = max(df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The last sort key is a row id taken at the scan, so a run of rows tied on every key
    # (say one row copied a third of all times) can still be cut between partitions.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    sort_keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order) + [F.col("_tie")]
    sorted_rows = (
        tagged.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # With no group columns this window has one partition, but its input has only one row
    # per range partition.
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Small (at most partitions + groups rows): materialized once, so sizing it and joining
    # it do not scan the sorted rows twice.
    offsets = offsets.select("_part", *group_cols, "_first", "_offset").checkpoint(eager=True)
    if offsets.count() <= OFFSETS_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = sorted_rows.alias("l").join(
        offsets.alias("r"),
        (F.col("l._part") == F.col("r._part")) & _null_safe_match(group_cols),
    )
    numbered = joined.select(
        "l.*", (F.col("l._seq") - F.col("r._first") + F.col("r._offset") + 1).alias(out_col)
    )
    return numbered.drop("_part", "_seq", "_tie")
