"""Walking a parent-pointer forest (employees and their managers) with joins.

* :func:`chain_tops` finds, for every node, the end of its chain of parents and the number
  of steps to it by *pointer jumping*: each round every unfinished node jumps to its
  pointer's pointer and adds its pointer's distance, so chains of any length finish in about
  log2(depth) rounds of one join each. Nothing depends on a fixed number of steps.
* :func:`subtree_sizes` counts every node's direct and transitive children by the same jumps:
  after round k a node knows its descendants less than 2**k levels down, and gets those of the
  next 2**k levels from the nodes that point at it. Each round is a partial aggregation by
  pointer and a join on the unique node id, again about log2(depth) of them.

Rounds are driven from the Python driver, but no row passes through it: each round is one
distributed job, and its result is cut from the lineage with a reliable checkpoint. A hot
pointer (many nodes sharing one manager or ancestor) is joined through
:func:`marquee.operators.joins.lookup_join`, which serves hot keys by a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import HOT_KEY_ROWS, lookup_join
from marquee.session import ensure_checkpoint_dir


def chain_tops(
    nodes: DataFrame,
    id_col: str = "id",
    parent_col: str = "parent",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """id, top_id, depth (INT), broken for every node.

    A chain ends at a node whose parent is null (``broken`` false) or whose parent is not a
    node (``broken`` true); that node is its own top at depth 0. The forest must be acyclic.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = edges.select(F.col("id").alias("known_id")).distinct()
    n_nodes = edges.count()
    classified = lookup_join(
        edges, known, "parent", "known_id", how="left", hot_key_rows=hot_key_rows, many_rows=n_nodes
    )
    ends_here = F.col("parent").isNull() | F.col("known_id").isNull()
    state = classified.select(
        "id",
        F.when(ends_here, F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(ends_here, F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        ends_here.alias("done"),
        (F.col("parent").isNotNull() & F.col("known_id").isNull()).alias("broken"),
    ).checkpoint(eager=True)

    while (n_active := state.filter(~F.col("done")).count()) > 0:
        active = state.filter(~F.col("done"))
        target = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
        jumped = lookup_join(
            active, target, "ptr", "t_id", hot_key_rows=hot_key_rows, many_rows=n_active
        ).select(
            "id",
            F.col("t_ptr").alias("ptr"),
            (F.col("depth") + F.col("t_depth")).alias("depth"),
            F.col("t_done").alias("done"),
            F.col("t_broken").alias("broken"),
        )
        state = state.filter(F.col("done")).unionByName(jumped).checkpoint(eager=True)

    return state.select(
        "id", F.col("ptr").alias("top_id"), F.col("depth").cast("int").alias("depth"), "broken"
    )


def subtree_sizes(
    nodes: DataFrame,
    id_col: str = "id",
    parent_col: str = "parent",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """id, n_direct, n_total: children, and all descendants at any depth, of every node.

    A node whose parent is not a node counts for no one. The forest must be acyclic.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    # ptr: the ancestor 2**k levels up, null above the top; size: the node and its descendants
    # less than 2**k levels down.
    state = nodes.select(
        F.col(id_col).alias("id"),
        F.col(parent_col).alias("ptr"),
        F.lit(1).cast("bigint").alias("size"),
        F.lit(None).cast("bigint").alias("n_direct"),
    ).checkpoint(eager=True)

    while (n_active := state.filter(F.col("ptr").isNotNull()).count()) > 0:
        active = state.filter(F.col("ptr").isNotNull())
        gained = active.groupBy(F.col("ptr").alias("id")).agg(
            F.sum("size").alias("gain"), F.count(F.lit(1)).alias("pointing")
        )
        target = state.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"))
        jumped = lookup_join(
            active, target, "ptr", "t_id", how="left", hot_key_rows=hot_key_rows, many_rows=n_active
        ).select("id", F.col("t_ptr").alias("ptr"), "size", "n_direct")
        state = (
            state.filter(F.col("ptr").isNull())
            .unionByName(jumped)
            .join(gained, "id", "left")
            .select(
                "id",
                "ptr",
                (F.col("size") + F.coalesce("gain", F.lit(0))).alias("size"),
                # In the first round, the nodes pointing here are the children.
                F.coalesce("n_direct", "pointing", F.lit(0)).alias("n_direct"),
            )
            .checkpoint(eager=True)
        )

    return state.select(
        "id",
        F.coalesce("n_direct", F.lit(0)).cast("bigint").alias("n_direct"),
        (F.col("size") - 1).alias("n_total"),
    )
