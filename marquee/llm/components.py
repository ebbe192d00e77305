"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b``. Returns ``node`` and ``component``; loops and null
    ends are ignored. Every pass points each node's neighbours at its smallest neighbour, first
    the larger ones, then the smaller ones, until no edge changes: a few passes for stars, a
    number growing with the logarithm of the size for chains. Hub nodes are only aggregated and
    joined, never gathered."""
    edges = saved(_directed(edges), label)
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _directed(
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        ).select("e.*")
        edges = saved(_directed(smaller), label)
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return (
        edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"), "a", "b")
        .filter("a <> b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
