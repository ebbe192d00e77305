"""Records that belong together because they share keys, directly or through other records.

:func:`linked_groups` first ties every record to the smallest one with the same key, so a key with many
records gives as many links, never all pairs. :func:`connected_groups` then follows the links: every
record points at its smallest neighbour, the chains of pointers are walked by
:func:`marquee.operators.hierarchy.chain_tops` in about log2(length) joins, and the links that remain
between different tops start the next round. At least half of the linked tops go in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.hierarchy import chain_tops
from marquee.operators.joins import HOT_KEY_ROWS, lookup_join
from marquee.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``id`` and ``group_id``, the smallest id it is connected with, of every end of ``links``
    (columns ``a`` and ``b``). Links from an id to itself and links without an end are ignored."""
    ensure_checkpoint_dir(links.sparkSession)
    links = _between_different(links).checkpoint(eager=True)
    groups = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("group_id"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("nearest"))
        pointers = nearest.select("id", F.when(F.col("nearest") < F.col("id"), F.col("nearest")).alias("parent"))
        tops = chain_tops(pointers, hot_key_rows=hot_key_rows).select(F.col("id").alias("node"), F.col("top_id").alias("top"))
        moved = lookup_join(groups, tops, "group_id", "node", how="left", hot_key_rows=hot_key_rows)
        groups = moved.select("id", F.coalesce("top", "group_id").alias("group_id")).checkpoint(eager=True)
        for end in ("a", "b"):
            links = lookup_join(links, tops, end, "node", hot_key_rows=hot_key_rows).drop(end, "node").withColumnRenamed("top", end)
        links = _between_different(links).checkpoint(eager=True)
    return groups


def _between_different(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def linked_groups(records: DataFrame, keys: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``id``, ``group_id`` and ``group_size`` of all ``records`` (column ``id``, each once).

    ``keys`` has the columns ``id`` and ``key``; records with an equal key are in one group, and so are
    those that other records connect. A record that shares no key is a group of its own."""
    ensure_checkpoint_dir(records.sparkSession)
    keyed = keys.filter("key IS NOT NULL").select("id", "key").checkpoint(eager=True)
    first = keyed.groupBy(F.col("key").alias("shared")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = first.filter(F.col("first") < F.col("last")).drop("last")
    links = lookup_join(keyed, first, "key", "shared", hot_key_rows=hot_key_rows)
    found = connected_groups(links.select(F.col("id").alias("a"), F.col("first").alias("b")), hot_key_rows)
    sizes = found.groupBy(F.col("group_id").alias("sized")).agg(F.count("*").alias("group_size"))
    found = lookup_join(found, sizes, "group_id", "sized", hot_key_rows=hot_key_rows).drop("sized")
    return records.select("id").join(found, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")
    )
