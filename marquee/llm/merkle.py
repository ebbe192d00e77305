"""A tamper-evident manifest of a dataset: a hash tree over its rows, stored as a table.

Every row is a leaf. The leaves of one group (a language, say) stand in order of their ids and are
hashed in twos, level by level, up to the group's subroot; the subroots are hashed likewise up to the
root. Whoever knows the root can check any row against it with the siblings on its way up.

The tree is stored in bands of ten levels: a node row holds its digest, the siblings between it and
its parent ten levels up, and the parent's name. A recursive query climbs these rows from every leaf at
once, and needs one join per band instead of one per level.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import saved
from marquee.operators.ranking import number_within_groups

#: Levels of a band.
LEVELS = 10
#: Node rows (about a kilobyte each) that are broadcast to the leaves; lower bands with more are shuffled.
BROADCAST_NODES = 50_000

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


@dataclass
class Manifest:
    """``leaves`` and ``nodes`` are tables in the shared folder; ``bands`` holds the node rows of each band."""

    root: str | None
    leaves: DataFrame
    nodes: DataFrame | None
    bands: list[int]


def row_digest(fields: list[str]) -> Column:
    """SHA-256 of a row's ``fields``, each as its length in bytes, a colon and its value, or ``-`` for null."""
    value = lambda name: F.col(name).cast("string")
    parts = [F.coalesce(F.concat(F.octet_length(value(f)).cast("string"), F.lit(":"), value(f)), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _band(items: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The siblings of up to ``2**levels`` neighbours in one tree on their way to their common node.

    If the tree has no other nodes, the way ends where one is left; otherwise it has all levels."""
    items = items.sort_values("place")
    level, first = items["digest"].tolist(), items["place"].iloc[0]
    before, after = [[] for _ in level], [[] for _ in level]
    height = 0
    while len(level) > 1 or (first > 0 and height < levels):
        for k in range(len(items)):
            at = k >> height
            before[k].append(bytes.fromhex(level[at - 1]) if at % 2 else b"")
            after[k].append(bytes.fromhex(level[at + 1]) if at % 2 == 0 and at + 1 < len(level) else b"")
        level = [hashlib.sha256("".join(level[k : k + 2]).encode()).hexdigest() for k in range(0, len(level), 2)]
        height += 1
    return items.assign(before=before, after=after, top=level[0])


def _raised(items: DataFrame, band: int, levels: int) -> DataFrame:
    """Node rows of ``items``, with ``parent``, the name of the node ``top`` above each of them."""
    block = F.floor(F.col("place") / (1 << levels)).alias("block")
    ways = lambda rows: _band(rows, levels)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    rows = items.groupBy("tree", block).applyInPandas(ways, f"{schema}, before array<binary>, after array<binary>, top string")
    return saved(rows.withColumn("parent", F.concat_ws("/", "tree", F.lit(band), block)), f"manifest-band-{band}")


def _numbered(items: DataFrame, order: list[Column]) -> DataFrame:
    return number_within_groups(items, ["tree"], order, "place").withColumn("place", F.col("place") - 1)


def manifest(
    docs: DataFrame, fields: list[str] = FIELDS, key: str = "doc_id", group: str = "lang", levels: int = LEVELS
) -> Manifest:
    """Build the tree over all rows of ``docs`` and store it.

    Rows with the same ``key`` are leaves of their own, in order of their digests. A null ``group`` comes
    first, then the groups bytewise. A table without rows has no root. Other columns don't count."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    digests = saved(docs.select(F.col(key).alias("key"), tree.alias("tree"), row_digest(fields).alias("digest")), "row-digests")
    leaves = rows = _raised(_numbered(digests, [F.col("key"), F.col("digest")]), 0, levels)
    nodes, bands, joined = None, [], False
    while True:
        # Each block's first row speaks for the node above it.
        tops = rows.filter(F.col("place") % (1 << levels) == 0).select(
            F.col("parent").alias("node"), "tree", F.floor(F.col("place") / (1 << levels)).alias("place"), F.col("top").alias("digest")
        )
        subroot = F.lit(None).cast("string")
        if tops.filter("place > 0").isEmpty():
            if joined or tops.isEmpty():
                break
            # Every group has come to its subroot: these are the leaves of the last tree.
            named = tops.select("node", F.lit("*").alias("tree"), F.col("tree").alias("name"), "digest")
            tops, subroot, joined = _numbered(named, [F.col("name")]).drop("name"), F.col("digest"), True
        rows = _raised(tops.withColumn("subroot", subroot), len(bands) + 1, levels)
        bands.append(rows.count())
        nodes = rows if nodes is None else nodes.unionByName(rows)
    last = tops.first()
    return Manifest(last and last["digest"], leaves, nodes, bands)


def changed_rows(copy: DataFrame, original: Manifest, fields: list[str] = FIELDS, key: str = "doc_id") -> DataFrame:
    """The leaves that ``copy`` doesn't hold any more: ``key``, ``leaf``, and ``found``, the digest of the
    row that stands there instead (null if none; of several new rows with this key, the smallest)."""
    found = saved(copy.select(F.col(key).alias("k"), row_digest(fields).alias("found")), "copy-digests")
    leaves = original.leaves.select("key", F.col("digest").alias("leaf"))
    same = F.col("key").eqNullSafe(F.col("k"))
    missing = leaves.join(found, same & (F.col("leaf") == F.col("found")), "left_anti").distinct()
    new = found.join(leaves, same & (F.col("leaf") == F.col("found")), "left_anti").groupBy("k").agg(F.min("found").alias("found"))
    return missing.join(new, same, "left").select("key", "leaf", "found")


# What a digest becomes on its way past the siblings, and these siblings in order. Digests are hashed as
# hex text, and carried as bytes.
FOLDED = (
    "unhex(aggregate(arrays_zip({0}.before, {0}.after), lower(hex({1})),"
    " (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256)))"
)
SIBLINGS = "aggregate(arrays_zip({0}.before, {0}.after), {1}, (p, s) -> concat(p, s.before, s.after))"
CLIMB = f"""
WITH RECURSIVE climb(key, leaf, subroot, proof, digest, node, band) AS (
  SELECT key, leaf, subroot, proof, digest, node, band FROM {{state}}
  UNION ALL
  SELECT /*+ HINT */ c.key, c.leaf, coalesce(unhex(n.subroot), c.subroot), {SIBLINGS.format("n", "c.proof")},
         {FOLDED.format("n", "c.digest")}, n.parent, c.band + 1
  FROM climb c JOIN {{nodes}} n ON c.node = n.node)
SELECT * FROM climb WHERE band = {{last}}
"""


def verified(copy: DataFrame, original: Manifest, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Check ``copy`` row by row against the root of ``original``.

    Returns for every leaf its key, ``leaf``, ``subroot``, ``root``, ``proof`` (all siblings on its way up),
    ``folded_root`` (the root that follows from the row that ``copy`` holds, null if it is gone) and
    ``verified``: whether it is the true one. Needs no rows of the original table."""
    spark = copy.sparkSession
    changes = changed_rows(copy, original).withColumn("changed", F.lit(True)).withColumnsRenamed({"key": "k", "leaf": "l"})
    rows = original.leaves.join(changes, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("l")), "left")
    now = rows.withColumn("now", F.unhex(F.when(F.col("changed"), F.col("found")).otherwise(F.col("digest"))))
    state = now.alias("n").selectExpr(
        "key", "unhex(digest) AS leaf", "CAST(NULL AS BINARY) AS subroot", SIBLINGS.format("n", "X''") + " AS proof",
        FOLDED.format("n", "now") + " AS digest", "parent AS node", "0 AS band",
    )
    # Lower bands can be too large to broadcast; each of their nodes has few leaves. Upper ones are small.
    low = sum(n > broadcast_nodes for n in original.bands)
    for first, last, hint in ((0, low, ""), (low, len(original.bands), "/*+ BROADCAST(n) */")):
        if first < last:
            in_bands = F.substring_index(F.substring_index("node", "/", -2), "/", 1).cast("int").between(first, last - 1)
            state = _climbed(spark, state, original.nodes.filter(in_bands), last, hint)
    text = lambda digest: F.lower(F.hex(digest))
    return state.select(
        "key",
        text("leaf").alias("leaf"),
        text("subroot").alias("subroot"),
        F.lit(original.root).alias("root"),
        text("proof").alias("proof"),
        text("digest").alias("folded_root"),
        F.coalesce(text("digest") == original.root, F.lit(False)).alias("verified"),
    )


def _climbed(spark: SparkSession, state: DataFrame, nodes: DataFrame, last: int, hint: str) -> DataFrame:
    """Every leaf's state after the band ``last``."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        return saved(spark.sql(CLIMB.replace("/*+ HINT */", hint), state=state, nodes=nodes, last=last), "climb")
    finally:
        spark.conf.set(setting, before)
