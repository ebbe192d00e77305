"""Joining many rows to a lookup side with one row per key, without a hot key in one task.

When a single key holds a large share of the many-side rows (a manager with a third of all
employees under it, an ancestor every chain reaches), a shuffle join sends all of them to one
task. :func:`lookup_join` first counts rows per key (a partial aggregation), and joins the keys
above a threshold through a broadcast of their lookup rows. The threshold is ``hot_key_rows`` or
a millionth of all many-side rows, whichever is more, so there can't be more than a million hot
keys and the broadcast has a proven size bound at any scale. The many-side rows of hot keys and
those without a key are never shuffled. The remaining keys use an ordinary join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# A key with more many-side rows than this is served by broadcast.
HOT_KEY_ROWS = 1_000_000
# The most lookup rows ever broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    many_key: str,
    one_key: str,
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    many_rows: int | None = None,
) -> DataFrame:
    """Join ``many`` to ``one`` on ``many_key == one_key`` (``how`` is ``inner`` or
    ``left``), where ``one`` has at most one row per key. Column names of the two sides must
    not overlap. ``many_rows`` saves counting the rows of ``many`` when the caller knows it."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    matches = F.col(many_key) == F.col(one_key)
    if many_rows is None:
        many_rows = many.count()
    hot_key_rows = max(hot_key_rows, math.ceil(many_rows / MAX_BROADCAST_KEYS))
    if many_rows <= hot_key_rows:
        return many.join(one, matches, how)
    ensure_checkpoint_dir(many.sparkSession)
    keyed = many.filter(F.col(many_key).isNotNull())
    hot = (
        keyed.groupBy(F.col(many_key).alias("_hot_key"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > hot_key_rows)
        .select("_hot_key")
        .checkpoint(eager=True)
    )
    is_hot_many = F.col(many_key) == F.col("_hot_key")
    is_hot_one = F.col(one_key) == F.col("_hot_key")
    hot_lookup = one.join(F.broadcast(hot), is_hot_one, "left_semi")
    hot_part = keyed.join(F.broadcast(hot), is_hot_many, "left_semi").join(
        F.broadcast(hot_lookup), matches, how
    )
    cold_many = keyed.join(F.broadcast(hot), is_hot_many, "left_anti")
    joined = hot_part.unionByName(cold_many.join(one, matches, how))
    if how == "left":
        joined = joined.unionByName(many.filter(F.col(many_key).isNull()), allowMissingColumns=True)
    return joined
