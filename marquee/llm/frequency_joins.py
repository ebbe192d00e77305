"""Joining rows to a table of their keys' frequencies, without a frequent key meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most keys that are broadcast.
BROADCAST_KEYS = 1_000_000


def join_counted(rows: DataFrame, counted: DataFrame, key: str, times: str, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``counted``, with its columns.

    ``counted`` is a stored table with one row per key, and ``times`` says how often it occurs. If it has
    too many rows to broadcast, only the frequent ones are: at most ``broadcast_keys`` keys can have more
    than that fraction of all occurrences. The others are shuffled."""
    n_keys, total = counted.agg(F.count("*"), F.sum(times)).first()
    if n_keys <= broadcast_keys:
        return rows.join(F.broadcast(counted), key)
    is_frequent = F.col(times) > total / broadcast_keys
    frequent = F.broadcast(counted.filter(is_frequent))
    rare = rows.join(frequent, key, "left_anti").join(counted.filter(~is_frequent), key)
    return rows.join(frequent, key).unionByName(rare)
