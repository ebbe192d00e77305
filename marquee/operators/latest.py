"""Latest version per key, as an aggregation rather than a window.

``groupBy(key).agg(max(struct(order..., values...)))`` merges partially on the map side, so a
key that holds a third of all rows costs one small buffer per task instead of one huge sorted
window partition. The ordering fields come first in the struct, so the maximum struct is the
row with the greatest ordering tuple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    values: list[str],
) -> DataFrame:
    """One row per ``keys``: ``values`` of the row with the greatest ``order`` tuple.

    ``order`` entries may be expressions; rows tied on the whole tuple must agree on
    ``values`` (or any of them may win). Output columns: keys, then values.
    """
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    value_fields = [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    winner = F.max(F.struct(*order_fields, *value_fields)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w._v{i}").alias(v) for i, v in enumerate(values)]
    )


def latest_movie_versions(movies: DataFrame, columns: list[str]) -> DataFrame:
    """The latest export of each title (greatest ``updated_at``); ``columns`` besides
    ``title_id`` are carried over as stored."""
    values = [c for c in columns if c != "title_id"]
    return latest_per_key(movies, ["title_id"], ["updated_at"], values)
