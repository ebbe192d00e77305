"""Lines that many documents share, such as menus and notices, cut out of all of them.

Two lines are the same if they differ only in blanks around them and in ASCII capitals. They are
compared by 64-bit hashes: two different lines share one with a chance of 2**-64.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frequency_joins import BROADCAST_KEYS, join_counted
from marquee.llm.storage import saved

BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def without_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, broadcast_lines: int = BROADCAST_KEYS
) -> DataFrame:
    """``doc_id``, the ``text`` left, ``n_lines`` before and ``n_dropped``, for every row of ``docs``.

    A line goes, everywhere, if at least ``min_documents`` rows have it and it has ``min_chars``
    characters without the blanks around it. Every row counts as a document, repeated ones too. A null
    or empty text is one empty line. Columns besides ``doc_id`` and ``text`` are ignored."""

    def key(line: Column) -> Column:
        plain = F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
        return F.when(F.length(plain) >= min_chars, F.xxhash64(plain))

    # A text is found again by its id and its hash, so rows with the same id don't mix.
    row = ["doc_id", F.xxhash64("text").alias("text_hash")]
    hashed = saved(docs.select(*row, F.transform(_lines(F.col("text")), key).alias("keys")), "line-keys")

    shared = saved(
        hashed.select(F.explode(F.array_distinct("keys")).alias("key"))
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents),
        "shared-lines",
    )
    places = hashed.select("doc_id", "text_hash", F.posexplode("keys").alias("place", "key"))
    dropped = (
        join_counted(places, shared, "key", "documents", broadcast_lines)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_set("place").alias("dropped"))
    )
    # The lines are split before the join, so that they are at hand and not split again for each place.
    texts = docs.select(*row, _lines(F.col("text")).alias("lines"))
    joined = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(kept, lambda k: F.col("lines")[k]))
    return joined.select(
        "doc_id",
        F.array_join(rest, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
