"""Finding the narrowest type that all values of a text column have.

Each value has a set of types it can be read as, held as bits; the sets of many values merge by
``bit_and``. So a column's type is an ordinary partial aggregation, and types found for parts of the
data (files, days) can be merged later without reading them again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the narrowest type to the widest; a value that has none of them is a string.
TYPES = ["int", "bigint", "double", "date", "timestamp"]


def _fits(text: Column) -> list[Column]:
    # '\\z' instead of '$', which also matches before a last line break.
    whole = text.rlike(r"^[+-]?[0-9]+\z")
    number = text.rlike(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z")
    day = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    clock = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    moment = text.rlike(clock) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return [whole & text.try_cast("int").isNotNull(), whole & text.try_cast("bigint").isNotNull(), number, day, moment]


def type_bits(text: Column) -> Column:
    """The types that ``text`` can be read as; null for null, which fits any type."""
    bits = [F.when(fits, 1 << k).otherwise(0) for k, fits in enumerate(_fits(text))]
    return F.when(text.isNotNull(), sum(bits[1:], bits[0]))


def narrowest_type(bits: Column) -> Column:
    """The name of the first type that is left in merged ``bits``; null if no value was seen."""
    named = F.coalesce(*[F.when(bits.bitwiseAND(1 << k) != 0, F.lit(name)) for k, name in enumerate(TYPES)], F.lit("string"))
    return F.when(bits.isNotNull(), named)
