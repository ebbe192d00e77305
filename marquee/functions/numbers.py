"""Reading numbers out of the export's text columns.

The export stores duration and vote as text with dirt in it (``' 97 '``, ``'1e2'``,
``'unknown'``, ``'7,3'``, ``'NaN'``). A plain cast is not enough: under ANSI mode it throws,
and Java's parser also accepts forms such as ``'1d'`` or ``'Infinity'``. So the text is
checked against a decimal-number pattern first and only then cast, with ``try_cast`` so that
overflow gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import strip_ws

# A plain or exponent-form decimal number, optionally signed: 97, -5, 90.7, .5, 1e2, 2.5E-3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """Trimmed text read as a DOUBLE; null when it is not a finite decimal number."""
    text = strip_ws(_col(c))
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def clean_duration(c: Column | str) -> Column:
    """Duration in whole minutes: a decimal number above zero, truncated toward zero to INT.

    Null, unparseable text, zero and negative values give null.
    """
    d = decimal_text(c)
    return F.when(d > 0, d.try_cast("int"))


def duration_number(c: Column | str) -> Column:
    """Duration as INT truncated toward zero, keeping zero and negative values."""
    return decimal_text(c).try_cast("int")


def vote_value(c: Column | str) -> Column:
    """The average vote as DOUBLE; null, NaN and unparseable text (``'unrated'``, ``'7,3'``)
    give null."""
    return decimal_text(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that a DOUBLE column counts NaN as missing, like pandas does."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
