"""Text cleaning: white space, comma-joined lists, e-mail addresses and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An address after trimming: exactly one '@' with something before it, a domain after it with
# a '.' that is neither its first nor its last character, and no white space anywhere.
VALID_EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters treated as white space at either end of a value.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def split_list(c: Column | str) -> Column:
    """Split comma-joined text into its distinct, trimmed, non-empty parts (case kept).

    ``'Action, Drama'`` gives ``['Action', 'Drama']``; null gives null.
    """
    parts = F.transform(F.split(_col(c), ","), lambda x: strip_ws(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def normalize_email(c: Column | str) -> Column:
    """E-mail compared without case and surrounding white space."""
    return F.lower(strip_ws(c))


def email_domain(c: Column | str) -> Column:
    """Text after the last '@', trimmed and lower-cased; null without an '@'."""
    col = _col(c)
    return F.when(col.contains("@"), F.lower(strip_ws(F.substring_index(col, "@", -1))))


def email_problem(c: Column | str) -> Column:
    """``'missing'`` for a null address, ``'malformed'`` for an invalid one, else null."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(~strip_ws(col).rlike(VALID_EMAIL_PATTERN), F.lit("malformed"))
    )


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the file name; '' without one or with only a
    leading dot."""
    name = file_name(path)
    stem = F.regexp_replace(name, r"^\.", "")
    return F.when(stem.contains("."), F.lower(F.substring_index(stem, ".", -1))).otherwise(
        F.lit("")
    )
