"""Change history of a keyed entity loaded on many days (the users table).

A user's loads are ordered by load date and each is compared with the previous one, with
null equal to null. Windows are partitioned by user id; a user has at most one distinct row
per load day, so no window partition grows beyond the number of load days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(attrs: list[str]) -> Column:
    comparisons = [~F.col(a).eqNullSafe(F.col(f"_prev_{a}")) for a in attrs]
    return reduce(lambda x, y: x | y, comparisons)


def with_change_flags(
    df: DataFrame, key: str, date_col: str, attrs: list[str]
) -> DataFrame:
    """Distinct (key, date, attrs) rows plus ``is_first`` and ``is_change`` (differs from the
    row of the latest earlier date)."""
    distinct = df.select(key, date_col, *attrs).distinct()
    w = Window.partitionBy(key).orderBy(date_col)
    flagged = distinct.select(
        "*",
        F.lag(date_col).over(w).alias("_prev_date"),
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attrs],
    )
    is_first = F.col("_prev_date").isNull()
    return flagged.select(
        key, date_col, *attrs, is_first.alias("is_first"), (~is_first & _differs(attrs)).alias("is_change")
    )


def classify_changes(df: DataFrame, key: str, date_col: str, attrs: list[str]) -> DataFrame:
    """key, date, change: 'new', 'changed' or 'unchanged' against the previous load."""
    flagged = with_change_flags(df, key, date_col, attrs)
    change = (
        F.when(F.col("is_first"), F.lit("new"))
        .when(F.col("is_change"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return flagged.select(key, date_col, change.alias("change"))


def version_periods(df: DataFrame, key: str, date_col: str, attrs: list[str]) -> DataFrame:
    """One row per period in which ``attrs`` stayed the same (slowly changing dimension,
    type 2): key, valid_from, valid_to (start of the next period, null for the last),
    is_current, attrs. A return to older values opens a new period."""
    flagged = with_change_flags(df, key, date_col, attrs)
    starts = flagged.filter(F.col("is_first") | F.col("is_change"))
    w = Window.partitionBy(key).orderBy(date_col)
    valid_to = F.lead(date_col).over(w)
    periods = starts.select(
        key, F.col(date_col).alias("valid_from"), valid_to.alias("valid_to"), *attrs
    )
    return periods.select(
        key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *attrs
    )
