"""Profiling a table: shape, column info, missing values and numeric summaries.

Every profile is one aggregation over the table (a single scan for all columns) whose one
wide row is then unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marquee.functions.numbers import nan_to_null
from marquee.operators.quantiles import quantiles_from_ranked, ranked_value_counts


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null for floating-point columns."""
    c = F.col(f"`{name}`")
    return nan_to_null(c) if _is_floating(df, name) else c


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (BIGINT) and n_columns (INT)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _unpivot_one_row(wide: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn columns ``<i>__<field>`` of a one-row frame into one row per name."""
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"`{i}__{field}`").alias(field) for field in fields],
        )
        for i, name in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, n_null: nulls per column; NaN counts as missing in DOUBLE columns."""
    names = df.columns
    wide = df.agg(
        *[F.count_if(_present(df, n).isNull()).alias(f"{i}__n_null") for i, n in enumerate(names)]
    )
    return _unpivot_one_row(wide, names, ["n_null"])


def column_info(df: DataFrame) -> DataFrame:
    """column_name, data_type (lower-case SQL name), n_present (not null, not NaN)."""
    names = df.columns
    types = dict(df.dtypes)
    wide = df.agg(
        *[F.count(_present(df, n)).alias(f"{i}__n_present") for i, n in enumerate(names)]
    )
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(types[n]).alias("data_type"),
            F.col(f"`{i}__n_present`").alias("n_present"),
        )
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


SUMMARY_FIELDS = ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: n, mean, std (sample), min, p25, p50, p75, max, all but n DOUBLE.

    Null and NaN are skipped. Quartiles interpolate linearly between the closest ranks, as
    pandas' ``describe`` does. The table is read once: rows are reduced to counts per
    distinct value (see :func:`marquee.operators.quantiles.ranked_value_counts`), and every
    statistic comes from those counts, so no task ever holds a whole column.
    """
    ranked = ranked_value_counts(df, columns)
    moments = ranked.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    # One row per column, so it fits every task.
    spread = (
        ranked.join(F.broadcast(moments.select("column_name", F.col("mean").alias("_mean"))), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("n") * (F.col("v") - F.col("_mean")) ** 2).alias("_ss"))
    )
    quartiles = (
        quantiles_from_ranked(ranked, ["column_name"], [0.25, 0.5, 0.75])
        .groupBy("column_name")
        .agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
               for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    )
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    )
    joined = names.join(moments, "column_name", "left").join(spread, "column_name", "left").join(
        quartiles, "column_name", "left"
    )
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    return joined.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", std.alias("std"), "min", "p25", "p50", "p75", "max",
    )
