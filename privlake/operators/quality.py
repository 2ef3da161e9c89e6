"""Data-quality operators: NULL profiles, NULL drops, counts and dedup.

Every report is one aggregate over one scan: the column counts are computed
side by side in a single ``agg`` and reshaped afterwards, instead of one job
per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (default: all columns).

    Like ``DataFrame.dropna`` this also drops NaN in float and double columns.
    """
    return df.dropna(how="any", subset=list(subset) if subset else None)


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """NULL count and percentage (0-100) of each column holding NULLs.

    Columns without NULLs give no row, so an empty table gives no rows.
    NaN, empty and blank strings are values, not NULLs.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        F.col("__rows"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ])).alias("p"),
    )
    out = stacked.select(
        *([F.lit(table_name).alias("table_name")] if table_name is not None else []),
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        (F.lit(100.0) * F.col("p.null_count") / F.col("__rows")).alias("null_pct"),
    )
    return out.where(F.col("null_count") > 0)


def complete(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def row_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows before and after dropping rows with a NULL in ``required``."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete(required)).alias("rows_kept"),
    )


def class_balance(df: DataFrame, label_col: str, classes: Sequence[str]) -> DataFrame:
    """Exact-match row count of each listed class, 0 for an absent class.

    Reports only; the rows are never resampled.
    """
    agg = df.agg(*[F.count_if(F.col(label_col) == F.lit(c)).alias(f"__c{i}")
                   for i, c in enumerate(classes)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(label_col), F.col(f"__c{i}").cast("bigint").alias("n_rows"))
        for i, c in enumerate(classes)
    ])).alias("r")).select("r.*")


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``max_by`` is a partial aggregate, so each task first reduces its own rows
    per key and only the per-task winners are shuffled - a hot key costs one
    row per task, not all of its rows in one task.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("__row"))
    return picked.select(*[F.col(f"__row.`{c}`").alias(c) for c in cols])
