"""Helpers shared by the operators: 0/1 flags, flag maxima and (weighted) conditional counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def count_where(condition: Column, weight: str | None = None) -> Column:
    """Aggregate: rows where ``condition`` holds, or the sum of ``weight`` over them.

    ``weight`` names a count column when the input rows are already counted (one row per
    distinct combination), so the same operator runs on raw rows and on their counts.
    """
    if weight is None:
        return F.count_if(F.coalesce(condition, F.lit(False)))
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0)).cast("long")


def count_rows(weight: str | None = None) -> Column:
    """Aggregate: number of rows, or the sum of ``weight`` for counted rows."""
    return F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(F.col(weight)), F.lit(0)).cast("long")


def flag(condition: Column) -> Column:
    """A 0/1 TINYINT from a condition; null conditions give 0."""
    return F.when(condition, 1).otherwise(0).cast("tinyint")


def max_flag(condition: Column, name: str) -> Column:
    """Aggregate: 1 when the condition holds on any row of the group, else 0."""
    return F.max(flag(condition)).cast("tinyint").alias(name)


def fill_flags(df: DataFrame, columns) -> DataFrame:
    """Replace null flags, such as those left by a left join, with 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("tinyint") for c in columns})


def any_of(columns) -> Column:
    """1 when the listed 0/1 columns sum to at least 1 (nulls count as 0)."""
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0))
    return flag(total >= 1)
