"""Data-quality checks. Each returns the failing rows or values; empty passes.

Checks only report: they never remove rows from the checked table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.text import full_match


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by two or more rows: ``unique_field, n_records``.

    A grouped count with map-side partial aggregation, so a value repeated in
    a third of all rows is combined per task before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each distinct non-NULL value outside ``accepted``: ``value_field, n_records``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def pattern_failure(column: str, pattern: str, nulls_fail: bool = False) -> Column:
    """True for a value that does not match ``pattern`` in full.

    NULL passes unless ``nulls_fail``; a not-null check usually covers it.
    """
    c = F.col(column)
    if nulls_fail:
        return c.isNull() | ~full_match(c, pattern)
    return c.isNotNull() & ~full_match(c, pattern)


def check_pattern(df: DataFrame, column: str, pattern: str, nulls_fail: bool = False) -> DataFrame:
    """Every row whose value does not match the pattern in full (NULL passes by default)."""
    return df.where(pattern_failure(column, pattern, nulls_fail))


def check_scoped(
    df: DataFrame, predicate: Column, check: Callable[..., DataFrame], *args
) -> DataFrame:
    """Run ``check(df, *args)`` on the rows where ``predicate`` is true only.

    A NULL predicate counts as false, as in ``where``.
    """
    return check(df.where(predicate), *args)
