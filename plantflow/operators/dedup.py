"""Keep one row per key, chosen by a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: str, order: Sequence[str | Column], rank_column: str | None = None
) -> DataFrame:
    """One row per distinct ``key`` (NULL is one key): the first row by ``order``.

    String names in ``order`` sort ascending with NULLs last. The filter on
    ``row_number() == 1`` lets Spark plan a ``WindowGroupLimit`` on both sides
    of the shuffle, so a key held by millions of rows is cut to one row per
    task before it moves. ``rank_column``, when given, keeps the rank (always
    1) as a BIGINT column.
    """
    sort = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    rank = rank_column or "__rank"
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(key).orderBy(*sort)))
    kept = ranked.where(F.col(rank) == 1)
    if rank_column:
        return kept.withColumn(rank_column, F.col(rank_column).cast("bigint"))
    return kept.drop(rank)
