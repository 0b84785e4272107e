"""Dimension lookups that keep every fact.

Facts are joined to a dimension by an equality that never matches NULL, and a
fact without a match keeps NULL attributes. For reports that group by a
dimension attribute, ``rollup_through`` first aggregates facts by the join
key, so only one row per key (not per fact) crosses the join; the hot keys
of a skewed fact table are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, key: str, dim: DataFrame, dim_key: str, attrs: Sequence[str]) -> DataFrame:
    """``facts`` LEFT JOIN ``dim`` ON facts.key = dim.dim_key, adding ``attrs``.

    The dimension must hold at most one row per key (the cleaned tables do).
    Spark picks the join strategy: a broadcast when the dimension's measured
    size is under the broadcast threshold, else a shuffle join whose skewed
    partitions adaptive execution splits.
    """
    right = dim.select(F.col(dim_key).alias("__dim_key"), *attrs)
    return facts.join(right, facts[key] == right["__dim_key"], "left").drop("__dim_key")


def rollup_through(
    facts: DataFrame,
    key: str,
    dim: DataFrame,
    dim_key: str,
    attributes: Sequence[str],
    partials: Mapping[str, Column],
    merges: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate facts per dimension attribute without joining every fact.

    1. ``facts.groupBy(key, *extra_keys).agg(partials)``;
    2. look up the ``attributes`` of each key in ``dim``;
    3. ``groupBy(*attributes, *extra_keys).agg(merges)``.

    ``merges`` must combine the partial columns (sum of sums, sum of counts).
    """
    per_key = facts.groupBy(key, *extra_keys).agg(*[c.alias(n) for n, c in partials.items()])
    joined = lookup(per_key, key, dim, dim_key, attributes)
    return joined.groupBy(*attributes, *extra_keys).agg(*[c.alias(n) for n, c in merges.items()])
