"""Raw tables in a relational database, through Spark's JDBC data source.

The database's driver jar must be on the classpath. Large tables should be
read in parallel: give either a numeric or date ``partition_column`` with its
bounds, or ``predicates``, one WHERE clause per task (for text keys such as
UUIDs, e.g. one clause per hash bucket in the database's own SQL). Appends go
through Spark's JDBC writer, which commits per task: a retried task can write
its rows twice, so a database load is at-least-once and relies on the
cleaning layer's deduplication. The Parquet ``Warehouse`` gives exactly-once
batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSplit:
    """How to split one table's read into parallel tasks."""

    partition_column: str | None = None
    lower_bound: int | str | None = None
    upper_bound: int | str | None = None
    num_partitions: int | None = None
    predicates: Sequence[str] = ()


def jdbc_reader(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    splits: Mapping[str, JdbcSplit] | None = None,
) -> Callable[[str], DataFrame]:
    """A ``name -> DataFrame`` reader of database tables (see ``read_with_fallback``)."""
    props = dict(properties)
    splits = dict(splits or {})

    def read(name: str) -> DataFrame:
        split = splits.get(name)
        if split is None:
            return spark.read.jdbc(url, name, properties=props)
        if split.predicates:
            return spark.read.jdbc(url, name, predicates=list(split.predicates), properties=props)
        return spark.read.jdbc(
            url,
            name,
            column=split.partition_column,
            lowerBound=split.lower_bound,
            upperBound=split.upper_bound,
            numPartitions=split.num_partitions,
            properties=props,
        )

    return read


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append ``df`` to a database table, matching columns by name."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties))
