"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.session import new_run_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """Smallest member ``group`` of the group that each ``member`` of the links (a, b) belongs to.

    Every member takes the smallest label among its own and its neighbours',
    then the label of that label, so a chain needs few rounds for its length.
    Rounds are stored, and a lost executor repeats at most one.
    """
    both = _stored(links.select(F.col("a").alias("member"), F.col("b").alias("other")).union(links.select("b", "a")).distinct())
    labels = _stored(both.groupBy("member").agg(F.least(F.min("other"), F.col("member")).alias("group")))
    while True:
        near = both.join(labels.select(F.col("member").alias("other"), "group"), "other").groupBy("member").agg(F.min("group").alias("near"))
        lower = labels.join(near, "member").select("member", "group", F.least("group", "near").alias("low"))
        jump = labels.select(F.col("member").alias("low"), F.col("group").alias("lowest"))
        new = _stored(lower.join(jump, "low").select("member", F.least("low", "lowest").alias("label"), "group"))
        labels = new.select("member", F.col("label").alias("group"))
        if new.where("label < group").isEmpty():
            return labels
