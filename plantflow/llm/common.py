"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.bloom import with_possible
from plantflow.session import new_run_dir


def read_corpus(spark, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with the schema stored in it."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, written to a new table in the session's shared folder.

    Later steps reread the table instead of computing its rows again, also
    after the loss of an executor. Unlike a checkpointed DataFrame, it carries
    no constraints of earlier steps, which grow from round to round in loops.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_of(key: Column, share: float) -> Column:
    """True for a fixed pseudo-random ``share`` of the keys."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1_000_003)) < F.lit(share * 1_000_003)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of ``key``; all rows if there are fewer.

    The choice depends on the keys alone, so it is the same on every run.
    """
    found = df.count()
    return df if found <= rows else df.where(share_of(F.col(key), rows / found))


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The documents whose ``key`` is not in ``dropped`` (one column of distinct keys).

    A bounded filter passes most documents as they are; only possible hits
    are shuffled to be compared with the dropped keys.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(key).alias("k"))  # so that no column clashes with a helper's
    marked = with_possible(packed, "k", dropped)
    hits = marked.where("possible").join(dropped.toDF("k"), "k", "left_anti").select("row")
    return marked.where("not possible").select("row").union(hits).select("row.*")


def running_total(rows: DataFrame, by: list[str], place: str, value: str, stretch: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group with a smaller ``place``.

    Places are unique in a group. Totals are taken over stretches of ``stretch``
    places first, then inside each, so that no task has to sort a whole group.
    """
    own = rows.withColumn("_stretch", F.expr(f"`{place}` div {stretch}"))
    earlier = lambda by, order, c: F.sum(c).over(Window.partitionBy(*by).orderBy(order)) - F.col(c)
    sums = own.groupBy(*by, "_stretch").agg(F.sum(value).alias("_sum"))
    sums = sums.select(*(F.col(c).alias(f"_by{k}") for k, c in enumerate(by)), F.col("_stretch").alias("_at"), earlier(by, "_stretch", "_sum").alias("_earlier"))
    same = F.col("_stretch") == F.col("_at")
    for k, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_by{k}"))
    inside = own.withColumn("_inside", earlier([*by, "_stretch"], place, value))
    return inside.join(sums, same).select(*rows.columns, (F.col("_earlier") + F.col("_inside")).alias("before"))
