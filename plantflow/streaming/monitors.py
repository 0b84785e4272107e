"""Live running totals over the topic, kept in Structured Streaming state.

Each monitor is a streaming aggregation in update mode: after every
micro-batch the groups it changed are written as that batch's update to
``<path>/updates/batch_id=<n>`` (overwritten on replay, so idempotent). The
current totals are, per group, the row of its latest update
(``current_totals``). State lives in the query's checkpoint and survives
restarts; it holds one row per group (dates, machines or reasons), not per
message.

Updates accumulate with every batch. ``snapshot_totals`` writes the current
totals once to ``<path>/snapshots/load_batch=<n>``; from then on ``current_totals``
reads that snapshot and only the updates after batch ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow import schemas
from plantflow.functions.money import LARGEST_EXACT, exact_sum, rounded
from plantflow.sources import messages
from plantflow.sources.warehouse import BATCH_COLUMN, Warehouse
from plantflow.streaming.topic import TopicSource, read_topic

BAD_BODY_REASONS = ["bad_json", "not_array"]
SNAPSHOTS = "snapshots"


def arrivals_by_day(stream: DataFrame) -> DataFrame:
    """Per key date: messages, records landed from them, and bad bodies."""
    c = messages.classify(stream).where(F.col("ingest_date").isNotNull())
    landed = F.when(F.col("reason").isNull() & F.col("body").isNotNull(), F.size("body")).otherwise(F.lit(0))
    return c.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(landed.cast("bigint")).alias("records"),
        F.count_if(F.col("reason").isin(BAD_BODY_REASONS)).alias("bad_bodies"),
    )


def machine_activity(stream: DataFrame) -> DataFrame:
    """Per machine id as sent: records, units, exact value and latest key date.

    Values too large for exact sums have no cents to lose and are added up as
    they are, so that one of them does not stop the stream.
    """
    r = messages.landable_records(stream)
    size = F.abs("production_value")
    huge = (size >= LARGEST_EXACT) & (size < float("inf"))  # infinities and NaN count as missing, as in exact sums
    return r.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("units_produced").alias("units"),
        exact_sum(F.when(~huge, F.col("production_value"))).alias("value_exact"),
        F.sum(F.when(huge, F.col("production_value"))).alias("value_huge"),
        F.max("ingest_date").alias("last_ingest_date"),
    )


def reject_counts(stream: DataFrame) -> DataFrame:
    """Per reject reason: messages rejected and the latest broker time among them."""
    return messages.message_rejects(stream, keep=("timestamp",)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.max("timestamp").alias("last_offset_time"),
    )


MONITORS = {
    "stream_arrivals_by_day": (arrivals_by_day, ["ingest_date"]),
    "stream_machine_activity": (machine_activity, ["machine_id"]),
    "stream_reject_counts": (reject_counts, ["reason"]),
}


def run_monitor(
    spark: SparkSession,
    name: str,
    source: TopicSource,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start monitor ``name`` writing its per-batch updates below ``path``."""
    build, _ = MONITORS[name]
    totals = build(read_topic(spark, source))

    def write_update(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/updates/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_update)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("v"))
    return latest.select(*keys, "v.*")


def all_updates(spark: SparkSession, path: str) -> DataFrame:
    """Latest snapshot (if any) plus the updates written after it, with batch ids."""
    store = Warehouse(spark, path)
    updates = spark.read.parquet(store.path("updates"))
    snapshots = [int(v) for v in store.batches(SNAPSHOTS)]
    if not snapshots:
        return updates
    upto = max(snapshots)
    snap = spark.read.parquet(f"{store.path(SNAPSHOTS)}/{BATCH_COLUMN}={upto}")
    return snap.unionByName(updates.where(F.col("batch_id") > upto))


def current_totals(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The latest totals of monitor ``name``: per group, its most recent update.

    Before the monitor's first batch the result is empty.
    """
    build, keys = MONITORS[name]
    if not Warehouse(spark, path).exists("updates"):
        empty = build(spark.createDataFrame([], schemas.RAW_MESSAGES))
        return _present(empty, keys)
    return _present(latest_updates(all_updates(spark, path), keys).drop("batch_id"), keys)


def _present(out: DataFrame, keys: Sequence[str]) -> DataFrame:
    if "value_exact" in out.columns:
        value = rounded(F.col("value_exact"), 2)
        value = F.when(F.col("value_huge").isNull(), value).otherwise(F.coalesce(value, F.lit(0.0)) + F.col("value_huge"))
        return out.select(*keys, "records", "units", value.alias("value"), "last_ingest_date")
    return out


def snapshot_totals(spark: SparkSession, name: str, path: str) -> int:
    """Store the current totals (unrounded) so later reads skip older updates.

    The snapshot is committed whole (staged, then renamed into place) and
    named by the last batch id it covers, which is returned. Nothing is deleted.
    """
    _, keys = MONITORS[name]
    merged = all_updates(spark, path)
    upto = merged.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    snapshot = latest_updates(merged, keys).withColumn("batch_id", F.lit(upto).cast("int"))
    Warehouse(spark, path).append_batch(SNAPSHOTS, snapshot, str(upto))
    return int(upto)


def monitor_columns(name: str) -> Sequence[str]:
    """The group columns of monitor ``name``."""
    return MONITORS[name][1]
