"""Streaming ingest: topic -> landing zone, rejects, and the loaded raw facts.

All queries are checkpointed. File sinks commit each micro-batch through
their metadata log, so a restarted query neither loses nor repeats a batch;
``foreachBatch`` writers are idempotent per batch id.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow import schemas
from plantflow.plans.refresh import refresh_tables
from plantflow.sources import landing, messages
from plantflow.sources.warehouse import Warehouse
from plantflow.streaming.topic import MAX_MESSAGES_PER_BATCH, TopicSource, read_topic

RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def read_messages(
    spark: SparkSession,
    source: TopicSource,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Copy every message, undecoded, to Parquet at ``out_path``, exactly once, at most 400 in a batch."""
    stream = read_topic(spark, source, MAX_MESSAGES_PER_BATCH).select(*RAW_COLUMNS)
    writer = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def stream_ingest(
    spark: SparkSession,
    source: TopicSource,
    landing_path: str,
    rejects_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> list[StreamingQuery]:
    """Land valid records by key date and set bad messages aside.

    Two queries over the same topic, each with its own checkpoint: records go
    to Parquet partitioned by ``ingest_date``; rejects (partition, offset, raw
    key, reason) go to their own Parquet table. Neither stops on bad input.
    """
    stream = read_topic(spark, source)
    records = landing.cluster_by_date(messages.landable_records(stream).select(*landing.LANDED_COLUMNS))
    landed = (
        records.writeStream.format("parquet")
        .option("path", landing_path)
        .option("checkpointLocation", f"{checkpoint_root}/landing")
        .partitionBy("ingest_date")
    )
    rejected = (
        messages.message_rejects(stream)
        .writeStream.format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint_root}/rejects")
    )
    return [_trigger(landed, available_now, interval).start(), _trigger(rejected, available_now, interval).start()]


def _checkpoint_tag(checkpoint: str) -> str:
    """A short id of a checkpoint, so batch ids of different checkpoints differ."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def load_landing_stream(
    spark: SparkSession,
    store: Warehouse,
    landing_path: str,
    checkpoint: str,
    as_of: dt.date | None = None,
    refresh: bool = True,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Load new landed files into the raw facts, then rebuild the derived tables.

    Each micro-batch holds the files not loaded before (the file source's
    checkpoint remembers them, and commits only after the batch's writes).
    The batch goes through ``load_to_raw`` under a batch id made of the
    checkpoint tag and the micro-batch id, so a replayed batch appends nothing
    twice. Rows landed outside the lookback window of ``as_of`` would never be
    revisited, so they are kept in ``late_landings`` instead of being dropped.
    With ``as_of=None`` each micro-batch uses the current UTC date.
    """
    tag = _checkpoint_tag(checkpoint)
    # The stream may start before anything has landed.
    parent, _, leaf = landing_path.rstrip("/").rpartition("/")
    Warehouse(spark, parent).ensure(leaf)
    stream = (
        spark.readStream.schema(schemas.LANDING_FILES)
        # Track files at least as long as the lookback, so none inside it is skipped.
        .option("maxFileAge", "36500d")  # a backfill may keep files' old timestamps
        .parquet(landing_path)
        .select(*landing.LANDED_COLUMNS, F.col("_metadata.file_path").alias("file_name"))
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        bid = f"{tag}-{batch_id}"
        day = as_of or dt.datetime.now(dt.timezone.utc).date()
        window_start = day - dt.timedelta(days=landing.LOOKBACK_DAYS - 1)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outside = batch.where(~F.col("ingest_date").between(F.lit(window_start), F.lit(day)))
            store.append_batch("late_landings", outside, bid)
            landing.load_to_raw(store, batch, day, bid)
        finally:
            batch.unpersist()
        if refresh:
            refresh_tables(spark, store)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()

