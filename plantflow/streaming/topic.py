"""The production topic as a streaming source.

Live, the topic is read from Kafka. For backfills and replays the same messages
can be kept as a *topic archive*: Parquet segment files with the Kafka source's
columns. Where a cap on the messages of a micro-batch is set, Kafka gives at
most that many offsets and an archive one segment. Without a cap a micro-batch
takes up to ``BACKLOG_MESSAGES`` offsets or ``BACKLOG_BYTES`` of segments: every
micro-batch has a fixed cost, so a long backlog is worked off in few large ones.
Progress is committed in the query's checkpoint only after a batch is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from plantflow import schemas

MAX_MESSAGES_PER_BATCH = 400
BACKLOG_MESSAGES, BACKLOG_BYTES = 10_000, 128 << 20
TOPIC = "factory_production"


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from: Kafka options, or a topic archive path.

    ``max_per_batch`` caps the micro-batches of every query that reads the source.
    """

    kafka_options: dict[str, str] = field(default_factory=dict)
    archive_path: str | None = None
    max_per_batch: int | None = None

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str = TOPIC, **options: str) -> "TopicSource":
        """A Kafka topic read from its earliest offsets (override with ``startingOffsets``)."""
        opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}
        return TopicSource(kafka_options={**opts, **options})

    @staticmethod
    def archive(path: str, max_per_batch: int | None = None) -> "TopicSource":
        """A topic archive written by ``archive_topic``."""
        return TopicSource(archive_path=path, max_per_batch=max_per_batch)


def archive_topic(messages: DataFrame, path: str, max_per_file: int = MAX_MESSAGES_PER_BATCH) -> None:
    """Append messages to a topic archive as segments of at most ``max_per_file``."""
    cols = schemas.RAW_MESSAGES.fieldNames()
    messages.select(*cols).write.mode("append").option("maxRecordsPerFile", max_per_file).parquet(path)


def read_topic(spark: SparkSession, source: TopicSource, max_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame with the Kafka source's columns.

    ``max_per_batch`` is this query's own cap, used if the source sets none.
    """
    cap = source.max_per_batch or max_per_batch
    if source.archive_path is not None:
        limit = ("maxFilesPerTrigger", 1) if cap else ("maxBytesPerTrigger", BACKLOG_BYTES)
        return spark.readStream.schema(schemas.RAW_MESSAGES).option(*limit).parquet(source.archive_path)
    return (
        spark.readStream.format("kafka")
        .options(**source.kafka_options)
        .option("maxOffsetsPerTrigger", cap or BACKLOG_MESSAGES)
        .load()
    )


def send_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC, **options: str) -> None:
    """Publish ``key``/``value`` messages (see ``publish_batches``) to a Kafka topic.

    Needs the Spark Kafka connector on the classpath.
    """
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**options)
        .save()
    )
