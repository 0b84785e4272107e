"""Stops of machines, followed live from their status reports.

Reports may arrive in any order and however late. The stream keeps every
different report as state, one group per machine and week, so that even a machine
that sends a large share of all reports is spread over many groups. Each
micro-batch stores, for the weeks it touched, the times at which the machine
stopped or went on. Stops are then put together from these few times, and
those that the micro-batch opened, changed or withdrew are listed for alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow import schemas
from plantflow.sources.warehouse import Warehouse
from plantflow.streaming.monitors import SNAPSHOTS, all_updates, latest_updates

STOPPED = 2
SNAPSHOT_EVERY = 50  # micro-batches between merges of the stored weeks
BATCH_BYTES = 32 << 20  # some millions of reports
_WEEK = 7 * 86_400_000_000  # microseconds
_NO_STATUS = -(2**63)  # smaller than any status
_WEEKS = "machine_id string, week bigint, starts_stopped boolean, changes array<bigint>"
_KEYS = ["machine_id", "week"]


def read_status_log(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Status reports as a stream of the files that appear at ``path``, up to ``batch_bytes`` of them (one at least) at a time."""
    source = spark.readStream.schema(schemas.MACHINE_STATUS_LOG).option("maxBytesPerTrigger", batch_bytes)
    return source.option("maxFileAge", "36500d").parquet(path)


def changes_by_week(reports: DataFrame) -> DataFrame:
    """Per machine and week: whether it starts with a stop, and the times of its first report and of each change.

    Over a stream, the weeks that a micro-batch touched, with all their reports so far.
    """
    at = F.unix_micros("reported_at")
    known = reports.where("machine_id is not null and reported_at is not null").select(
        "machine_id", F.expr(f"(unix_micros(reported_at) - pmod(unix_micros(reported_at), {_WEEK})) div {_WEEK}").alias("week"),
        F.struct(at.alias("at"), F.coalesce(F.col("status_id").cast("bigint"), F.lit(_NO_STATUS)).alias("status")).alias("report"),
    )
    weeks = known.groupBy(*_KEYS).agg(F.collect_set("report").alias("reports"))
    weeks = weeks.withColumn("reports", F.array_sort("reports"))
    # Of the reports at one time the last has the largest status.
    weeks = weeks.withColumn("reports", F.expr("filter(reports, (r, i) -> ifnull(get(reports, i + 1).at != r.at, true))"))
    changed = f"filter(reports, (r, i) -> i = 0 or (r.status = {STOPPED}) != (get(reports, i - 1).status = {STOPPED}))"
    return weeks.select(*_KEYS, (F.col("reports")[0]["status"] == STOPPED).alias("starts_stopped"), F.expr(f"{changed}.at").alias("changes"))


def stops_of_weeks(weeks: DataFrame) -> DataFrame:
    """Every stop: machine_id, stopped_at, ended_at and minutes (both NULL while it lasts).

    ``weeks`` has one row per machine and week with reports. ``changes`` are the
    times of its first report and of each change between stopped and not.
    """
    even = F.size("changes") % 2 == 0
    goes_on = F.get("changes", F.when(F.col("starts_stopped"), 1).otherwise(0))  # first report that is not a stop
    back = Window.partitionBy("machine_id").orderBy(F.desc("week"))
    weeks = weeks.withColumns({"ends_stopped": F.col("starts_stopped") != even, "goes_on": goes_on}).withColumns(
        {
            "stopped_before": F.coalesce(F.lead("ends_stopped").over(back), F.lit(False)),
            "goes_on_later": F.min("goes_on").over(back.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    times = weeks.select("*", F.posexplode("changes").alias("i", "start"))
    begins = (F.col("starts_stopped") == (F.col("i") % 2 == 0)) & ~((F.col("i") == 0) & F.col("stopped_before"))
    end = F.coalesce(F.get("changes", F.col("i") + 1), "goes_on_later")
    return times.where(begins).select(
        "machine_id", F.timestamp_micros("start").alias("stopped_at"), F.timestamp_micros(end).alias("ended_at"),
        ((end - F.col("start")) / 60_000_000).alias("minutes"),
    )


def follow_stops(
    reports: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Keep the stops at ``path`` up to date with a stream of status reports.

    Reports without machine or time are ignored. Of a machine's reports at the
    same time the largest status counts. ``changed_stops`` lists what each
    micro-batch changed, ``current_stops`` the stops as they now stand. A
    micro-batch that is repeated after a restart rewrites its own output.
    """
    spark = reports.sparkSession
    store = Warehouse(spark, path)
    weeks = changes_by_week(reports)

    def write_update(batch: DataFrame, batch_id: int) -> None:
        def stored(upto: int) -> DataFrame:
            return latest_updates(all_updates(spark, path).where(F.col("batch_id") <= upto), _KEYS)

        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            store.append_batch(SNAPSHOTS, stored(batch_id - 1).withColumn("batch_id", F.lit(batch_id - 1)), str(batch_id - 1))
        update = f"{path}/updates/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(update)
        touched = spark.read.schema(_WEEKS).parquet(update).select("machine_id").distinct()
        old, new = (
            stops_of_weeks(stored(n).join(touched, "machine_id", "left_semi")).withColumn("known", F.lit(True)).alias(name)
            for n, name in ((batch_id - 1, "old"), (batch_id, "new"))
        )
        both = old.join(new, ["machine_id", "stopped_at"], "full")
        withdrawn = F.col("new.known").isNull()
        changed = withdrawn | F.col("old.known").isNull() | ~F.col("new.ended_at").eqNullSafe(F.col("old.ended_at"))
        alerts = both.where(changed).select("machine_id", "stopped_at", "new.ended_at", "new.minutes", withdrawn.alias("withdrawn"))
        alerts.write.mode("overwrite").parquet(f"{path}/changed/batch_id={batch_id}")

    writer = weeks.writeStream.outputMode("update").foreachBatch(write_update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def changed_stops(spark: SparkSession, path: str) -> DataFrame:
    """Stops that each micro-batch (``batch_id``) opened, changed or withdrew."""
    return spark.read.parquet(f"{path}/changed")


def current_stops(spark: SparkSession, path: str) -> DataFrame:
    """Every stop as it stands after the latest micro-batch; none before the first."""
    if not Warehouse(spark, path).exists("updates"):
        return stops_of_weeks(spark.createDataFrame([], _WEEKS))
    return stops_of_weeks(latest_updates(all_updates(spark, path), _KEYS))
