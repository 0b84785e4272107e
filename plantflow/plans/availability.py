"""Time that machines spend in each status, from the reports they send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000  # microseconds


def reports_by_day(log: DataFrame) -> tuple[DataFrame, int]:
    """One report per machine and time with its UTC day, and the time of the latest report of all.

    Times are microseconds and days are counted from 1970. Reports without a
    machine or time are left out; of those at the same time the largest status
    counts.
    """
    at = log.where("machine_id is not null and reported_at is not null").select("machine_id", "status_id", F.unix_micros("reported_at").alias("at"))
    end = at.agg(F.max("at")).first()[0] or 0
    reports = at.groupBy("machine_id", "at").agg(F.max("status_id").alias("status_id"))
    return reports.withColumn("day", F.expr(f"(at - pmod(at, {_DAY})) div {_DAY}")), end


def machine_availability(log: DataFrame, statuses: DataFrame) -> DataFrame:
    """Minutes and share of the day per machine, UTC date and status.

    A status lasts until the machine's next report at a later time, the last
    one until the latest report of all machines. Of reports at the same time
    the largest status counts. Reports are put in order within each day, then
    only the days of a machine among themselves, so that no task has to sort
    all reports of a busy machine.
    """
    reports, end = reports_by_day(log)
    until = F.lead("at").over(Window.partitionBy("machine_id", "day").orderBy("at"))
    ordered = reports.withColumn("until", until)
    within = ordered.where("until is not null").select("machine_id", "day", "status_id", (F.col("until") - F.col("at")).alias("time"))

    days = reports.groupBy("machine_id", "day").agg(F.min("at").alias("first"), F.max(F.struct("at", "status_id")).alias("last"))
    following = F.lead("first").over(Window.partitionBy("machine_id").orderBy("day"))
    last = days.select("machine_id", "day", "last.*", F.coalesce(following, F.lit(end)).alias("until")).where("until > at")
    touched = F.sequence(F.col("day"), F.expr(f"(until - 1 - pmod(until - 1, {_DAY})) div {_DAY}"))
    over = last.select("machine_id", "status_id", "at", "until", F.explode(touched).alias("day"))
    time = F.least("until", (F.col("day") + 1) * _DAY) - F.greatest("at", F.col("day") * _DAY)

    total = within.union(over.select("machine_id", "day", "status_id", time)).groupBy("machine_id", "day", "status_id").agg(F.sum("time").alias("time"))
    share = F.col("time") / F.sum("time").over(Window.partitionBy("machine_id", "day"))
    names = statuses.select(F.col("status_id").alias("id"), "status_description")
    return total.withColumn("share", share).join(names, F.col("status_id") == F.col("id"), "left").select(
        "machine_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("status_date"), "status_id", "status_description",
        (F.col("time") / 60_000_000).alias("minutes"), "share",
    )
