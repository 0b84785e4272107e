"""When machines are due for their next maintenance, from the statuses they report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.plans.availability import reports_by_day

RUNNING, MAINTENANCE = 1, 3
_MINUTE = 60_000_000  # microseconds


def maintenance_due(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Running time of each machine since its last maintenance, beside its usual running time between two.

    A maintenance is an unbroken run of reports with that status. A machine
    does not run during one, so the time it has run until each maintenance
    starts is all that has to be compared. That time is added up within each
    day first, then over the days of a machine; only its maintenances are put
    in order as a whole.
    """
    reports, end = reports_by_day(log)
    in_day, by_day = Window.partitionBy("machine_id", "day").orderBy("at"), Window.partitionBy("machine_id").orderBy("day")
    under = lambda status: F.coalesce(F.col(status) == MAINTENANCE, F.lit(False))
    ordered = reports.select("*", F.lag("at").over(in_day).isNull().alias("opens"), F.lag("status_id").over(in_day).alias("before"), F.lead("at").over(in_day).alias("until"))
    ran = F.when((F.col("status_id") == RUNNING) & F.col("until").isNotNull(), F.col("until") - F.col("at")).otherwise(0)
    ordered = ordered.withColumn("ran", ran).withColumn("so_far", F.sum("ran").over(in_day) - F.col("ran"))

    days = ordered.groupBy("machine_id", "day").agg(
        F.min("at").alias("first"), F.max(F.struct("at", "status_id")).alias("last"), F.sum("ran").alias("ran")
    )
    overnight = F.when(F.col("last.status_id") == RUNNING, F.coalesce(F.lead("first").over(by_day), F.lit(end)) - F.col("last.at")).otherwise(0)
    days = days.withColumn("ran", F.col("ran") + overnight)
    days = days.select(
        "machine_id", "day", "ran", (F.sum("ran").over(by_day) - F.col("ran")).alias("earlier"), F.lag("last.status_id").over(by_day).alias("eve")
    )

    # Reports that may begin or follow a maintenance; whether the first of a day does is known from the day before.
    edges = ordered.where(F.col("opens") | (under("status_id") != under("before"))).join(days.drop("ran"), ["machine_id", "day"])
    edges = edges.withColumn("before", F.when(F.col("opens"), F.col("eve")).otherwise(F.col("before"))).where(under("status_id") != under("before"))
    edges = edges.select("machine_id", "at", under("status_id").alias("starts"), (F.col("earlier") + F.col("so_far")).alias("total"))
    ended = edges.where("not starts").groupBy("machine_id").agg(F.timestamp_micros(F.max("at")).alias("last_maintenance_end"))
    starts = edges.where("starts").withColumn("between", F.col("total") - F.lag("total").over(Window.partitionBy("machine_id").orderBy("at")))
    starts = starts.groupBy("machine_id").agg(F.max("total").alias("until_last"), F.median("between").alias("usual"))

    running = F.col("ran") - F.coalesce("until_last", F.lit(0))
    found = days.groupBy("machine_id").agg(F.sum("ran").alias("ran")).join(starts, "machine_id", "left").join(ended, "machine_id", "left")
    names = machines.select("machine_id", "machine_name", "factory_branch")
    return found.join(names, "machine_id", "left").select(
        "machine_id", "machine_name", "factory_branch", "last_maintenance_end",
        (running / _MINUTE).alias("running_minutes"), (F.col("usual") / _MINUTE).alias("usual_minutes"), (running > F.col("usual")).alias("due"),
    )
