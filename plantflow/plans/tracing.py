"""What became of messages and of the figures that late records change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.money import exact_sum, rounded
from plantflow.sources import landing, messages


def trace_messages(topic: DataFrame, days: int = landing.LOOKBACK_DAYS) -> DataFrame:
    """The fate of every topic message on its way to the fact table.

    Supposes that everything valid has landed and is then loaded for the first
    time, as of the latest date landed. ``fate`` is ``empty``, ``rejected``,
    ``outside_window``, ``replaced`` (by a later message of the same key) or
    ``loaded``; records are counted as landed, loaded and failed.
    """
    sent = messages.classify(topic).select(
        "kafka_partition", "kafka_offset", "message_key", "ingest_date", "reason", F.coalesce(F.size("body"), F.lit(-1)).alias("size"),
    )
    records = messages.landable_records(topic)
    typed = landing.conform_records(records, keep=("kafka_partition", "ingest_date"))
    per_message = typed.groupBy("kafka_partition", "kafka_offset").agg(
        F.count("*").alias("records"), F.count("bad_column").alias("failed"), F.first("message_key").alias("key"), F.max("ingest_date").alias("landed_on"),
    )
    latest = per_message.groupBy(F.col("key").alias("message_key")).agg(F.max("kafka_offset").alias("latest"))
    as_of = per_message.agg(F.max("landed_on")).first()[0]
    empty = topic.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        (F.col("value").isNull() | F.col("value").cast("string").rlike(r"^[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*\z")).alias("empty"),
    )
    joined = sent.join(empty, ["kafka_partition", "kafka_offset"]).join(per_message, ["kafka_partition", "kafka_offset"], "left").join(latest, "message_key", "left")
    fate = (
        F.when(F.col("empty"), "empty").when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("ingest_date") < F.date_sub(F.lit(as_of).cast("date"), days - 1), "outside_window")
        .when(F.col("latest") > F.col("kafka_offset"), "replaced").otherwise("loaded")
    )
    loaded = lambda c: F.when(F.col("fate") == "loaded", F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return joined.withColumn("fate", fate).select(
        "kafka_partition", "kafka_offset", "fate", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        loaded(F.col("records") - F.col("failed")).alias("loaded_records"), loaded(F.col("failed")).alias("failed_records"),
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Production dates whose facts, units or value differ between two states of the cleaned facts."""
    figures = {"facts": F.count("*"), "units": F.sum("units_produced"), "value": rounded(exact_sum(F.col("production_value")), 2)}

    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.groupBy(F.col("production_date").alias(f"date_{name}")).agg(*(f.alias(f"{k}_{name}") for k, f in figures.items()))

    both = side(before, "before").join(side(after, "after"), F.col("date_before").eqNullSafe(F.col("date_after")), "full")
    both = both.withColumns({f"facts_{s}": F.coalesce(f"facts_{s}", F.lit(0)) for s in ("before", "after")})
    changed = reduce(lambda a, b: a | b, (~F.col(f"{k}_before").eqNullSafe(F.col(f"{k}_after")) for k in figures))
    columns = [f"{k}_{s}" for k in figures for s in ("before", "after")]
    return both.where(changed).select(F.coalesce("date_before", "date_after").alias("production_date"), *columns)
