"""Publishing facts as topic messages, and decoding them back exactly."""

import json
from datetime import date

from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.sources import landing, messages

# Made-up facts with NULLs, repeats and awkward numbers.
FACTS = [
    ("p1", "m1", "o1", date(2025, 3, 1), 100.01, 1, 10, True, 30, 50.25),
    ("p1", "m1", "o1", date(2025, 3, 1), 100.01, 1, 10, True, 30, 50.25),
    (None, None, None, None, None, None, None, None, None, None),
    ("p3", "m2", "o2", date(2024, 12, 31), 0.1, 3, 0, False, 0, 0.0),
    ("p4", "m3", "o3", date(2025, 1, 1), 1e-7, -2, 2**31 - 1, None, -5, 12345678.901),
    ("p5", "m3", "o3", date(2025, 1, 2), float("nan"), 1, 1, True, 1, 0.5),
]


def _round_trip(spark, facts):
    published = messages.publish_batches(facts, max_records=2)
    wire = published.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records = messages.landable_records(wire).withColumn("file_name", F.lit("kafka/x/new.parquet"))
    typed = landing.conform_records(records.select(*schemas.LANDED_RECORDS.fieldNames()))
    assert typed.where(F.col("bad_column").isNotNull()).count() == 0
    return published, typed.select(*schemas.FACT_COLUMNS)


def test_publish_then_decode_gives_back_every_row(spark):
    facts = spark.createDataFrame(FACTS, schemas.PRODUCTION_LIST).repartition(2)
    published, back = _round_trip(spark, facts)
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
    sizes = [len(json.loads(bytes(r["value"]).decode())) for r in published.collect()]
    assert max(sizes) <= 2 and sum(sizes) == len(FACTS)
    keys = [bytes(r["key"]).decode() for r in published.collect()]
    assert len(set(keys)) == len(keys)
    assert all(k.startswith('"') and k[9] == "_" for k in keys)
    body = json.loads(bytes(published.first()["value"]).decode())[0]
    assert set(body) == set(schemas.FACT_COLUMNS)


def test_round_trip_on_given_facts(spark, data_root):
    facts = spark.read.schema(schemas.PRODUCTION_LIST).parquet(f"{data_root}/odd/production_list.parquet")
    _, back = _round_trip(spark, facts)
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
