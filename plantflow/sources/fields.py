"""The fields that producers send, so that new, changed or missing ones are noticed."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.sources.messages import classify

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_COUNTS = "field_name string, json_type string, records bigint, first bigint, last bigint"


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of messages (body, time), one row per field and type that occur together."""
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for body, at in zip(batch.column(0), batch.column(1).to_pylist()):
            # Of a name that an object repeats, the parser keeps the last value.
            records = json.loads(body.as_py(), strict=False, parse_int=float)
            own = Counter((name, _TYPES[type(value)]) for r in records for name, value in r.items())
            own.update((name, "missing") for r in records for name in schemas.FACT_COLUMNS if name not in r)
            for field, n in own.items():
                seen = found.setdefault(field, [0, at, at])
                seen[:] = seen[0] + n, min(seen[1], at), max(seen[2], at)
        names = [name.encode("utf-8", "replace").decode() for name, _ in found]  # half of a surrogate pair is no text
        columns = [names, [kind for _, kind in found], *([seen[i] for seen in found.values()] for i in range(3))]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["field_name", "json_type", "records", "first", "last"])


def message_fields(messages: DataFrame) -> DataFrame:
    """Every top-level field of the records that can be landed, with its JSON types.

    One row per name and type, with the number of records and the earliest and
    latest time of their messages. A record without one of the ten fact fields
    counts there as ``missing``. Fields are counted where the messages lie;
    only these counts are shuffled.
    """
    classified = classify(messages, keep=("value",))
    body = F.when(F.col("reason").isNull() & F.col("body").isNotNull(), F.col("value").cast("string"))
    bodies = classified.select(F.explode(F.array_compact(F.array(body))).alias("body"), F.unix_micros("timestamp").alias("at"))
    counts = bodies.mapInArrow(_count_fields, _COUNTS).groupBy("field_name", "json_type")
    return counts.agg(F.sum("records").alias("records"), F.min("first").alias("first"), F.max("last").alias("last")).select(
        "field_name", "json_type", F.col("field_name").isin(schemas.FACT_COLUMNS).alias("known"), "records",
        F.timestamp_micros("first").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"),
    )
