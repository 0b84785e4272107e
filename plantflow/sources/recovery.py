"""Landed records that count as loaded but never reached the fact table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow import schemas
from plantflow.functions.text import base_name
from plantflow.sources import landing
from plantflow.sources.warehouse import Warehouse

RECOVERED = "recovered_records"
_FACTS = "production_list"
_ROWS = T.StructType([f for f in schemas.CONFORMED_RECORDS if f.name != "bad_column"])


def lost_records(landed: DataFrame, facts: DataFrame) -> DataFrame:
    """Typed records of files marked as loaded that no fact equals in all ten fields.

    Two NULLs are equal. Only the latest landing of each message key counts,
    whether its file is marked or not, so a record that was replaced on purpose
    is not lost. Repeated records stay repeated; those that cannot be typed are
    left to ``repairs``.
    """
    marked = landing.latest_landings(landed).where(base_name(F.col("file_name")).contains("processed"))
    typed = landing.conform_records(marked).where("bad_column is null").select(*_ROWS.fieldNames())
    present = facts.select(*(F.col(c).alias(f"fact_{c}") for c in schemas.FACT_COLUMNS))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"fact_{c}")) for c in schemas.FACT_COLUMNS))
    return typed.join(present, same, "left_anti")


def recover_lost(store: Warehouse, landed: DataFrame) -> DataFrame:
    """Append the lost records to the raw facts in one commit and return them.

    The batch is named after its records: a run that stopped before the commit
    is completed by the next one, and after it nothing is lost any more.
    """
    lost = lost_records(landed, store.read(_FACTS, schemas.PRODUCTION_LIST)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row_hash = F.xxhash64(*_ROWS.fieldNames()).cast("decimal(38,0)")
        n, total = lost.agg(F.count("*"), F.coalesce(F.sum(row_hash), F.lit(0))).first()
        if not n:
            return store.spark.createDataFrame([], _ROWS)
        batch = f"recovered-{n}-{int(total) % 2**64:016x}"
        store.append_batch(RECOVERED, lost, batch)
    finally:
        lost.unpersist()
    recovered = store.read_batch(RECOVERED, batch, _ROWS)
    store.append_batch(_FACTS, recovered.select(*schemas.FACT_COLUMNS), batch)
    return recovered
