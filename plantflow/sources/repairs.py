"""A second chance for records that loading rejects.

Some producers write dates, minutes or costs in another plain spelling. Such
records are typed with wider rules and appended to the raw facts; the rest are
kept in quarantine with the column that still fails.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.functions.parsing import comma_number_text, date_any_order, failed, whole_number_text
from plantflow.sources import landing
from plantflow.sources.warehouse import Warehouse

SPELLINGS = landing.PARSERS | {
    "production_date": date_any_order,
    "maintenance_time": whole_number_text,
    "maintenance_cost": comma_number_text,
}
REPAIRED, QUARANTINE = "repaired_records", "quarantined_records"
_FACTS = "production_list"
_OUTCOME = schemas.CONFORMED_RECORDS


def rejected_records(landed: DataFrame) -> DataFrame:
    """Rejected records of each key's latest landing, typed with the wider rules.

    ``bad_column`` is NULL where these rules settle the record. Loaded and
    pending landings count alike, and repeated records stay repeated.
    """
    latest = landing.latest_landings(landed)
    rejected = reduce(or_, (failed(F.col(c), parse(F.col(c))) for c, parse in landing.PARSERS.items()))
    return landing.conform_records(latest.where(rejected), parsers=SPELLINGS)


def settled(store: Warehouse, name: str) -> DataFrame:
    """Rows of ``REPAIRED`` or ``QUARANTINE`` whose batch has also reached the raw facts."""
    return store.read_settled(name, _FACTS, _OUTCOME)


def repair_rejected(store: Warehouse, landed: DataFrame) -> DataFrame:
    """Append repaired records to the raw facts, quarantine the others, and return both.

    A landing (message key and offset) is treated once: later runs leave it
    out, whatever its outcome. The commit to the raw facts settles a whole
    batch, so a run that stops before it is done again in full, and one that
    stops after it is not.
    """
    landing_of = ["message_key", "kafka_offset"]
    treated = settled(store, REPAIRED).select(*landing_of).union(settled(store, QUARANTINE).select(*landing_of)).distinct()
    found = rejected_records(landed).join(treated, landing_of, "left_anti").select(*_OUTCOME.fieldNames())
    landings = found.select(*landing_of).distinct()
    n, total = landings.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*landing_of).cast("decimal(38,0)")), F.lit(0))).first()
    if not n:
        return store.spark.createDataFrame([], _OUTCOME)
    batch = f"repairs-{n}-{int(total) % 2**64:016x}"
    store.append_batch(REPAIRED, found.where("bad_column is null"), batch)
    store.append_batch(QUARANTINE, found.where("bad_column is not null"), batch)
    repaired = store.read_batch(REPAIRED, batch, _OUTCOME)
    store.append_batch(_FACTS, repaired.select(*schemas.FACT_COLUMNS), batch)
    return repaired.unionByName(store.read_batch(QUARANTINE, batch, _OUTCOME))
