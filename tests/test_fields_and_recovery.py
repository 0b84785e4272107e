"""Fields of the messages, and landed records that the fact table lacks. All rows are made up for the test."""

import os
from datetime import date, datetime, timezone

import pytest

from plantflow import jobs, schemas
from plantflow.sources.fields import message_fields
from plantflow.sources.recovery import lost_records, recover_lost
from plantflow.sources.warehouse import Warehouse


def test_fields_with_their_types(spark):
    at = lambda d: datetime(2025, 4, d, tzinfo=timezone.utc)
    sent = [
        ('"01032025_1"', '[{"machine_id":"m","units_produced":1,"Extra":{"a":1}},{"machine_id":null,"units_produced":"1","units_produced":2.5}]', at(2)),
        ('"01032025_2"', '[{"machine_id":"m","maintenance":true," ":[1],"big":' + "9" * 900 + ',"\\ud800":"\\ud800"}]', at(1)),
        ('"01032025_2"', '[{"machine_id":"m"}]', at(3)),
        ("no key", '[{"machine_id":7}]', at(9)), ('"01032025_3"', '{"machine_id":7}', at(9)), ('"01032025_4"', None, at(9)), ('"01032025_5"', "[]", at(9)),
    ]
    rows = [(k.encode(), v and v.encode(), "t", 0, i, t, 0) for i, (k, v, t) in enumerate(sent)]
    found = message_fields(spark.createDataFrame(rows, schemas.RAW_MESSAGES)).collect()
    got = {(r.field_name, r.json_type): (r.known, r.records, r.first_seen.astimezone(timezone.utc).day, r.last_seen.astimezone(timezone.utc).day) for r in found}
    missing = {(c, "missing"): (True, 4, 1, 3) for c in schemas.FACT_COLUMNS if c not in ("machine_id", "units_produced", "maintenance")}
    assert len(found) == len(got) and got == missing | {
        ("machine_id", "string"): (True, 3, 1, 3), ("machine_id", "null"): (True, 1, 2, 2), ("units_produced", "number"): (True, 2, 2, 2),
        ("units_produced", "missing"): (True, 2, 1, 3), ("maintenance", "boolean"): (True, 1, 1, 1), ("maintenance", "missing"): (True, 3, 2, 3),
        ("Extra", "object"): (False, 1, 2, 2), (" ", "array"): (False, 1, 1, 1), ("big", "number"): (False, 1, 1, 1), ("?", "string"): (False, 1, 1, 1),
    }
    assert message_fields(spark.createDataFrame([], schemas.RAW_MESSAGES)).count() == 0


def test_each_fact_field_adds_up_to_the_landed_records(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    sums = jobs.message_fields(spark, source).where("known").groupBy("field_name").sum("records").collect()
    assert {r[0] for r in sums} == set(schemas.FACT_COLUMNS) and {r[1] for r in sums} == {jobs.land_records(spark, source).count()}


def _landed(spark, rows):
    full = [(i, "m", None, "2025-02-01", 1.5, 1, 2, True, minutes, None, key, offset, date(2025, 3, 1), file) for i, minutes, key, offset, file in rows]
    return spark.createDataFrame(full, schemas.LANDED_RECORDS)


LANDED = [
    ("there", "5", "a", 1, "x/processed_a"), ("lost", None, "a", 1, "x/processed_a"), ("lost", None, "a", 1, "x/processed_a"),
    ("untyped", "five", "a", 1, "x/processed_a"), ("replaced", "5", "b", 1, "processed_b"), ("pending", "5", "b", 2, "processed/b"),
]


@pytest.fixture
def store(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    there = ("there", "m", None, date(2025, 2, 1), 1.5, 1, 2, True, 5, None)
    store.append_batch("production_list", spark.createDataFrame([there], schemas.PRODUCTION_LIST), "seed")
    return store


def _ids(store):
    return sorted(r.production_id for r in store.read("production_list").collect())


def test_lost_records_are_loaded_once(spark, store):
    assert [(r.production_id, r.message_key, r.kafka_offset) for r in recover_lost(store, _landed(spark, LANDED)).collect()] == [("lost", "a", 1)] * 2
    assert recover_lost(store, _landed(spark, LANDED)).count() == 0
    assert _ids(store) == ["lost", "lost", "there"]


def test_a_stopped_recovery_is_completed(spark, store, monkeypatch):
    whole = Warehouse.append_batch

    def stop(self, name, df, batch_id):
        if name == "production_list":
            raise RuntimeError("stopped")
        return whole(self, name, df, batch_id)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append_batch", stop)
        with pytest.raises(RuntimeError):
            recover_lost(store, _landed(spark, LANDED))
    assert _ids(store) == ["there"]
    assert recover_lost(store, _landed(spark, LANDED)).count() == 2 and _ids(store) == ["lost", "lost", "there"]


def test_the_join_compares_all_fields_by_hash(spark, store):
    plan = lost_records(_landed(spark, LANDED), store.read("production_list"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
