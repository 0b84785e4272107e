"""Decoding and rejecting topic messages.

Every message below is made up for the test.
"""

import json
from datetime import date, datetime

from plantflow import schemas
from plantflow.sources import messages


def _record(i, **over):
    r = {
        "production_id": f"p{i}",
        "machine_id": "m1",
        "operator_id": "o1",
        "production_date": "2025-03-01",
        "production_value": 100.5,
        "production_status": 1,
        "units_produced": 10,
        "maintenance": True,
        "maintenance_time": "45",
        "maintenance_cost": "12.50",
    }
    r.update(over)
    return r


def _msg(offset, key, value, partition=0):
    k = None if key is None else (key if isinstance(key, bytes) else key.encode())
    v = None if value is None else (value if isinstance(value, bytes) else value.encode())
    return (k, v, "factory_production", partition, offset, datetime(2025, 3, 5, 10, 0, offset % 60), 0)


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def test_two_messages_of_three_records(spark):
    rows = [
        _msg(0, '"05032025_101500"', json.dumps([_record(i) for i in range(3)])),
        _msg(1, '"06032025_101500"', json.dumps([_record(i) for i in range(3, 6)])),
    ]
    out = messages.landable_records(_frame(spark, rows)).collect()
    assert len(out) == 6
    assert {r["message_key"] for r in out} == {"05032025_101500", "06032025_101500"}
    assert {r["ingest_date"] for r in out} == {date(2025, 3, 5), date(2025, 3, 6)}
    first = min(out, key=lambda r: (r["kafka_offset"], r["record_index"]))
    assert (first["record_index"], first["production_status"], first["maintenance_time"]) == (0, 1, "45")


def test_null_value_and_empty_array_give_nothing(spark):
    rows = [_msg(0, '"05032025_101500"', None), _msg(1, '"05032025_101501"', "[]")]
    df = _frame(spark, rows)
    assert messages.decode_messages(df).count() == 0
    assert messages.message_rejects(df).count() == 0


def test_reject_reasons(spark):
    good_body = json.dumps([_record(1)])
    rows = [
        _msg(0, None, good_body),
        _msg(1, '"manual_101500"', good_body),
        _msg(2, '"31022025_101500"', good_body),
        _msg(3, "05032025_101500", good_body),
        _msg(4, '"05032025_101500"', good_body[:-5]),
        _msg(5, '"05032025_101500"', json.dumps(_record(1))),
        _msg(6, '"05032025_101500"', "[1, 2]"),
        _msg(7, None, None),
        _msg(8, '"05032025_101500"', b"\xff\xfe"),
    ]
    got = {r["kafka_offset"]: (r["reason"], r["raw_key"]) for r in messages.message_rejects(_frame(spark, rows)).collect()}
    assert got == {
        0: ("null_key", None),
        1: ("bad_key", '"manual_101500"'),
        2: ("bad_key", '"31022025_101500"'),
        3: ("bad_key", "05032025_101500"),
        4: ("bad_json", '"05032025_101500"'),
        5: ("not_array", '"05032025_101500"'),
        6: ("not_array", '"05032025_101500"'),
        8: ("bad_json", '"05032025_101500"'),
    }


def test_undated_key_still_decodes_but_does_not_land(spark):
    df = _frame(spark, [_msg(0, '"manual_101500"', json.dumps([_record(1)]))])
    assert messages.decode_messages(df).count() == 1
    assert messages.landable_records(df).count() == 0


def test_fields_by_name_missing_and_unknown(spark):
    rec = _record(1, extra_field="ignored", maintenance_time=45)
    del rec["machine_id"]
    df = _frame(spark, [_msg(0, '"05032025_101500"', json.dumps([rec]))])
    r = messages.decode_messages(df).first()
    assert r["machine_id"] is None
    assert r["maintenance_time"] == "45"
    assert r["production_value"] == 100.5


def test_resent_message_gives_records_under_each_offset(spark):
    body = json.dumps([_record(1), _record(2)])
    df = _frame(spark, [_msg(0, '"05032025_101500"', body), _msg(1, '"05032025_101500"', body)])
    assert sorted(r["kafka_offset"] for r in messages.decode_messages(df).collect()) == [0, 0, 1, 1]
