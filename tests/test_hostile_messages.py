"""Messages made up to look valid, and a topic from which nothing lands, do not upset ingestion."""

from datetime import datetime

from plantflow import jobs, schemas
from plantflow.sources import messages

GOOD = '{"production_id":"p","machine_id":"m","production_value":1.5}'


def _topic(spark, *bodies):
    rows = [(b'"05032025_1"', b.encode(), "t", 0, i, datetime(2025, 3, 5), 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def test_a_body_with_a_bracket_too_many_is_rejected(spark):
    topic = _topic(spark, f'[{GOOD}]],"x":[[{GOOD}]', f"[{GOOD}]", f'[{{"a":[1],"production_id":"q"}}]', f'[{GOOD}],"x":[{GOOD}]')
    assert [(r.kafka_offset, r.reason) for r in messages.message_rejects(topic).orderBy("kafka_offset").collect()] == [(0, "bad_json"), (3, "bad_json")]
    assert {r.production_id for r in messages.decode_messages(topic).collect()} == {"p", "q"}


def test_a_stream_that_lands_nothing_returns_no_rows(spark, tmp_path):
    _topic(spark, "{").write.parquet(f"{tmp_path}/raw_messages.parquet")
    assert jobs.stream_ingest(spark, str(tmp_path)).collect() == []


def test_a_huge_value_is_added_and_does_not_stop_the_monitor(spark, tmp_path):
    _topic(spark, f"[{GOOD}]", '[{"machine_id":"m","production_value":1e17}]', '[{"machine_id":"n"}]').write.parquet(f"{tmp_path}/raw_messages.parquet")
    got = {r.machine_id: (r.records, r.value) for r in jobs.stream_machine_activity(spark, str(tmp_path)).collect()}
    assert got == {"m": (2, 1e17), "n": (1, None)}
