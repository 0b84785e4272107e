"""Streaming: bounded batches, exactly-once across restarts, stream equals batch.

Messages below are made up for the test.
"""

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.sources import messages
from plantflow.streaming import ingest, monitors, topic


def _messages(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        body = json.dumps([{"production_id": f"p{i}-{j}", "machine_id": f"m{i % 3}", "units_produced": j,
                            "production_value": 1.25, "production_date": "2025-03-01"} for j in range(2)])
        key = f'"0{1 + i % 9}032025_101500"' if i % 7 else "not json"
        rows.append((key.encode(), body.encode(), "factory_production", i % 2, i, datetime(2025, 3, 1, 0, 0, i % 60), 0))
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None
    return q


def test_batches_are_capped_and_restart_repeats_nothing(spark):
    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    archive = f"{root}/archive"
    topic.archive_topic(_messages(spark, 10), archive, max_per_file=3)
    source = topic.TopicSource.archive(archive, max_per_batch=3)
    q = _run(ingest.read_messages(spark, source, f"{root}/out", f"{root}/cp"))
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert sizes and max(sizes) <= 3 and sum(sizes) == 10
    _run(ingest.read_messages(spark, source, f"{root}/out", f"{root}/cp"))
    assert spark.read.parquet(f"{root}/out").count() == 10
    topic.archive_topic(_messages(spark, 4, start=10), archive, max_per_file=3)
    _run(ingest.read_messages(spark, source, f"{root}/out", f"{root}/cp"))
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == 14 and out.select("partition", "offset").distinct().count() == 14


def test_stream_ingest_equals_batch_decoding(spark):
    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    msgs = _messages(spark, 12)
    topic.archive_topic(msgs, f"{root}/archive", max_per_file=5)
    source = topic.TopicSource.archive(f"{root}/archive")
    for q in ingest.stream_ingest(spark, source, f"{root}/landing", f"{root}/rejects", f"{root}/cp"):
        _run(q)
    streamed = spark.read.parquet(f"{root}/landing")
    batch = messages.landable_records(msgs)
    cols = batch.columns
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == messages.message_rejects(msgs).count() > 0


def test_monitor_totals_survive_restart_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    archive = f"{root}/archive"
    topic.archive_topic(_messages(spark, 6), archive, max_per_file=2)
    source = topic.TopicSource.archive(archive, max_per_batch=2)
    name = "stream_machine_activity"
    _run(monitors.run_monitor(spark, name, source, f"{root}/m", f"{root}/cp"))
    topic.archive_topic(_messages(spark, 6, start=6), archive, max_per_file=2)
    _run(monitors.run_monitor(spark, name, source, f"{root}/m", f"{root}/cp"))
    _run(monitors.run_monitor(spark, name, source, f"{root}/m", f"{root}/cp"))
    live = {r["machine_id"]: (r["records"], r["units"], r["value"]) for r in monitors.current_totals(spark, name, f"{root}/m").collect()}
    batch = messages.landable_records(_messages(spark, 12)).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("units_produced").alias("units"), F.sum("production_value").alias("value")
    )
    assert live == {r["machine_id"]: (r["records"], r["units"], r["value"]) for r in batch.collect()}


def _landing_rows(spark, root, n):
    msgs = _messages(spark, n)
    topic.archive_topic(msgs, f"{root}/archive", max_per_file=4)
    source = topic.TopicSource.archive(f"{root}/archive")
    for q in ingest.stream_ingest(spark, source, f"{root}/landing", f"{root}/rejects", f"{root}/cp"):
        _run(q)
    return msgs


def test_streaming_load_keeps_out_of_window_rows_and_restarts_cleanly(spark):
    from datetime import date

    from plantflow.sources.warehouse import Warehouse

    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    _landing_rows(spark, root, 14)
    store = Warehouse(spark, f"{root}/store")
    as_of = date(2025, 3, 5)  # keys are dated 1 to 9 March 2025

    def load():
        _run(ingest.load_landing_stream(spark, store, f"{root}/landing", f"{root}/cp-load", as_of, refresh=False))

    load()
    loaded = store.read("production_list", schemas.PRODUCTION_LIST).count()
    late = store.read("late_landings").select("ingest_date").distinct().collect()
    assert loaded > 0 and late and all(r["ingest_date"] > as_of for r in late)
    load()  # a restart with no new files appends nothing
    assert store.read("production_list", schemas.PRODUCTION_LIST).count() == loaded
    from plantflow.sources import landing

    window = landing.read_landing(spark, f"{root}/landing").where(F.col("ingest_date") <= F.lit(as_of))
    assert loaded == landing.latest_per_key(window).count() < window.count()


def test_landing_reads_files_with_different_columns(spark):
    from plantflow.sources import landing

    root = tempfile.mkdtemp(prefix="plantflow-landing-")
    msgs = _messages(spark, 6)
    records = messages.landable_records(msgs)
    landing.land_records(records, f"{root}/landing")
    records.drop("machine_id").withColumn("extra", F.lit(1)).write.mode("append").partitionBy(
        "ingest_date"
    ).parquet(f"{root}/landing")
    back = landing.read_landing(spark, f"{root}/landing")
    assert back.count() == 2 * records.count()
    assert back.where(F.col("machine_id").isNull()).count() == records.count()


def test_monitor_snapshot_keeps_totals(spark):
    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    archive = f"{root}/archive"
    topic.archive_topic(_messages(spark, 6), archive, max_per_file=2)
    source = topic.TopicSource.archive(archive, max_per_batch=2)
    name = "stream_arrivals_by_day"
    _run(monitors.run_monitor(spark, name, source, f"{root}/m", f"{root}/cp"))
    before = sorted(monitors.current_totals(spark, name, f"{root}/m").collect())
    upto = monitors.snapshot_totals(spark, name, f"{root}/m")
    assert upto >= 0
    assert sorted(monitors.current_totals(spark, name, f"{root}/m").collect()) == before
    topic.archive_topic(_messages(spark, 6, start=6), archive, max_per_file=2)
    _run(monitors.run_monitor(spark, name, source, f"{root}/m", f"{root}/cp"))
    after = {r["ingest_date"]: r["messages"] for r in monitors.current_totals(spark, name, f"{root}/m").collect()}
    assert sum(after.values()) == messages.classify(_messages(spark, 12)).where(F.col("ingest_date").isNotNull()).count()


def test_monitor_before_first_batch_is_empty(spark):
    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    out = monitors.current_totals(spark, "stream_machine_activity", f"{root}/m")
    assert out.count() == 0
    assert out.columns == ["machine_id", "records", "units", "value", "last_ingest_date"]


def test_loader_starts_before_anything_has_landed(spark):
    from datetime import date

    from plantflow.sources.warehouse import Warehouse

    root = tempfile.mkdtemp(prefix="plantflow-stream-")
    store = Warehouse(spark, f"{root}/store")
    def load():
        _run(ingest.load_landing_stream(spark, store, f"{root}/landing", f"{root}/cp-load", date(2025, 3, 5), refresh=False))

    load()
    assert not store.exists("production_list")
    _landing_rows(spark, root, 4)
    load()
    assert store.read("production_list", schemas.PRODUCTION_LIST).count() > 0


def _unique_key_messages(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        body = json.dumps([{"production_id": f"p{i}-{j}", "machine_id": f"m{i % 3}", "operator_id": "o1",
                            "units_produced": j + 1, "production_value": 10.5, "production_date": "2025-03-01",
                            "maintenance": j % 2 == 0, "maintenance_cost": "2.25"} for j in range(3)])
        key = f'"0{1 + i % 5}032025_10{i:04d}"'
        rows.append((key.encode(), body.encode(), "factory_production", 0, i, datetime(2025, 3, 5), 0))
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def _refresh_run(spark, root, parts):
    from datetime import date

    from plantflow.sources.warehouse import Warehouse

    store = Warehouse(spark, f"{root}/store")
    # Made-up dimensions for the test.
    store.append_batch("machine_list", spark.createDataFrame(
        [("m0", "press", "Plant A"), ("m1", "lathe", "Plant B")], schemas.MACHINE_LIST), "seed")
    store.append_batch("status_table", spark.createDataFrame([(1, "Running")], schemas.STATUS_TABLE), "seed")
    for msgs in parts:
        topic.archive_topic(msgs, f"{root}/archive", max_per_file=4)
        source = topic.TopicSource.archive(f"{root}/archive")
        for q in ingest.stream_ingest(spark, source, f"{root}/landing", f"{root}/rejects", f"{root}/cp"):
            _run(q)
        _run(ingest.load_landing_stream(spark, store, f"{root}/landing", f"{root}/cp-load", date(2025, 3, 6)))
    return store


def test_refresh_after_restart_equals_uninterrupted_run(spark):
    once = _refresh_run(spark, tempfile.mkdtemp(prefix="plantflow-stream-"), [_unique_key_messages(spark, 10)])
    twice = _refresh_run(
        spark,
        tempfile.mkdtemp(prefix="plantflow-stream-"),
        [_unique_key_messages(spark, 6), _unique_key_messages(spark, 4, start=6)],
    )
    for table in ("production_list", "clean_production", "mart_machine_cost", "mart_count_status", "quality_report"):
        a = sorted(map(tuple, once.read(table).collect()), key=str)
        b = sorted(map(tuple, twice.read(table).collect()), key=str)
        assert a == b, table
    assert once.read("production_list").count() == 30


@pytest.mark.parametrize("name", ["stream_machine_activity", "stream_arrivals_by_day"])
def test_monitor_works_off_a_long_backlog_in_few_batches(spark, tmp_path, name):
    msgs = _messages(spark, 24)
    topic.archive_topic(msgs.repartition(12), f"{tmp_path}/archive")
    q = _run(monitors.run_monitor(spark, name, topic.TopicSource.archive(f"{tmp_path}/archive"), f"{tmp_path}/m", f"{tmp_path}/cp"))
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] == [24]
    build, keys = monitors.MONITORS[name]
    live, batch = monitors.current_totals(spark, name, f"{tmp_path}/m"), monitors._present(build(msgs), keys)
    assert sorted(live.collect(), key=str) == sorted(batch.collect(), key=str)


def test_ingest_lands_a_long_backlog_in_few_batches(spark, tmp_path):
    msgs = _messages(spark, 24)
    topic.archive_topic(msgs.repartition(12), f"{tmp_path}/archive")
    source = topic.TopicSource.archive(f"{tmp_path}/archive")
    for q in ingest.stream_ingest(spark, source, f"{tmp_path}/landing", f"{tmp_path}/rejects", f"{tmp_path}/cp"):
        assert [p["numInputRows"] for p in _run(q).recentProgress if p["numInputRows"]] == [24]
    assert spark.read.parquet(f"{tmp_path}/landing").count() == messages.landable_records(msgs).count()
