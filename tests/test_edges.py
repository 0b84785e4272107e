"""Values at the edges: huge sums, long keys, trailing text, stopped loads, damaged files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.functions.money import exact_sum
from plantflow.functions.parsing import int_text, number_text
from plantflow.sources import landing, messages, seeds
from plantflow.sources.warehouse import Warehouse

KEY = '"05032025_101500"'


def _messages(spark, bodies):
    rows = [(k.encode(), v.encode(), "t", 0, i, dt.datetime(2025, 3, 5), 0) for i, (k, v) in enumerate(bodies)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_large_values_are_summed_and_too_large_ones_raise(spark):
    total = lambda *v: spark.createDataFrame([(x,) for x in v], "v double").agg(exact_sum(F.col("v"))).first()[0]
    assert float(total(1.5e12, 10.0, float("nan"), None)) == 1500000000010.0
    with pytest.raises(Exception, match="too large"):
        total(1e17)


def test_long_keys_and_trailing_text_are_rejected_not_fatal(spark):
    two = '[{"production_id": "a"}][{"production_id": "b"}]'
    sent = _messages(spark, [('"' + "x" * 500_000 + '"', "[]"), (KEY, two), (KEY, "[] x"), (KEY, '[],"body":[]'), (KEY, '[{"production_id": "c"}]')])
    assert {r.kafka_offset: r.reason for r in messages.message_rejects(sent).collect()} == {0: "bad_key", 1: "bad_json", 2: "bad_json", 3: "bad_json"}
    assert [r.production_id for r in messages.landable_records(sent).collect()] == ["c"]


def test_numbers_in_text_fields_keep_their_spelling(spark):
    sent = _messages(spark, [(KEY, '[{"maintenance_cost": 50.10, "maintenance_time" : 1e5, "production_id": "\\"maintenance_cost\\": 7"}]')])
    row = messages.decode_messages(sent).first()
    assert (row.maintenance_cost, row.maintenance_time, row.production_id) == ("50.10", "1e5", '"maintenance_cost": 7')


def test_numbers_followed_by_a_line_break_do_not_convert(spark):
    row = spark.createDataFrame([("45\n", "12.5\n")], "a string, b string").select(int_text(F.col("a")), number_text(F.col("b"))).first()
    assert tuple(row) == (None, None)


def test_a_load_stopped_after_its_commit_is_not_repeated(spark, tmp_path, monkeypatch):
    store = Warehouse(spark, str(tmp_path / "store"))
    landed = spark.createDataFrame(
        [("p1", "k1", 1, dt.date(2025, 12, 30), "kafka/30122025/k1.parquet")],
        "production_id string, message_key string, kafka_offset long, ingest_date date, file_name string",
    )
    for f in schemas.LANDED_RECORDS.fields:
        if f.name not in landed.columns:
            landed = landed.withColumn(f.name, F.lit(None).cast(f.dataType))
    append = store.append_batch

    def stops_after(name, df, batch_id):
        append(name, df, batch_id)
        if name == "production_list":
            raise RuntimeError("stopped")

    monkeypatch.setattr(store, "append_batch", stops_after)
    with pytest.raises(RuntimeError):
        landing.load_to_raw(store, landed, "2025-12-30")
    monkeypatch.setattr(store, "append_batch", append)
    landing.load_to_raw(store, landed, "2025-12-31")
    assert store.read("production_list", schemas.PRODUCTION_LIST).count() == 1


def test_an_empty_seed_is_replaced_by_the_next(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    empty = {n: spark.createDataFrame([], s) for n, s in schemas.RAW_TABLES.items()}
    seeds.bootstrap_tables(spark, store, empty)
    full = empty | {"status_table": spark.createDataFrame([(1, "Running")], schemas.STATUS_TABLE)}
    report = {r.table_name: (r.action, r.row_count) for r in seeds.bootstrap_tables(spark, store, full).collect()}
    assert report["status_table"] == ("seeded", 1)


def test_a_damaged_primary_file_leads_to_the_exports(spark, tmp_path):
    for n in seeds.DIMENSIONS:
        seeds.export_csv(spark.createDataFrame([], schemas.RAW_TABLES[n]), str(tmp_path / "csv" / n), "overwrite")
        (tmp_path / f"{n}.parquet").write_bytes(b"PAR1 damaged PAR1")
    read = lambda n: spark.read.schema(schemas.RAW_TABLES[n]).parquet(str(tmp_path / f"{n}.parquet"))
    _, report = seeds.read_with_fallback(spark, read, str(tmp_path / "csv"))
    assert {r.source for r in report.collect()} == {"csv"}


def test_nothing_landed_reads_as_no_rows(spark, tmp_path):
    assert landing.read_landing(spark, str(tmp_path / "none")).count() == 0
