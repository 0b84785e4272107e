"""Typing, lookback, latest landing per key, and atomic, replay-safe loads.

All landed rows below are made up for the test.
"""

import tempfile
from datetime import date, timedelta

import pytest

from plantflow import schemas
from plantflow.sources import landing, seeds
from plantflow.sources.warehouse import Warehouse

AS_OF = date(2025, 12, 31)


def _landed(pid, key, offset, ingest, file_name=None, **over):
    row = {
        "production_id": pid,
        "machine_id": "m1",
        "operator_id": "o1",
        "production_date": "2025-12-01",
        "production_value": 10.0,
        "production_status": 1,
        "units_produced": 5,
        "maintenance": True,
        "maintenance_time": "45",
        "maintenance_cost": "12.5",
        "message_key": key,
        "kafka_offset": offset,
        "ingest_date": ingest,
        "file_name": file_name or f"kafka/{ingest:%d%m%Y}/{key}.parquet",
    }
    row.update(over)
    return tuple(row[c] for c in schemas.LANDED_RECORDS.fieldNames())


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_RECORDS)


@pytest.fixture()
def store(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="plantflow-store-"))


def test_conform_values(spark):
    rows = [
        _landed("a", "k", 1, AS_OF, maintenance_time="45"),
        _landed("b", "k", 1, AS_OF, maintenance_time=None),
        _landed("c", "k", 1, AS_OF, maintenance_time="abc"),
        _landed("d", "k", 1, AS_OF, maintenance_time="45.0"),
        _landed("e", "k", 1, AS_OF, maintenance_cost="1234,56"),
        _landed("f", "k", 1, AS_OF, production_date="01/12/2025", maintenance_time="abc"),
        _landed("g", "k", 1, AS_OF, maintenance_cost=" 1.5e2 ", maintenance_time=" -7 "),
        _landed("h", "k", 1, AS_OF, production_status=2**31),
        _landed("i", "k", 1, AS_OF, production_date="2025-02-30"),
    ]
    got = {r["production_id"]: r for r in landing.conform_records(_frame(spark, rows)).collect()}
    assert (got["a"]["maintenance_time"], got["a"]["bad_column"]) == (45, None)
    assert (got["b"]["maintenance_time"], got["b"]["bad_column"]) == (None, None)
    assert (got["c"]["maintenance_time"], got["c"]["bad_column"]) == (None, "maintenance_time")
    assert got["d"]["bad_column"] == "maintenance_time"
    assert got["e"]["bad_column"] == "maintenance_cost"
    assert got["f"]["bad_column"] == "production_date"
    assert (got["g"]["maintenance_cost"], got["g"]["maintenance_time"], got["g"]["bad_column"]) == (150.0, -7, None)
    assert got["h"]["bad_column"] == "production_status"
    assert got["i"]["bad_column"] == "production_date"


def test_latest_landing_replaces_the_earlier_one_whole(spark):
    rows = [
        _landed("a", "k1", 10, AS_OF),
        _landed("b", "k1", 10, AS_OF),
        _landed("c", "k1", 20, AS_OF),
        _landed("d", "k2", 5, AS_OF, file_name="kafka/x/processed_k2.parquet"),
        _landed("e", "k2", 3, AS_OF),
    ]
    got = sorted(r["production_id"] for r in landing.latest_per_key(_frame(spark, rows)).collect())
    assert got == ["c", "e"]


def test_lookback_window(spark):
    rows = [_landed(str(d), f"k{d}", d, AS_OF - timedelta(days=d)) for d in (0, 14, 15, -1)]
    got = sorted(r["production_id"] for r in landing.scan_lookback(_frame(spark, rows), AS_OF).collect())
    assert got == ["0", "14"]


def test_load_is_atomic_replay_safe_and_records_files(spark, store):
    rows = [
        _landed("a", "k1", 10, AS_OF),
        _landed("b", "k1", 20, AS_OF),
        _landed("c", "k2", 30, AS_OF, maintenance_time="abc"),
        _landed("d", "k3", 40, AS_OF - timedelta(days=20)),
    ]
    landed = _frame(spark, rows)
    first = landing.load_to_raw(store, landed, AS_OF, "b1")
    assert sorted(r["production_id"] for r in first.collect()) == ["b"]
    rejects = store.read("load_rejects").collect()
    assert [(r["production_id"], r["bad_column"]) for r in rejects] == [("c", "maintenance_time")]
    # A replay of the same batch id appends nothing.
    landing.load_to_raw(store, landed, AS_OF, "b1")
    assert store.read("production_list").count() == 1
    # A later run over the same files finds them loaded.
    again = landing.load_to_raw(store, landed, AS_OF, "b2")
    assert again.count() == 0
    assert store.read("production_list").count() == 1


def test_failure_before_recording_files_loads_them_next_time(spark, store):
    landed = _frame(spark, [_landed("a", "k1", 10, AS_OF)])
    ledger = landing.FileLedger(store)
    assert ledger.unloaded(landed).count() == 1  # read, but the run stopped before the write
    out = landing.load_to_raw(store, landed, AS_OF, "b1")
    assert out.count() == 1 and ledger.unloaded(landed).count() == 0


def test_bootstrap_seeds_only_missing_or_empty_tables(spark, store):
    facts = spark.createDataFrame([("p1", "m1", "o1", AS_OF, 1.0, 1, 1, True, 1, 1.0)], schemas.PRODUCTION_LIST)
    machines = spark.createDataFrame([("m1", "x", "Plant A"), ("m1", "x", "Plant A")], schemas.MACHINE_LIST)
    operators = spark.createDataFrame([("o1", "n", None, None, None)], schemas.OPERATOR_LIST)
    status = spark.createDataFrame([(1, "Running")], schemas.STATUS_TABLE)
    store.append_batch("production_list", facts.union(facts), "existing")
    store.append_batch("machine_list", machines.limit(0), "empty")
    seed = {"production_list": facts, "machine_list": machines, "operator_list": operators, "status_table": status}
    report = {r["table_name"]: (r["action"], r["row_count"]) for r in seeds.bootstrap_tables(spark, store, seed).collect()}
    assert report == {
        "production_list": ("kept", 2),
        "machine_list": ("seeded", 2),
        "operator_list": ("seeded", 1),
        "status_table": ("seeded", 1),
    }
    again = {r["table_name"]: r["action"] for r in seeds.bootstrap_tables(spark, store, seed).collect()}
    assert set(again.values()) == {"kept"}


def test_csv_round_trip_and_if_absent(spark):
    folder = tempfile.mkdtemp(prefix="plantflow-csv-")
    # Awkward values made up for the test: quotes, commas, tabs, padding, NULL versus empty.
    rows = [("o1", ' ana "x", d\'ávila ', "", None, "tab\there\nnext line"), (None, "  ", '""', "a,b", "ünï")]
    df = spark.createDataFrame(rows, schemas.OPERATOR_LIST)
    seeds.export_csv(df, f"{folder}/ops", "overwrite")
    back = seeds.read_csv(spark, f"{folder}/ops", schemas.OPERATOR_LIST)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    seeds.export_csv(df.limit(1), f"{folder}/ops", "if_absent")
    assert seeds.read_csv(spark, f"{folder}/ops", schemas.OPERATOR_LIST).count() == 2


def test_read_with_fallback_uses_csv_for_all_when_primary_fails(spark):
    folder = tempfile.mkdtemp(prefix="plantflow-fallback-")
    tables = {
        "machine_list": spark.createDataFrame([("m1", "x", "Plant A")], schemas.MACHINE_LIST),
        "operator_list": spark.createDataFrame([("o1", "n", None, None, None)], schemas.OPERATOR_LIST),
        "status_table": spark.createDataFrame([(1, "Running"), (2, "Stopped")], schemas.STATUS_TABLE),
    }
    for n, df in tables.items():
        seeds.export_csv(df, f"{folder}/{n}")

    def primary(name):
        if name == "status_table":
            return spark.read.parquet(f"{folder}/missing")
        return tables[name]

    _, report = seeds.read_with_fallback(spark, primary, folder)
    got = {r["table_name"]: (r["source"], r["row_count"]) for r in report.collect()}
    assert got == {"machine_list": ("csv", 1), "operator_list": ("csv", 1), "status_table": ("csv", 2)}
    with pytest.raises(Exception):
        seeds.read_with_fallback(spark, primary, f"{folder}/nowhere")


def test_table_with_only_an_unfinished_staging_folder_counts_as_empty(spark, store):
    facts = spark.createDataFrame([("p1", "m1", "o1", AS_OF, 1.0, 1, 1, True, 1, 1.0)], schemas.PRODUCTION_LIST)
    facts.write.parquet(f"{store.path('production_list')}/_staging/crashed-run")
    assert store.is_empty("production_list")
    store.append_batch("production_list", facts, "b1")
    assert not store.is_empty("production_list")
    assert store.read("production_list").count() == 1


def test_tables_can_be_registered_for_sql(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="plantflow-store-"), database="plantflow_test")
    facts = spark.createDataFrame([("p1", "m1", "o1", AS_OF, 1.0, 1, 1, True, 1, 1.0)], schemas.PRODUCTION_LIST)
    store.append_batch("production_list", facts, "b1")
    assert spark.sql("SELECT count(*) FROM plantflow_test.production_list").first()[0] == 1
    store.append_batch("production_list", facts.union(facts), "b2")
    assert spark.sql("SELECT count(*) FROM plantflow_test.production_list").first()[0] == 3
    store.overwrite("summary", facts.groupBy("machine_id").count())
    assert spark.sql("SELECT `count` FROM plantflow_test.summary").first()[0] == 1
    store.overwrite("summary", facts.union(facts).groupBy("machine_id").count())
    assert spark.sql("SELECT `count` FROM plantflow_test.summary").first()[0] == 2


def test_seeded_table_accepts_later_batches(spark, store):
    folder = tempfile.mkdtemp(prefix="plantflow-seed-")
    facts = spark.createDataFrame([("p1", "m1", "o1", AS_OF, 1.0, 1, 1, True, 1, 1.0)], schemas.PRODUCTION_LIST)
    paths = {}
    for name, schema in schemas.RAW_TABLES.items():
        df = facts if name == "production_list" else spark.createDataFrame([], schema)
        seeds.export_csv(df, f"{folder}/{name}")
        paths[name] = f"{folder}/{name}"
    report = {r["table_name"]: r["row_count"] for r in seeds.load_seeds(spark, store, paths).collect()}
    assert report["production_list"] == 1
    store.append_batch("production_list", facts, "b1")
    assert store.read("production_list", schemas.PRODUCTION_LIST).count() == 2
    seeds.load_seeds(spark, store, paths)  # replaces everything, loaded batches included
    assert store.read("production_list", schemas.PRODUCTION_LIST).count() == 1
