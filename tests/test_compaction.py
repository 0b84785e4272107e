"""Compacted landing dates hold the same records in fewer files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plantflow.sources import landing
from plantflow.sources.compaction import compact_landing, read_zone, replaced_files

DAY, NEXT = date(2025, 3, 1), date(2025, 3, 2)


def _land(spark, path, rows):
    records = spark.createDataFrame(rows, "production_id string, message_key string, kafka_offset bigint, ingest_date date")
    missing = {c: F.lit(None).cast("string") for c in landing.LANDED_COLUMNS if c not in records.columns}
    types = {f.name: f.dataType for f in landing.schemas.LANDING_FILES}
    full = records.withColumns(missing).select(*(F.col(c).cast(types[c]).alias(c) for c in landing.LANDED_COLUMNS))
    landing.land_records(full.coalesce(1), path)


def _rows(df):
    return sorted((r.production_id or "", r.message_key, r.kafka_offset, r.ingest_date, r.file_name) for r in df.collect())


@pytest.fixture
def zone(spark, tmp_path):
    path = str(tmp_path / "landing zone")
    for offset in range(4):
        _land(spark, path, [("a", "k", offset, DAY), ("a", "k", offset, DAY), (None, "k", offset, DAY)])
    _land(spark, path, [("b", "k2", 9, NEXT)])
    return path


def test_same_records_in_one_file_per_date(spark, zone):
    before = _rows(landing.read_landing(spark, zone))
    assert len(before) == 13
    assert compact_landing(spark, zone) == 1  # the second date has one file already
    assert _rows(landing.read_landing(spark, zone)) == before
    files = {(r.ingest_date, r.data_file) for r in read_zone(spark, zone).collect()}
    assert len(files) == 2
    assert compact_landing(spark, zone) == 0
    assert {(r.ingest_date, r.data_file) for r in read_zone(spark, zone).collect()} == files


def test_records_landed_later_are_read_beside_and_then_merged(spark, zone):
    compact_landing(spark, zone)
    _land(spark, zone, [("late", "k", 20, DAY)])
    before = _rows(landing.read_landing(spark, zone))
    assert len(before) == 14
    assert compact_landing(spark, zone) == 1
    assert _rows(landing.read_landing(spark, zone)) == before
    assert replaced_files(spark, zone).count() == 5
    assert spark.read.parquet(zone).count() == 14  # readers that know nothing of it find each record once


def test_large_dates_get_files_of_bounded_size(spark, tmp_path):
    path = str(tmp_path / "landing")
    for part in range(8):
        _land(spark, path, [(str(i), "k", part, DAY) for i in range(50)])
    compact_landing(spark, path, max_rows=150)
    sizes = [r["count"] for r in read_zone(spark, path).groupBy("data_file").count().collect()]
    assert sum(sizes) == 400 and len(sizes) == 3
    assert compact_landing(spark, path, max_rows=150) == 0


def test_a_stopped_run_changes_nothing(spark, zone, monkeypatch):
    before = _rows(landing.read_landing(spark, zone))

    def stop(self, name, write, folder):
        write(f"{self.path(name)}/_staging/{folder}-stopped")
        raise RuntimeError("stopped before the rename")

    with monkeypatch.context() as m:
        m.setattr("plantflow.sources.warehouse.Warehouse.commit", stop)
        with pytest.raises(RuntimeError):
            compact_landing(spark, zone)
    assert _rows(landing.read_landing(spark, zone)) == before
    assert compact_landing(spark, zone) == 1
    assert _rows(landing.read_landing(spark, zone)) == before
