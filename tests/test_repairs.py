"""Rejected records are repaired once, or kept in quarantine."""

from datetime import date

from plantflow import schemas
from plantflow.sources import landing
from plantflow.sources.repairs import QUARANTINE, repair_rejected, rejected_records, settled
from plantflow.sources.warehouse import Warehouse


def _landed(spark, rows):
    """Rows of (id, date, time, cost, key, offset, file), made up for the tests."""
    full = [(i, "m", "o", day, 1.5, 1, 2, True, time, cost, key, offset, date(2025, 3, 1), file) for i, day, time, cost, key, offset, file in rows]
    return spark.createDataFrame(full, schemas.LANDED_RECORDS)


ROWS = [
    ("fine", "2025-02-01", "45", "1.5", "k", 2, "f"),
    ("slashes", "28/02/2025", "45", "1.5", "k", 2, "f"),
    ("no such day", "30/02/2025", "45", "1.5", "k", 2, "f"),
    ("zeros", "2025-02-01", "45.00", None, "k", 2, "processed_f"),
    ("zeros", "2025-02-01", "45.00", None, "k", 2, "processed_f"),
    ("half", None, "45.5", "1,5", "k", 2, "f"),
    ("comma", "2025-02-01", None, " 1234,56 ", "k", 2, "f"),
    ("both marks", "2025-02-01", None, "1.234,56", "k", 2, "f"),
    ("three digits", "2025-02-01", None, "1,234", "k", 2, "f"),
    ("replaced", "01/02/2025", "45", "1.5", "k", 1, "f"),
]


def test_other_spellings(spark):
    got = sorted(
        (r.production_id, r.production_date, r.maintenance_time, r.maintenance_cost, r.bad_column)
        for r in rejected_records(_landed(spark, ROWS)).collect()
        if r.production_id != "no such day" and r.production_id != "half"
    )
    day = date(2025, 2, 1)
    assert got == [
        ("both marks", day, None, None, "maintenance_cost"),
        ("comma", day, None, 1234.56, None),
        ("slashes", date(2025, 2, 28), 45, 1.5, None),
        ("three digits", day, None, None, "maintenance_cost"),
        ("zeros", day, 45, None, None),
        ("zeros", day, 45, None, None),
    ]
    bad = {r.production_id: (r.bad_column, r.maintenance_cost) for r in rejected_records(_landed(spark, ROWS)).collect()}
    assert bad["no such day"] == ("production_date", 1.5) and bad["half"] == ("maintenance_time", 1.5)


def test_a_rerun_appends_only_what_is_new(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    assert repair_rejected(store, _landed(spark, ROWS)).count() == 8
    assert repair_rejected(store, _landed(spark, ROWS)).count() == 0
    more = [*ROWS, ("new", "02/02/2025", None, None, "k2", 5, "f")]
    assert [r.production_id for r in repair_rejected(store, _landed(spark, more)).collect()] == ["new"]
    facts = sorted(r.production_id for r in store.read("production_list").collect())
    assert facts == ["comma", "new", "slashes", "zeros", "zeros"]
    assert settled(store, QUARANTINE).count() == 4


def test_a_stop_before_the_commit_is_made_good(spark, tmp_path, monkeypatch):
    store = Warehouse(spark, str(tmp_path))
    whole = Warehouse.append_batch

    def stop(self, name, df, batch_id):
        if name == "production_list":
            raise RuntimeError("stopped")
        return whole(self, name, df, batch_id)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append_batch", stop)
        try:
            repair_rejected(store, _landed(spark, ROWS))
        except RuntimeError:
            pass
    assert settled(store, QUARANTINE).count() == 0
    more = [*ROWS, ("new", "02/02/2025", None, None, "k2", 5, "f")]
    assert repair_rejected(store, _landed(spark, more)).count() == 9
    assert store.read("production_list").count() == 5 and settled(store, QUARANTINE).count() == 4


def test_rejects_of_a_stopped_load_count_once(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    landed = _landed(spark, ROWS)
    rejects = landing.conform_records(landed).where("bad_column is not null")
    store.append_batch("load_rejects", rejects, "stopped-before-its-commit")
    assert landing.load_rejects(store).count() == 0
    landing.load_to_raw(store, landed, date(2025, 3, 1))
    assert sorted(r.production_id for r in landing.load_rejects(store).collect()) == [
        "both marks", "comma", "half", "no such day", "slashes", "three digits",
    ]
