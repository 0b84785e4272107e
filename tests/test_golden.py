"""A small hand-built fixture with NULLs, orphans, shared names and rounding ties.

All rows are made up for the test. Expected values were worked out by hand.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.plans import cleaning, marts, quality

MACHINES = [
    ("m1", " alpha-one MACHINE ", "plant a"),
    ("m1", " alpha-one MACHINE ", "plant a"),
    ("m2", "Alpha-One Machine", "Plant B"),
    ("m3", "beta machine", "plant d"),
    ("m4", "idle machine", "Plant C"),
    (None, "ghost machine", None),
]
OPERATORS = [
    ("o1", " ana d'ávila ", "000.000.001-00", "+55 (11) 0000-0001", " ANA@Example.com "),
    ("o2", "BRUNO LIMA", "00000000200", "55 11 0000 0001", "bruno@example"),
    ("o3", "caio reis", None, "n/a", None),
    (None, "nobody", None, None, None),
]
STATUSES = [(1, " running "), (2, "STOPPED"), (3, "Maintenance"), (3, "Maintenance")]


def _d(s):
    return date.fromisoformat(s)


FACTS = [
    ("p1", "m1", "o1", _d("2025-01-31"), 100.00, 1, 10, False, None, None),
    ("p1", "m1", "o1", _d("2025-01-31"), 100.00, 1, 10, False, None, None),
    ("p2", "m1", "o1", _d("2025-01-31"), 100.01, 3, 20, True, 30, 50.25),
    ("p3", "m2", "o2", _d("2025-02-01"), 200.50, 3, 30, True, 60, 100.50),
    ("p4", "m3", "o2", _d("2025-02-01"), 300.00, 2, 40, False, 15, 75.00),
    ("p5", "m9", "o9", _d("2024-02-01"), 50.00, 9, 5, True, 10, 60.00),
    ("p6", "m3", "o3", _d("2025-02-01"), 99.50, 1, None, None, 20, 80.00),
    ("p7", "m3", "o3", _d("2025-03-01"), 150.00, 3, 15, True, None, None),
    (None, "m1", "o1", _d("2025-03-01"), 10.00, 1, 1, False, None, None),
    (None, "m1", "o1", _d("2025-03-01"), 10.00, 1, 1, False, None, None),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    p = cleaning.clean_production(spark.createDataFrame(FACTS, schemas.PRODUCTION_LIST))
    m = cleaning.clean_machines(spark.createDataFrame(MACHINES, schemas.MACHINE_LIST))
    o = cleaning.clean_operators(spark.createDataFrame(OPERATORS, schemas.OPERATOR_LIST))
    s = cleaning.clean_status(spark.createDataFrame(STATUSES, schemas.STATUS_TABLE))
    return p, m, o, s


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_production(cleaned):
    p = {r["production_id"]: r for r in cleaned[0].collect()}
    assert len(p) == 8 and None in p
    assert (p["p4"]["maintenance_time"], p["p4"]["maintenance_cost"]) == (0, 0.0)
    assert (p["p6"]["maintenance_time"], p["p6"]["maintenance_cost"]) == (20, 80.0)
    assert (p["p7"]["maintenance_time"], p["p7"]["maintenance_cost"]) == (None, None)
    assert (p["p2"]["month"], p["p2"]["year"]) == (1, 2025)


def test_clean_dimensions(cleaned):
    _, m, o, s = cleaned
    machines = _as_dict(m, "machine_id", "machine_name")
    assert len(machines) == 5 and None in machines
    assert machines["m1"] == machines["m2"] == "Alpha-One Machine"
    ops = {r["operator_id"]: r for r in o.collect()}
    assert set(ops) == {"o1", "o2", "o3"}
    assert (ops["o1"]["operator_name"], ops["o1"]["operator_phone"], ops["o1"]["operator_email"]) == (
        "Ana D'Ávila",
        "551100000001",
        "ana@example.com",
    )
    assert ops["o3"]["operator_phone"] == ""
    assert _as_dict(s, "status_id", "status_description") == {1: "Running", 2: "Stopped", 3: "Maintenance"}
    for df in (m, o, s):
        assert {r["row_num"] for r in df.select("row_num").collect()} == {1}


def test_marts(cleaned):
    p, m, o, s = cleaned
    built = marts.build_marts(p, m, o, s)
    assert built["mart_production"].count() == 8
    p5 = built["mart_production"].where(F.col("production_value") == 50.0).first()
    assert (p5["operator_name"], p5["machine_name"], p5["status_description"]) == (None, None, None)
    assert built["mart_produced_by_date"].count() == 8
    cost = {(r["year"], r["month"]): r["total_maintenance_cost"] for r in built["mart_cost_maintenance_by_date"].collect()}
    assert cost == {(2024, 2): 60.0, (2025, 1): 50.25, (2025, 2): 100.5, (2025, 3): None}
    assert _as_dict(built["mart_count_status"], "status_description", "count") == {
        "Running": 3, "Stopped": 1, "Maintenance": 3, None: 1,
    }
    assert _as_dict(built["mart_machine_cost"], "machine_name", "total_maintenance_cost") == {
        "Alpha-One Machine": 150.75, "Beta Machine": None, None: 60.0,
    }
    expected_events = {"Alpha-One Machine": 2, "Beta Machine": 1, None: 1}
    assert _as_dict(built["mart_machine_count"], "machine_name", "total_machines") == expected_events
    assert _as_dict(built["mart_total_maintenance_by_machine"], "machine_name", "amount_maintenance") == expected_events
    assert _as_dict(built["mart_avg_produced_by_day"], "production_date", "avg_production") == {
        _d("2024-02-01"): 50.0, _d("2025-01-31"): 100.01, _d("2025-02-01"): 200.0, _d("2025-03-01"): 80.0,
    }
    assert _as_dict(built["mart_produced_by_branch"], "factory_branch", "produced_by_branch") == {
        "Plant A": 210.01, "Plant B": 200.5, "Plant D": 549.5, None: 50.0,
    }
    assert _as_dict(built["mart_produced_by_operator"], "operator_name", "produced_by_operator") == {
        "Bruno Lima": 500.5, "Caio Reis": 249.5, "Ana D'Ávila": 210.01, None: 50.0,
    }
    assert built["mart_production_efficiency"].first()["production_efficiency"] == 0.12
    assert _as_dict(built["mart_total_value_produced"], "production_date", "total_value_produced") == {
        _d("2024-02-01"): 50.0, _d("2025-01-31"): 200.01, _d("2025-02-01"): 600.0, _d("2025-03-01"): 160.0,
    }
    assert _as_dict(built["mart_units_produced_by_machine"], "machine_name", "units_produced_by_machine") == {
        "Alpha-One Machine": 50, "Beta Machine": 15, None: 5,
    }


def test_quality_report(spark, cleaned):
    p, m, o, s = cleaned
    tables = {"clean_production": p, "clean_machines": m, "clean_operators": o, "clean_status": s}
    rows = quality.quality_report(tables).collect()
    assert len(rows) == 19
    warned = {(r["column_name"], r["check_name"]) for r in rows if r["status"] == "warn"}
    assert warned == {
        ("production_id", "not_null"),
        ("machine_id", "not_null"),
        ("operator_cpf", "not_null"),
        ("operator_email", "not_null"),
        ("factory_branch", "accepted_values"),
        ("operator_phone", "unique"),
        ("operator_cpf", "match_regex"),
        ("operator_email", "match_regex"),
    }
    assert all(r["failures"] == 1 for r in rows if r["status"] == "warn")


def test_efficiency_is_null_without_value(spark):
    empty = spark.createDataFrame([], schemas.PRODUCTION_LIST)
    rows = marts.mart_production_efficiency(cleaning.clean_production(empty)).collect()
    assert len(rows) == 1 and rows[0]["production_efficiency"] is None


def test_scoping_never_adds_failures(spark, cleaned):
    from plantflow.operators import checks

    p = cleaned[0]
    scope = F.col("units_produced") > 10
    scoped = checks.check_scoped(p, scope, checks.check_not_null, "maintenance_time")
    unscoped = checks.check_not_null(p, "maintenance_time")
    assert scoped.count() <= unscoped.count()
    assert sorted(scoped.collect(), key=str) == sorted(unscoped.where(scope).collect(), key=str)
