"""Physical plans: no Python in the models, pruning and partial aggregation."""

import tempfile
from datetime import date

import pytest

from plantflow import schemas
from plantflow.plans import cleaning, marts
from plantflow.sources import landing, messages
from plantflow.sources.tables import read_raw_tables, read_table
from tests.helpers import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    return (
        cleaning.clean_production(raw["production_list"]),
        cleaning.clean_machines(raw["machine_list"]),
        cleaning.clean_operators(raw["operator_list"]),
        cleaning.clean_status(raw["status_table"]),
    )


def test_models_run_without_python(cleaned):
    for name, df in marts.build_marts(*cleaned).items():
        plan = _plan(df)
        assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_message_decoding_runs_without_python(spark):
    plan = _plan(messages.landable_records(read_table(spark, data_dir("sf0.001"), "raw_messages")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_dedup_limits_rows_before_the_shuffle(spark, cleaned):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(cleaned[0])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2


def test_marts_aggregate_per_key_before_the_lookup(spark, cleaned):
    p, m, _, _ = cleaned
    plan = marts.mart_machine_cost(p, m)._jdf.queryExecution().optimizedPlan().toString()
    agg_at = [i for i, line in enumerate(plan.splitlines()) if "Aggregate" in line]
    join_at = [i for i, line in enumerate(plan.splitlines()) if "Join" in line]
    assert len(agg_at) >= 2 and agg_at[0] < join_at[0] < agg_at[-1]


def test_lookback_prunes_landing_partitions(spark):
    folder = tempfile.mkdtemp(prefix="plantflow-landing-")
    records = messages.landable_records(read_table(spark, data_dir("sf0.001"), "raw_messages"))
    landing.land_records(records, folder)
    scanned = landing.scan_lookback(landing.read_landing(spark, folder), date(2025, 12, 31))
    plan = _plan(scanned)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_rejects_parse_each_message_as_often_as_landing_does(spark):
    from plantflow.streaming import monitors

    sent = spark.createDataFrame([], schemas.RAW_MESSAGES).repartition(2)  # keeps the plan from folding away
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
    once = parses(messages.landable_records(sent))
    assert once and parses(messages.message_rejects(sent)) <= once
    assert parses(monitors.reject_counts(sent)) <= once
