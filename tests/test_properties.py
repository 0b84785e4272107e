"""Properties: repeats and partitioning do not change results; counts add up."""

import pytest
from pyspark.sql import functions as F

from plantflow.plans import cleaning, marts, reports
from plantflow.sources.tables import read_raw_tables
from tests.helpers import assert_same_rows, data_dir


def _build(raw):
    c = (
        cleaning.clean_production(raw["production_list"]),
        cleaning.clean_machines(raw["machine_list"]),
        cleaning.clean_operators(raw["operator_list"]),
        cleaning.clean_status(raw["status_table"]),
    )
    return c, marts.build_marts(*c)


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_tables(spark, data_dir("odd"))


def test_repeated_and_repartitioned_input_changes_no_mart(raw):
    _, base = _build(raw)
    shaken = {n: df.union(df).repartition(7) for n, df in raw.items()}
    _, again = _build(shaken)
    for name in base:
        assert_same_rows(again[name].collect(), base[name].collect())


def test_counts_add_up(raw):
    (p, m, o, s), built = _build(raw)
    n = p.count()
    assert built["mart_count_status"].agg(F.sum("count")).first()[0] == n
    by_branch = reports.status_by_branch(p, m, s)
    assert by_branch.agg(F.sum("facts")).first()[0] == n
    summed = by_branch.groupBy("status_description").agg(F.sum("facts").alias("count"))
    assert_same_rows(summed.collect(), built["mart_count_status"].collect())
    daily = reports.branch_daily_summary(p, m).groupBy("production_date").agg(F.sum("facts").alias("n"))
    per_date = p.groupBy("production_date").agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(daily.collect(), per_date.collect())
