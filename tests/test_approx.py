"""Approximate statistics stay within their stated error of exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from plantflow import jobs
from plantflow.plans import cleaning
from plantflow.sources.tables import read_table
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_operators_within_5_percent(spark, scale):
    folder = data_dir(scale)
    p = cleaning.clean_production(read_table(spark, folder, "production_list"))
    exact = p.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("operator_id").alias("d"))
    exact = {r["machine_id"]: (r["n"], r["d"]) for r in exact.collect()}
    got = {r["machine_id"]: (r["facts"], r["distinct_operators"]) for r in jobs.approx_distinct_operators_by_machine(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert (got[k][1] == 0) if d == 0 else abs(got[k][1] - d) <= 0.05 * d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_ids_within_2_percent(spark, scale):
    folder = data_dir(scale)
    raw = read_table(spark, folder, "production_list")
    exact = {r["production_date"]: (r["n"], r["d"]) for r in raw.groupBy("production_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("production_id").alias("d")).collect()}
    got = {r["production_date"]: (r["n_rows"], r["distinct_ids"]) for r in jobs.approx_distinct_ids_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert (got[k][1] == 0) if d == 0 else abs(got[k][1] - d) <= 0.02 * d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    p = cleaning.clean_production(read_table(spark, folder, "production_list"))
    m = cleaning.clean_machines(read_table(spark, folder, "machine_list"))
    joined = p.join(m.select("machine_id", "factory_branch"), "machine_id", "left")
    values = {}
    for r in joined.where(F.col("production_value").isNotNull()).select("factory_branch", "production_value").collect():
        values.setdefault(r["factory_branch"], []).append(r["production_value"])
    for r in jobs.approx_value_quantiles_by_branch(spark, folder).collect():
        vs = sorted(values.get(r["factory_branch"], []))
        n = len(vs)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert r[col] is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def test_value_quantiles_rank_nan_above_numbers(spark):
    from datetime import date

    from plantflow import schemas
    from plantflow.plans import reports

    # Made-up facts: machine m1 (Plant A) has 1..50 and ten NaNs, m2 (Plant B) has 1..100,
    # and an unknown machine has two values.
    rows = [(f"a{i}", "m1", "o1", date(2025, 1, 1), float(i), 1, 1, True, 1, 1.0) for i in range(1, 51)]
    rows += [(f"n{i}", "m1", "o1", date(2025, 1, 1), float("nan"), 1, 1, True, 1, 1.0) for i in range(10)]
    rows += [(f"b{i}", "m2", "o1", date(2025, 1, 1), float(i), 1, 1, True, 1, 1.0) for i in range(1, 101)]
    rows += [("x1", "m9", "o1", date(2025, 1, 1), 7.0, 1, 1, True, 1, 1.0), ("x2", None, "o1", None, None, 1, 1, None, 1, 1.0)]
    p = cleaning.clean_production(spark.createDataFrame(rows, schemas.PRODUCTION_LIST))
    m = spark.createDataFrame([("m1", 1, "Plant A", "x"), ("m2", 1, "Plant B", "y")], "machine_id string, row_num int, factory_branch string, machine_name string")
    got = {r["factory_branch"]: r for r in reports.approx_value_quantiles_by_branch(p, m).collect()}
    a, b, none = got["Plant A"], got["Plant B"], got[None]
    assert (a["n_values"], a["p50"]) == (60, 30.0) and math.isnan(a["p90"]) and math.isnan(a["p99"])
    assert (b["n_values"], b["p50"], b["p90"], b["p99"]) == (100, 50.0, 90.0, 99.0)
    assert (none["n_values"], none["p50"], none["p99"]) == (1, 7.0, 7.0)
