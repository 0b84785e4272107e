"""Worker groups, machine availability, message tracing and restated days, worked out by hand. All rows are made up for the test."""

import os
from collections import Counter
from datetime import date, datetime, timezone

from plantflow import jobs
from plantflow.plans import availability, tracing, workers

WORKER = "operator_id string, operator_cpf string, operator_phone string, operator_email string"


def test_long_chains_and_common_values_form_groups(spark):
    chain = [(f"c{i:03}", f"{i // 2:03}.9", f"{(i + 1) // 2}5" if i else None, "") for i in range(40)]
    hub = [(f"h{i:03}", None, "", "all@example.com") for i in range(300)]
    alone = [("x1", "--", None, None), ("x2", "--", None, None)]
    got = {r.operator_id: r for r in workers.duplicate_operator_groups(spark.createDataFrame(chain + hub + alone, WORKER)).collect()}
    assert len(got) == 340 and {(r.group_id, r.group_size) for r in got.values()} == {("c000", 40), ("h000", 300)}
    assert tuple(got["c000"])[3:] == (True, False, False) and tuple(got["c001"])[3:] == (True, True, False) and got["h007"].same_email


def test_time_is_cut_at_midnight_and_adds_up(spark):
    at = lambda d, h, m=0: datetime(2025, 1, d, h, m, tzinfo=timezone.utc)
    log = [
        ("a", 1, at(1, 22)), ("a", 1, at(1, 22)), ("a", 2, at(1, 23)), ("a", None, at(1, 23)), ("a", None, at(3, 6)), ("b", 9, at(3, 12)),
        (None, 1, at(9, 1)), ("a", 1, None), ("c", 1, at(3, 11, 30)), ("c", 3, at(3, 11, 45)),
    ]
    rows = spark.createDataFrame(log, "machine_id string, status_id int, reported_at timestamp")
    got = availability.machine_availability(rows, spark.createDataFrame([(1, "Running"), (2, "Stopped"), (None, "?")], "status_id int, status_description string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        ("a", date(2025, 1, 1), 1, "Running", 60.0, 0.5), ("a", date(2025, 1, 1), 2, "Stopped", 60.0, 0.5), ("a", date(2025, 1, 2), 2, "Stopped", 1440.0, 1.0),
        ("a", date(2025, 1, 3), 2, "Stopped", 360.0, 0.5), ("a", date(2025, 1, 3), None, None, 360.0, 0.5),
        ("c", date(2025, 1, 3), 1, "Running", 15.0, 0.5), ("c", date(2025, 1, 3), 3, None, 15.0, 0.5),
    ], key=str)


def test_messages_are_traced_to_their_end(spark):
    good, bad = '{"production_id":"p","maintenance_time":"5"}', '{"maintenance_time":"abc"}'
    sent = [
        ('"01032025_1"', f"[{good}]"), ('"20032025_1"', f"[{good},{good}]"), ('"20032025_1"', f"[{good},{bad}]"), ('"20032025_2"', " [ ] "),
        ("x", None), (None, "[]"), (None, f"[{good}]"), ('"20032025_3"', good), ('"06032025_1"', f"[{bad}]"),
    ]
    rows = [(k and k.encode(), v and v.encode(), "t", 0, i, datetime(2025, 4, 1), 0) for i, (k, v) in enumerate(sent)]
    topic = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = [tuple(r)[2:] for r in tracing.trace_messages(topic).orderBy("kafka_offset").collect()]
    assert got == [
        ("outside_window", 1, 0, 0), ("replaced", 2, 0, 0), ("loaded", 2, 1, 1), ("empty", 0, 0, 0), ("empty", 0, 0, 0), ("empty", 0, 0, 0),
        ("rejected", 0, 0, 0), ("rejected", 0, 0, 0), ("loaded", 1, 0, 1),
    ]


def test_only_changed_dates_are_restated(spark):
    schema = "production_date date, units_produced int, production_value double"
    old = [(date(2025, 1, 1), 1, 1.0), (date(2025, 1, 2), None, 2.0), (None, 3, None)]
    after = spark.createDataFrame([*old, (None, None, 0.125), (date(2025, 1, 3), None, None)], schema)
    got = {r.production_date: tuple(r)[1:] for r in tracing.restated_days(spark.createDataFrame(old, schema), after).collect()}
    assert got == {None: (1, 2, 3, 3, None, 0.13), date(2025, 1, 3): (0, 1, None, None, None, None)}


def test_jobs_keep_their_sums(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    output = {r.operator_id: (r.facts, r.units) for r in jobs.operator_output(spark, source).collect()}
    facts, units = Counter(), Counter()
    for r in jobs.operator_monthly_summary(spark, source).collect():
        facts[r.operator_id] += r.facts
        units[r.operator_id] += r.units or 0
    assert {k: (facts[k], units[k]) for k in facts} == {k: (f, u or 0) for k, (f, u) in output.items()}
    assert jobs.restated_days(spark, source).count() > 0 and jobs.duplicate_operator_groups(spark, source).where("group_size < 2").isEmpty()
