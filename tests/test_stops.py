"""Stops do not depend on the order in which reports arrive."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from plantflow import schemas
from plantflow.streaming import stops

START = datetime(2025, 3, 1, 22, 0, tzinfo=timezone.utc)


def _at(minutes):
    return START + timedelta(minutes=minutes)


def _expected(reports):
    by_machine = {}
    for machine, status, at in reports:
        if machine is not None and at is not None:
            times = by_machine.setdefault(machine, {})
            known = times.get(at)
            times[at] = status if known is None else max(known, status if status is not None else known)
    out = []
    for machine, times in by_machine.items():
        start = None
        for at in sorted(times):
            if times[at] == 2 and start is None:
                start = at
            elif times[at] != 2 and start is not None:
                out.append((machine, start, at, (at - start).total_seconds() / 60))
                start = None
        if start is not None:
            out.append((machine, start, None, None))
    return sorted(out, key=str)


def _follow(spark, folder, batches):
    """Each batch arrives after the stream was stopped and is read after a restart."""
    for batch in batches:
        spark.createDataFrame(batch, schemas.MACHINE_STATUS_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        query = stops.follow_stops(stops.read_status_log(spark, f"{folder}/log"), f"{folder}/stops", f"{folder}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    rows = stops.current_stops(spark, f"{folder}/stops").selectExpr(
        "machine_id", "unix_micros(stopped_at) s", "unix_micros(ended_at) e", "minutes"
    ).collect()
    moment = lambda us: None if us is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=us)
    return sorted(((r.machine_id, moment(r.s), moment(r.e), r.minutes) for r in rows), key=str)


def test_a_late_report_splits_a_stop_and_one_later_joins_it(spark, tmp_path):
    first = [("m", 1, _at(0)), ("m", 2, _at(10)), ("m", 2, _at(3000)), ("m", None, _at(3010)), (None, 2, _at(1)), ("m", 2, None)]
    assert _follow(spark, tmp_path, [first]) == [("m", _at(10), _at(3010), 3000.0)]
    split = [("m", 1, _at(200))]
    assert _follow(spark, tmp_path, [split]) == [("m", _at(10), _at(200), 190.0), ("m", _at(3000), _at(3010), 10.0)]
    joined = [("m", 2, _at(200))]  # of two statuses at one time the larger counts
    assert _follow(spark, tmp_path, [joined]) == [("m", _at(10), _at(3010), 3000.0)]
    changes = stops.changed_stops(spark, f"{tmp_path}/stops").orderBy("batch_id", "stopped_at").collect()
    assert [(c.batch_id, c.minutes, c.withdrawn) for c in changes] == [
        (0, 3000.0, False), (1, 190.0, False), (1, 10.0, False), (2, 3000.0, False), (2, None, True),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_the_same_stops(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(stops, "SNAPSHOT_EVERY", 2)
    rng = random.Random(seed)
    reports = [(rng.choice("ab"), rng.choice([1, 2, 2, 3, None]), _at(rng.randrange(0, 9000, 30))) for _ in range(150)]
    reports += reports[:20]
    rng.shuffle(reports)
    assert _follow(spark, tmp_path, [reports[i::4] for i in range(4)]) == _expected(reports)


def test_a_backlog_of_many_files_is_followed_in_few_batches(spark, tmp_path):
    reports = [("m", 2 if i % 3 else 1, _at(i * 500)) for i in range(24)]
    log = spark.createDataFrame(reports, schemas.MACHINE_STATUS_LOG).repartition(12)
    log.write.parquet(f"{tmp_path}/log")
    assert _follow(spark, tmp_path, [[("m", None, _at(12_000))]]) == _expected([*reports, ("m", None, _at(12_000))])
    assert spark.read.parquet(f"{tmp_path}/stops/updates").select("batch_id").distinct().count() == 1
