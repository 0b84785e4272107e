"""When maintenance is due, by hand and against a plain walk through the reports. All rows are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

from plantflow.plans.upkeep import maintenance_due

LOG = "machine_id string, status_id int, reported_at timestamp"
MACHINES = "machine_id string, machine_name string, factory_branch string"


def _walk(rows):
    """Per machine: end of the last maintenance, minutes run since, usual minutes and whether it is due."""
    log = defaultdict(dict)
    for machine, status, at in rows:
        if machine is not None and at is not None:
            log[machine][at] = max(log[machine].get(at, -1), -1 if status is None else status)
    end = max(at for reports in log.values() for at in reports)
    out = {}
    for machine, reports in log.items():
        times = sorted(reports)
        ran, totals, finished, before = 0.0, [], None, None
        for at, until in zip(times, [*times[1:], end]):
            if reports[at] == 3 and before != 3:
                totals.append(ran)
            if reports[at] != 3 and before == 3:
                finished = at
            if reports[at] == 1:
                ran += (until - at) / timedelta(minutes=1)
            before = reports[at]
        usual = median(b - a for a, b in zip(totals, totals[1:])) if len(totals) > 1 else None
        since = ran - (totals[-1] if totals else 0)
        out[machine] = (finished, round(since, 6), usual and round(usual, 6), None if usual is None else since > usual)
    return out


def _got(spark, rows, machines=()):
    found = maintenance_due(spark.createDataFrame(rows, LOG), spark.createDataFrame(list(machines), MACHINES)).collect()
    assert len({r.machine_id for r in found}) == len(found)
    utc = lambda t: t and t.astimezone(timezone.utc)
    return {r.machine_id: (utc(r.last_maintenance_end), round(r.running_minutes, 6), r.usual_minutes and round(r.usual_minutes, 6), r.due) for r in found}


def test_running_time_by_hand(spark):
    at = lambda d, h: datetime(2025, 1, d, h, tzinfo=timezone.utc)
    rows = [
        ("a", 1, at(1, 0)), ("a", 3, at(1, 1)), ("a", 3, at(2, 5)), ("a", 1, at(2, 6)), ("a", 3, at(2, 8)), ("a", 1, at(2, 9)),
        ("new", 1, at(3, 0)), ("now", 1, at(1, 0)), ("now", 3, at(2, 0)), (None, 3, at(9, 0)), ("a", 3, None),
    ]
    assert _got(spark, rows, [("a", "A", "P")]) == {
        "a": (at(2, 9), 15 * 60, 120, True), "new": (None, 0, None, None), "now": (None, 0, None, None),
    }
    assert _got(spark, [("x", 2, at(1, 0))]) == {"x": (None, 0, None, None)}
    assert maintenance_due(spark.createDataFrame([], LOG), spark.createDataFrame([], MACHINES)).count() == 0


def test_any_log_agrees_with_a_walk_through_it(spark):
    rng = random.Random(3)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [
        (rng.choice("aaabcd"), rng.choice([1, 1, 2, 3, 3, 9, None]), start + timedelta(hours=rng.randrange(0, 400, 2), milliseconds=rng.choice([0, 0, 7])))
        for _ in range(400)
    ]
    assert _got(spark, rows + rows[:50]) == _walk(rows)
