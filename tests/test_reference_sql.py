"""Every job with reference SQL returns exactly what the SQL states."""

import pytest

from plantflow import jobs
from plantflow.plans import sql as model_sql
from plantflow.sources import sql as ingest_sql
from plantflow.streaming import sql as stream_sql
from tests.helpers import assert_same_rows, data_dir, duck, duck_rows

MODULES = [model_sql, ingest_sql, stream_sql]
NAMES = sorted(
    name
    for name in dir(jobs)
    if callable(getattr(jobs, name))
    and not name.startswith("_")
    and any(hasattr(m, name.upper()) and isinstance(getattr(m, name.upper()), str) for m in MODULES)
)


def _sql(name):
    for m in MODULES:
        if isinstance(getattr(m, name.upper(), None), str):
            return getattr(m, name.upper())
    raise KeyError(name)


def test_every_model_has_reference_sql():
    assert len(NAMES) >= 58


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duck_rows(duck(folder), _sql(name))
    actual = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(actual, expected)
