"""Rewritten tables switch from one whole version to the next."""

import pytest

from plantflow.sources.warehouse import Warehouse


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_readers_see_the_old_or_the_new_table(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.overwrite("t", spark.range(3))
    begun = store.read("t")
    store.overwrite("t", spark.range(5))
    assert _ids(begun) == [0, 1, 2] and _ids(store.read("t")) == [0, 1, 2, 3, 4]


def test_a_rewrite_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.overwrite("t", spark.range(3))
    with pytest.raises(Exception, match="stopped halfway"):
        store.overwrite("t", spark.range(0, 100, 1, 4).selectExpr("if(id < 90, id, raise_error('stopped halfway')) as id"))
    assert _ids(store.read("t")) == [0, 1, 2] and not store.is_empty("t")


def test_a_table_can_be_rewritten_from_itself(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.overwrite("t", spark.range(4))
    assert _ids(store.overwrite("t", store.read("t").where("id % 2 = 0"))) == [0, 2]


def test_only_own_old_versions_are_removed(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).overwrite("t", spark.range(1))
    store = Warehouse(spark, str(tmp_path))
    for n in (2, 3, 4):
        store.overwrite("t", spark.range(n))
    assert store.versions("t") == [1, 3, 4]
