"""Table stores write each run into its own folder and replace only their own tables."""

import pytest

from panelfolio.store import TableStore


def test_store_writes_reads_and_replaces_its_own_tables(spark):
    store = TableStore.for_run(spark, "store-test")
    other = TableStore.for_run(spark, "store-test")
    assert store.root != other.root
    first = store.write(spark.range(3), "t")
    assert first.count() == 3
    second = store.write(spark.range(5), "t")
    assert second.count() == 5


def test_store_never_replaces_a_table_it_did_not_write(spark):
    a = TableStore.for_run(spark, "store-guard")
    a.write(spark.range(2), "t")
    b = TableStore(spark, a.root)
    with pytest.raises(Exception):
        b.write(spark.range(4), "t")
    assert a.read("t").count() == 2


def test_a_rerun_replaces_only_the_partitions_it_writes(spark):
    schema = "yr int, mo int, v string"
    first = TableStore.for_run(spark, "store-parts")
    first.write_parts(spark.createDataFrame([(2016, 1, "a"), (2016, 1, "b"), (2016, 2, "c"), (None, 2, "d")], schema), "t", ("yr", "mo"))
    later = TableStore(spark, first.root)
    got = later.write_parts(spark.createDataFrame([(2016, 1, "new"), (2017, 1, "e")], schema), "t", ("yr", "mo"))
    assert got.columns == ["yr", "mo", "v"]
    assert sorted(r.v for r in got.collect()) == ["c", "d", "e", "new"]


def test_an_empty_partitioned_table_can_be_read_back(spark):
    got = TableStore.for_run(spark, "store-empty").write(spark.createDataFrame([], "a string, b int"), "t", partition_by=("a",))
    assert got.columns == ["a", "b"] and got.isEmpty()
