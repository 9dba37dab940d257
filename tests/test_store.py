"""The versioned mart store: whole replacement, partition replacement, stopped runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wavefold.sources.store import MartStore


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "wave").collect())


def test_replace_whole_and_one_partition(spark, scratch_dir):
    store = MartStore(spark, os.path.join(scratch_dir, "mart"))
    first = spark.createDataFrame([("a", 2020), ("b", 2021), ("c", 2022)], "k string, wave int")
    store.write("t", first, partition_by="wave")
    assert _rows(store.read("t")) == [("a", 2020), ("b", 2021), ("c", 2022)]

    store.replace_partitions({"t": (spark.createDataFrame([("z", 2021)], "k string, wave int"), "wave")}, 2021)
    assert _rows(store.read("t")) == [("a", 2020), ("c", 2022), ("z", 2021)]
    # the same replacement again leaves the table unchanged
    store.replace_partitions({"t": (spark.createDataFrame([("z", 2021)], "k string, wave int"), "wave")}, 2021)
    assert _rows(store.read("t")) == [("a", 2020), ("c", 2022), ("z", 2021)]

    store.write("t", spark.createDataFrame([("q", 2020)], "k string, wave int"), partition_by="wave")
    assert _rows(store.read("t")) == [("q", 2020)]


def test_uncommitted_snapshot_is_invisible(spark, scratch_dir):
    root = os.path.join(scratch_dir, "mart")
    store = MartStore(spark, root)
    store.write("t", spark.createDataFrame([("a", 1)], "k string, wave int"))
    # a run that wrote its files but stopped before committing
    spark.createDataFrame([("b", 2)], "k string, wave int").write.parquet(os.path.join(root, "t", "v-stopped"))
    assert _rows(store.read("t")) == [("a", 1)]


def test_a_stop_between_two_tables_shows_neither(spark, scratch_dir):
    store = MartStore(spark, os.path.join(scratch_dir, "mart"))
    for name in ("a", "b"):
        store.write(name, spark.createDataFrame([("old", 1)], "k string, wave int"), partition_by="wave")
    new = spark.createDataFrame([("new", 1)], "k string, wave int")
    fails = new.withColumn("k", F.expr("raise_error('made up for the test')").cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        store.replace_partitions({"a": (new, "wave"), "b": (fails, "wave")}, 1)
    assert _rows(store.read("a")) == _rows(store.read("b")) == [("old", 1)]
    store.replace_partitions({"a": (new, "wave"), "b": (new, "wave")}, 1)
    assert _rows(store.read("a")) == _rows(store.read("b")) == [("new", 1)]
