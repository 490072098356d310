"""Published tables are versioned: earlier results stay readable and stopped writes change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fuellake.plans.store import TableStore


def test_an_earlier_result_stays_readable_after_a_second_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.publish("t", spark.range(3))
    second = store.publish("t", spark.range(5).select(F.col("id").cast("string").alias("name")))
    assert first.count() == 3 and second.columns == ["name"]
    assert store.read("t").count() == 5
    old = store.superseded("t")
    assert len(old) == 1 and all(f.startswith(f"file:{old[0]}/") for f in (u.replace("///", "/") for u in first.inputFiles()))


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.range(3))
    failing = spark.range(0, 40, 1, 4).select(F.when(F.col("id") == 35, F.raise_error(F.lit("stopped"))).otherwise("x").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        store.publish("t", failing)
    assert store.read("t").columns == ["id"] and store.read("t").count() == 3
    assert len(os.listdir(tmp_path / "t" / "_versions")) == 2  # the record and its checksum


def test_empty_tables_keep_their_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "a int, kind string")
    assert store.publish("t", empty, ["kind"]).schema.simpleString() == "struct<a:int,kind:string>"
    store.publish_part("p", empty, "kind", "none")
    assert store.read("p").count() == 0 and set(store.read("p").columns) == {"a", "kind"}
    with pytest.raises(ValueError, match="not been published"):
        store.read("missing")


def test_parts_are_replaced_alone_and_may_gain_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for part, frame in (
        ("a/1", spark.createDataFrame([(1,)], "n int")),
        ("007", spark.createDataFrame([(2, "x")], "n int, extra string")),
        ("a/1", spark.createDataFrame([(3,), (4,)], "n int")),
    ):
        store.publish_part("t", frame, "batch", part)
    rows = sorted((r["n"], r["batch"], r["extra"]) for r in store.read("t").collect())
    assert rows == [(2, "007", "x"), (3, "a/1", None), (4, "a/1", None)]
    assert store.parts("t") == ["007", "a/1"]
    assert store.read("t", ["a/1", "unknown"]).count() == 2 and store.read("t", []).count() == 0
    assert len(store.read("t").where("batch = '007'").inputFiles()) >= 1
