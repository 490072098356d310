"""Duplicate flags and one survivor per key, whatever the input order or partitioning."""

from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from fuellake import queries as q
from fuellake.operators import keys
from fuellake.operators.conform import NATURAL_KEYS
from fuellake.operators.keys import flag_repeated, flag_repeated_and_survivor, key_hash, nulls_last
from fuellake.sources.tables import with_row_identity

SCHEMA = "k string, source_file string, price decimal(20,3), note string"


def flagged(df):
    return flag_repeated_and_survivor(
        with_row_identity(df), ["k"], [F.col("source_file"), *nulls_last(F.col("price"))]
    )


def test_zero_price_survives_before_validity_is_judged(spark):
    df = spark.createDataFrame(
        [("a", "f1", Decimal("0"), "x"), ("a", "f1", Decimal("5.49"), "y"), ("b", "f2", None, "z")], SCHEMA
    )
    rows = {(r["k"], r["note"]): r for r in flagged(df).collect()}
    assert rows[("a", "x")]["is_survivor"] and not rows[("a", "y")]["is_survivor"]
    assert rows[("a", "x")]["is_duplicate"] and rows[("a", "y")]["is_duplicate"]
    assert rows[("b", "z")]["is_survivor"] and not rows[("b", "z")]["is_duplicate"]


def test_exact_repeats_and_null_prices_keep_one_survivor_per_key(spark):
    base = [("a", "f2", None, "n"), ("a", "f1", None, "m"), ("a", "f1", Decimal("7"), "p")]
    repeats = [("c", "f1", Decimal("1"), "same")] * 5
    df = spark.createDataFrame(base + repeats, SCHEMA).repartition(7)
    out = flagged(df)
    per_key = {r["k"]: r["n"] for r in out.where("is_survivor").groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert per_key == {"a": 1, "c": 1}
    assert out.where("is_survivor AND k = 'a'").collect()[0]["note"] == "p"
    assert out.count() == len(base) + len(repeats)


def test_null_keys_count_as_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("x", 3)], "k string, v int")
    got = {r["v"]: r["is_duplicate"] for r in flag_repeated(df, ["k"]).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_rows_of_a_hot_key_stay_spread_and_keep_their_flags(spark, monkeypatch, tmp_path):
    rows = [("hot" if i % 3 == 0 else f"k{i % 400}", f"f{i % 5}", Decimal(i % 7), "n") for i in range(3000)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    plain = sorted(flagged(df).drop("_row_file", "_row_index").collect())
    monkeypatch.setattr(keys, "HOT_ROWS", 100)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = flagged(df)
        found = out.select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [(r["k"], r["is_duplicate"]) for r in sorted(found)] == [(r["k"], r["is_duplicate"]) for r in plain]
    assert sum(r["is_survivor"] for r in found) == len({r["k"] for r in found})
    tasks = [r["task"] for r in found if r["k"] == "hot"]
    assert max(tasks.count(t) for t in set(tasks)) < len(tasks) / 3


def test_flags_need_one_shuffle_of_the_rows(spark, monkeypatch, tmp_path):
    rows = [(f"k{i % 40}" if i % 2 else None, f"f{i % 5}", Decimal(i % 7), "n") for i in range(600)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/rows")
    df = with_row_identity(spark.read.parquet(f"{tmp_path}/rows"))
    order = [F.col("source_file"), *nulls_last(F.col("price")), F.col("note")]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = flag_repeated_and_survivor(df, ["k"], order, ties_are_copies=True)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" not in plan and plan.count("_place") > 0
    plain = sorted(out.collect(), key=str)
    assert sum(r["is_survivor"] for r in plain) == len({r["k"] for r in plain}) == 21
    monkeypatch.setattr(keys, "HOT_ROWS", 1)  # now most keys count as hot
    hot = flag_repeated_and_survivor(df, ["k"], order, ties_are_copies=True)
    assert sorted(hot.collect(), key=str) == plain


def test_large_tables_go_to_more_tasks_and_keep_their_flags(spark, monkeypatch):
    rows = [(f"k{i % 700}" if i % 9 else None, f"f{i % 5}", Decimal(i % 7), f"n{i}") for i in range(2000)]
    df = with_row_identity(spark.createDataFrame(rows, SCHEMA))
    order = [F.col("source_file"), *nulls_last(F.col("price"))]
    plain = flag_repeated_and_survivor(df, ["k"], order).collect()
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    out = flag_repeated_and_survivor(df, ["k"], order, n_rows=len(rows))
    found = out.withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r)[:-1] for r in found if r["k"]) == sorted(tuple(r) for r in plain if r["k"])
    assert len(found) == len(plain) and sum(r["is_survivor"] for r in found) == len({r["k"] for r in found})


def test_key_hash_tells_nulls_and_borders_apart(spark):
    parts = [("a", None, "b"), ("a", "b", None), ("ab", "", None), ("a", "b", ""), ("é1:", "", "")]
    found = spark.createDataFrame(parts, "x string, y string, z string").select(key_hash("x", "y", "z").alias("h"))
    written = ["1:a-1:b", "1:a1:b-", "2:ab0:-", "1:a1:b0:", "4:é1:0:0:"]
    assert [r["h"] for r in found.collect()] == [hashlib.sha256(w.encode()).hexdigest() for w in written]
    dated = spark.createDataFrame([(date(2024, 2, 1), 7)], "d date, n int").select(key_hash("d", "n").alias("h"))
    assert dated.first()["h"] == hashlib.sha256(b"10:2024-02-011:7").hexdigest()


def test_natural_keys_of_the_typed_tables(spark, odd):
    counts = q.natural_key_hash(spark, odd)
    found = {(r["table_name"], r["key_hash"]): r["rows"] for r in counts.collect()}
    assert len(found) == counts.count()
    for name, columns in NATURAL_KEYS.items():
        expected, repeated = {}, {}
        for row in getattr(q.model(spark, odd), name).collect():
            parts = [None if row[c] is None else str(row[c]) for c in columns]
            written = "".join("-" if p is None else f"{len(p.encode())}:{p}" for p in parts)
            digest = name, hashlib.sha256(written.encode()).hexdigest()
            expected[digest] = expected.get(digest, 0) + 1
            repeated[digest] = row["is_duplicate"]
        assert {k: n for k, n in found.items() if k[0] == name} == expected
        assert all((n > 1) == repeated[k] for k, n in expected.items())
