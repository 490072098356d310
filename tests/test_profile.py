"""Column profiles and most frequent values on a hand-built table."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from fuellake.operators.profile import (
    column_profile,
    least_hash_sample,
    sampled_column_profile,
    top_categories,
    value_counts,
)


def test_profile_and_top_values_of_the_worked_column(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (" ", 3), (None, 3)], "c string, n int")
    prof = {r["column_name"]: r for r in column_profile(spark, {"t": df}).collect()}
    c = prof["c"]
    assert (c["rows"], c["nulls"], c["null_pct"], c["distinct_values"], c["min_value"], c["max_value"]) == (
        5, 2, 40.0, 2, "a", "b"
    )
    n = prof["n"]
    assert (n["data_type"], n["nulls"], n["distinct_values"], n["min_value"], n["max_value"]) == ("int", 1, 3, "1", "3")
    tops = {r["column_name"]: r["top_values"] for r in top_categories(spark, {"t": df}).collect()}
    assert tops == {"c": "a (2) | b (1)"}


def test_empty_table_profile(spark):
    df = spark.createDataFrame([], "c string, flag boolean")
    prof = {r["column_name"]: r for r in column_profile(spark, {"t": df}).collect()}
    assert prof["c"]["rows"] == 0 and prof["c"]["null_pct"] == 0.0 and prof["c"]["min_value"] is None
    tops = {r["column_name"]: r["top_values"] for r in top_categories(spark, {"t": df}).collect()}
    assert tops == {"c": None, "flag": None}


def test_sample_is_the_same_for_any_partitioning(spark):
    rows = [(i % 400, None if i % 7 == 0 else f"v{i % 300}") for i in range(2000)] + [(-1, "copy")] * 1000
    df = spark.createDataFrame(rows, "n int, s string")
    for size in (1, 10, 700, 1999):
        samples = [sorted(map(str, least_hash_sample(df.repartition(k), size).collect())) for k in (1, 7)]
        assert len(samples[0]) == size and samples[0] == samples[1]
    assert least_hash_sample(df, 3000) is df


def test_profile_names_its_mode(spark):
    tables = {"big": spark.range(50), "small": spark.range(5), "none": spark.range(0)}
    found = {r["table_name"]: r for r in sampled_column_profile(spark, tables, 10).collect()}
    assert {k: (r["profile_mode"], r["rows"], r["distinct_values"]) for k, r in found.items()} == {
        "big": ("sample", 10, 10), "small": ("full", 5, 5), "none": ("full", 0, 0),
    }


def test_bounds_of_every_type_come_from_the_value_counts(spark, tmp_path):
    rows = [
        ("b", 9, Decimal("10.50"), date(2024, 2, 1), datetime(2024, 1, 1, 10, 0, 0, 5), 2.5, True, [1]),
        ("a", 10, Decimal("9.75"), date(999, 12, 31), datetime(2023, 1, 1), -1e10, False, None),
        (" ", None, None, None, None, None, None, [0]),
    ]
    schema = "s string, n int, d decimal(9,2), day date, at timestamp, x double, flag boolean, list array<int>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/t")
    tables = {"t": spark.read.parquet(f"{tmp_path}/t")}
    counts = spark.createDataFrame(value_counts(tables, "UTC").collect(), value_counts(tables, "UTC").schema)
    found = column_profile(spark, tables, counts)
    assert {r["column_name"]: (r["nulls"], r["distinct_values"], r["min_value"], r["max_value"]) for r in found.collect()} == {
        "s": (1, 2, "a", "b"),
        "n": (1, 2, "9", "10"),
        "d": (1, 2, "9.75", "10.50"),
        "day": (1, 2, "0999-12-31", "2024-02-01"),
        "at": (1, 2, "2023-01-01 00:00:00", "2024-01-01 10:00:00"),
        "x": (1, 2, "-1.0E10", "2.5"),
        "flag": (1, 2, "false", "true"),
        "list": (1, 2, None, None),
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan and plan.count("ReadSchema") == plan.count("ReadSchema: struct<>")
