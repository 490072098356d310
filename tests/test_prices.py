"""Weekly price figures against brute force."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from fuellake.operators import keys
from fuellake.operators.prices import WEEK, price_outliers, price_weekly, price_weekly_approx

SCHEMA = (
    "locality_code string, state string, product string, year int, week_start date, week int,"
    " tax_id string, price decimal(20,3)"
)


def test_weekly_figures_match_brute_force_with_one_shuffle(spark):
    weeks = [date(2024, 1, 1), date(2024, 1, 8)]
    rows = [
        (f"c{i % 3}", "SP", "DIESEL", 2024, weeks[i % 2], 1 + i % 2, f"s{i * i % 11}", Decimal(i * 37 % 13 + 1) / 8)
        for i in range(400)
    ] + [("c9", "RJ", "DIESEL", 2024, weeks[0], 1, "s1", Decimal("5.123"))]
    found = price_weekly(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    cells = defaultdict(list)
    for row in rows:
        cells[row[:6]].append(row[6:])
    got = {tuple(r[c] for c in WEEK): r for r in found.collect()}
    assert got.keys() == cells.keys()
    for key, seen in cells.items():
        r, values = got[key], sorted(p for _, p in seen)
        # The least value that at least so many percent of the values don't exceed.
        low, middle, high = (values[-(-p * len(values) // 100) - 1] for p in (10, 50, 90))
        assert (r["observations"], r["outlets"]) == (len(seen), len({s for s, _ in seen}))
        assert (r["p10"], r["median"], r["p90"], r["min"], r["max"]) == (low, middle, high, values[0], values[-1])
        assert (r["spread_p90_p10"], r["value_range"]) == (high - low, values[-1] - values[0])
        assert abs(r["mean"] - fmean(values)) < 1e-9 and abs(r["std_pop"] - pstdev(map(float, values))) < 1e-9


@pytest.mark.parametrize("statistics", [price_weekly, price_weekly_approx])
def test_many_observations_go_to_more_tasks(spark, monkeypatch, statistics):
    rows = [
        (f"c{i % 97}", "SP", "DIESEL", 2024, date(2024, 1, 1), 1, f"s{i}", Decimal(i * 37 % 13 + 1) / 8)
        for i in range(2000)
    ]
    eligible = spark.createDataFrame(rows, SCHEMA)
    plain = sorted(statistics(eligible).collect())
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    found = statistics(eligible, n_rows=len(rows)).withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r)[:-1] for r in found) == [tuple(r) for r in plain]


def test_observations_meet_their_fences_unsorted(spark):
    rows = [("c1", "SP", "DIESEL", 2024, date(2024, 1, 1), 1, f"s{i}", Decimal(i % 4 + 1)) for i in range(40)]
    rows.append(("c1", "SP", "DIESEL", 2024, date(2024, 1, 1), 1, "far", Decimal(90)))
    eligible = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'L' AS label", "week_start AS observed_on")
    found = price_outliers(eligible)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["tax_id"] for r in found.where("is_outlier").collect()] == ["far"] and found.count() == len(rows)
